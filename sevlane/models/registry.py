"""Versions of the served models, and the pointer that says which one is served.

A version names, for each model, the stored bundle it comes from, so every
model keeps the scaler it was fitted with and bundles are never copied. It is
written once and never changed. Serving a version creates one empty file
whose name holds a running number and the version; the greatest name counts.
Creating a file is a single step in every store, so whoever loads the served
models gets the old version or the new one, never parts of both. Earlier
versions stay and can be served again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
