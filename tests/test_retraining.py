"""Training tables as of a date, the registry of served models, and nested training samples."""

from __future__ import annotations

import os
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.operators.sampling import class_quotas, nested_samples
from sevlane.plans import  tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_nested_samples_have_exact_class_counts(spark):
    labels = [0] * 435 + [1] * 450 + [2] * 115
    df = spark.createDataFrame(list(enumerate(labels)), "accident_id long, label int")
    sizes = [7, 28, 112, 1000]
    rows = nested_samples(df, sizes).orderBy("accident_id").collect()
    assert rows == nested_samples(df.repartition(7), sizes).orderBy("accident_id").collect()
    for i, size in enumerate(sizes):
        counts = Counter(r["label"] for r in rows if r["sample"] <= i)
        assert counts == class_quotas({0: 435, 1: 450, 2: 115}, size) and sum(counts.values()) == size
    assert class_quotas({0: 1, 1: 1, 2: 1}, 2) == {0: 1, 1: 1, 2: 0}
    with pytest.raises(ValueError, match="ascend"):
        nested_samples(df, [1001])
