"""Streams split into several arriving files, stopped and restarted, equal batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sevlane.operators.curation import current_versions
from sevlane.streaming import jobs


def _arrive(src_file: str, folder: str, parts: int, first: int):
    """Write the table as ``parts`` files in shuffled order; return the rest."""
    table = pq.read_table(src_file)
    n = table.num_rows
    order = list(range(n))
    order = order[1::2] + order[0::2]
    table = table.take(order)
    step = -(-n // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, c in enumerate(chunks[:first]):
        pq.write_table(c, os.path.join(folder, f"part-{i:03d}.parquet"))

    def rest():
        for i, c in enumerate(chunks[first:], start=first):
            pq.write_table(c, os.path.join(folder, f"part-{i:03d}.parquet"))

    return rest


def test_daily_clients_within_bounds(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd", "score_requests.parquet")
    folder = os.path.join(scratch, "in")
    rest = _arrive(src, folder, parts=3, first=1)
    out = os.path.join(scratch, "out")
    jobs.daily_distinct_clients(spark, folder, out, max_files=1)
    rest()
    got = {r["day"]: r for r in jobs.daily_distinct_clients(spark, folder, out, max_files=1).collect()}
    exact = spark.read.parquet(src).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("client_id").alias("clients")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[r["day"]]
        assert g["requests"] == r["requests"]
        if r["clients"] < 100:
            assert g["clients_approx"] == r["clients"]
        else:
            assert abs(g["clients_approx"] - r["clients"]) <= 0.05 * r["clients"]


def test_upsert_keeps_latest_version_across_restart(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd", "accident_reports.parquet")
    folder = os.path.join(scratch, "in")
    rest = _arrive(src, folder, parts=5, first=2)
    out = os.path.join(scratch, "out")
    jobs.upsert_accident_reports(spark, folder, out, max_files=1, compact_every=2)
    rest()
    got = jobs.upsert_accident_reports(spark, folder, out, max_files=1, compact_every=2)
    expected = current_versions(spark.read.parquet(src))
    assert sorted(os.listdir(os.path.join(out, "base"))) == ["upto=1", "upto=3"]
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
