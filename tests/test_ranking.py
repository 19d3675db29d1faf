"""Distributed ordered numbering and per-group top-k."""

import random

from pyspark.sql import functions as F

from reelrank.operators import ranking


def test_ordered_sequence_numbers_densely(spark):
    ids = random.Random(7).sample(range(10**9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "request_id long").repartition(7)
    got = {r.request_id: r.seq for r in ranking.ordered_sequence(df, "request_id", buckets=16).collect()}
    assert got == {v: k + 1 for k, v in enumerate(sorted(ids))}


def test_top_k_per_group_ties_by_id(spark):
    rows = [(g, i, float(i % 3)) for g in range(3) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, id int, score double")
    top = ranking.top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 4).collect()
    by_group = {}
    for r in sorted(top, key=lambda r: (r.g, r["rank"])):
        by_group.setdefault(r.g, []).append(r.id)
    assert all(ids == [2, 5, 8, 1] for ids in by_group.values())
