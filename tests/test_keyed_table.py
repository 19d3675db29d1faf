"""Keyed tables: one current row per key, updated in place."""

import pytest
from pyspark.sql import functions as F

from reelrank.plans import history

SCHEMA = "id long, name string, version int"


def newest(rows):
    last = F.max(F.struct("version", "name")).alias("last")
    return rows.groupBy("id").agg(last).select("id", "last.name", "last.version")


def test_merging_a_drop_again_changes_nothing(spark, sf0001):
    first = sorted(history.upsert_rating_drop(spark, sf0001).collect())
    assert sorted(history.upsert_rating_drop(spark, sf0001).collect()) == first
    assert {row.source for row in first} == {"table", "drop"}
