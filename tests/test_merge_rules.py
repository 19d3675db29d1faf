"""Tie rules of de-duplication and of merging rating drops, on invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelrank.operators import history

T0 = 1600000000


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def _ratings(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long, r long")
    return df.withColumn("received_at", F.timestamp_seconds("r")).drop("r")


def test_dedupe_keeps_latest_then_later_arrival_then_higher_rating(spark):
    rows = [
        (1, 1, 3, T0 + 100, T0 + 5),
        (1, 1, 2, T0 + 100, T0 + 7),  # same time, later arrival: wins
        (1, 1, 5, T0 + 90, T0 + 9),
        (1, 1, 6, T0 + 200, T0 + 9),  # out of scale: ignored
        (1, 1, 4, (T0 + 300) * 1000, T0 + 9),  # milliseconds: ignored
        (2, 1, 4, T0, T0 + 1),
        (2, 1, 5, T0, T0 + 1),  # full tie on time and arrival: higher rating wins
        (3, 1, None, T0, T0),  # null rating: no row at all
    ]
    got = {(r.user_id, r.movie_id): r.rating for r in history.dedupe_ratings(_ratings(spark, rows)).collect()}
    assert got == {(1, 1): 2, (2, 1): 5}
