"""Streaming jobs end equal to their batch counterparts after stops, restarts and a replayed batch.

Input rows are invented for the tests and land as files in a fresh folder.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import normalised_rows
from reelrank.sources import ingest, schemas
from reelrank.streaming import jobs

LINES = [
    ("d-001.dat", 1, "1::10::5::1600000000"),
    ("d-001.dat", 2, "junk line"),
    ("d-001.dat", 3, "2::10::4::1600000100"),
    ("d-002.dat", 1, "1::10::2::1600000500"),
    ("d-002.dat", 2, "1::10::2::1600000500"),
    ("d-002.dat", 3, "3::20::0::1600000500"),
    ("d-003.dat", 1, "\ufeff3::20::3::1600000900\r"),
    ("d-003.dat", 2, ""),
]

DAY = 86400
RATINGS = [
    # user, movie, stars, rated_at, received_at seconds
    (1, 10, 5, 1600000000, 1600000100),
    (1, 20, 4, 1600000000 + DAY, 1600000000 + 2 * DAY),
    (2, 10, 3, 1600000000, 1600000000 + 20 * DAY),
    (2, 30, None, 1600000000 + 3 * DAY, 1600000000 + 3 * DAY),
    (3, 30, 4, 1600000000 + 40 * DAY, 1600000000 + 41 * DAY),
    (1, 10, 2, 1600000000 + 50 * DAY, 1600000000 + 50 * DAY),
    (4, 99, 5, 1600000000 + 60 * DAY, 1600000000 + 61 * DAY),
]
MOVIES = [(10, "Ten (2000)", "Drama|Comedy"), (20, "Twenty", "Drama|"), (30, "Thirty (1990)", None)]


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _run_in_parts(start, land, items, checkpoint):
    for item in items[:2]:
        land(item)
    start().awaitTermination()
    _forget_last_commit(checkpoint)
    for item in items[2:]:
        land(item)
    start().awaitTermination()


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="reelrank-stream-")


def _lines(spark):
    return spark.createDataFrame(LINES, schemas.RATING_LINES)


def _land_lines(spark, landing):
    lines = _lines(spark)
    return lambda name: lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{landing}/{name}")


def _ratings(spark):
    rows = [(u, m, s, t, r) for u, m, s, t, r in RATINGS]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long, r long")
    return df.withColumn("received_at", F.timestamp_seconds("r")).drop("r")


def _land_rows(spark, landing):
    ratings = _ratings(spark).withColumn("_i", F.monotonically_increasing_id())
    ordered = [r._i for r in ratings.orderBy("received_at").select("_i").collect()]
    return ordered, lambda i: ratings.where(F.col("_i") == i).drop("_i").coalesce(1).write.parquet(f"{landing}/row={i}")


def test_rating_files_exactly_once(spark, folder):
    names = sorted({n for n, _, _ in LINES})
    _run_in_parts(
        lambda: jobs.start_rating_file_ingest(
            spark, f"{folder}/landing", f"{folder}/table", f"{folder}/quarantine", f"{folder}/cp"
        ),
        _land_lines(spark, f"{folder}/landing"),
        names,
        f"{folder}/cp",
    )
    expected = ingest.validate_rating_lines(_lines(spark))
    assert normalised_rows(jobs.read_ingested_ratings(spark, f"{folder}/table").collect()) == normalised_rows(
        expected.valid.collect()
    )
    quarantined = jobs.read_ingested_ratings(spark, f"{folder}/quarantine")
    assert quarantined.count() == expected.quarantine.count() == 3


def test_text_files_land_once_with_their_bad_lines_set_aside(spark, folder):
    def run():
        jobs.start_rating_text_ingest(
            spark, f"{folder}/landing", f"{folder}/table", f"{folder}/quarantine", f"{folder}/checkpoint"
        ).awaitTermination()

    os.makedirs(f"{folder}/landing")
    # Lines made up for the test: a repeat, a carriage return inside a line, and two that are no ratings.
    with open(f"{folder}/landing/a.dat", "w", newline="") as file:
        file.write("1::10::5::1600000000\n1::10::5::1600000000\n2::10::4::1600000000\r3::11::1::1600000000\r\nbroken\n")
    run()
    with open(f"{folder}/landing/b.dat", "w") as file:
        file.write("4::12::9::1600000000\n5::12::3::1600000000\n")
    run()
    run()
    rows = jobs.read_ingested_ratings(spark, f"{folder}/table")
    assert rows.columns == ["file_name", "user_id", "movie_id", "rating", "rated_at"]
    assert sorted((r.file_name, r.user_id) for r in rows.collect()) == [
        ("a.dat", 1), ("a.dat", 1), ("a.dat", 2), ("a.dat", 3), ("b.dat", 5)
    ]
    bad = jobs.read_ingested_ratings(spark, f"{folder}/quarantine").collect()
    assert sorted((r.file_name, r.line, r.reason) for r in bad) == [
        ("a.dat", "broken", "wrong_field_count"), ("b.dat", "4::12::9::1600000000", "rating_out_of_scale")
    ]


def test_a_rating_dated_in_the_future_closes_no_day(spark, folder):
    day = 1_600_000_000
    drops = [[(1, 10, 5, day, day), (2, 10, 5, day + 200_000_000, day)], [(3, 10, 3, day, day + 60)], [(4, 10, 1, day, day + 90)]]
    for k, rows in enumerate(drops):
        landed = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long, r long")
        landed.withColumn("received_at", F.timestamp_seconds("r")).drop("r").write.parquet(f"{folder}/landing/{k}")
        jobs.start_daily_movie_counts(spark, f"{folder}/landing", f"{folder}/daily", f"{folder}/checkpoint").awaitTermination()
    counts = jobs.read_daily_movie_counts(spark, f"{folder}/daily").orderBy("day").collect()
    assert [(r.num_ratings, r.mean_rating) for r in counts] == [(3, 3.0), (1, 5.0)]
