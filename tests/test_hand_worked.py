"""Hand-worked cases on a few invented rows (all ids, titles and ratings are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from reelrank.functions.genres import release_year
from reelrank.operators import catalogue, history, ranking
from reelrank.sources import schemas

USERS = [
    (1, "F", 25, 12, "00501"),
    (2, "M", 25, 12, "10001-1234"),
    (3, "M", 56, 20, "94110"),
    (4, "M", 1, 0, "60601"),
]
ITEMS = [
    (10, "Harbor Lights (1995)", "Action|Thriller"),
    (20, "Quiet Year, The (1987)", "Drama"),
    (30, "Orbit: Part 2 (2000)", "Action|Sci-Fi|Thriller"),
    (40, "Café Sans Date", "Comedy|Drama"),
    (50, "Class of (1984) Revisited (1999)", "Comedy"),
]
# Item 99 has no catalogue row and user 4 rates nothing.
RATINGS = [
    (1, 10, 5, 978300000, None),
    (1, 20, 3, 978300100, None),
    (1, 30, 4, 978300200, None),
    (2, 10, 4, 978300300, None),
    (2, 40, 2, 978300400, None),
    (3, 20, 5, 978300500, None),
    (3, 99, 4, 978300600, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(RATINGS, schemas.RATINGS),
        spark.createDataFrame(USERS, schemas.VIEWERS),
        spark.createDataFrame(ITEMS, schemas.MOVIES),
    )


@pytest.fixture(scope="module")
def item_vectors(spark):
    return spark.createDataFrame(
        [(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [1.0, 1.0]), (40, [0.0, 0.0])], "movie_id long, embedding array<double>"
    )


def test_release_year_takes_first_match(tables):
    _, _, movies = tables
    years = dict(movies.select("movie_id", release_year(F.col("title")).alias("y")).collect())
    assert years == {10: 1995, 20: 1987, 30: 2000, 40: None, 50: 1984}


def test_merged_fact_drops_orphans(tables):
    assert history.merged_rating_fact(*tables).count() == 6


def test_item_popularity(tables):
    ratings, _, _ = tables
    assert dict(catalogue.item_popularity(ratings).collect()) == {10: 2, 20: 2, 30: 1, 40: 1, 99: 1}


def test_preferred_genres(tables):
    ratings, _, movies = tables
    got = {r.user_id: r.preferred_genres for r in history.preferred_genres(ratings, movies).collect()}
    assert got == {1: ["Action", "Sci-Fi", "Thriller"], 2: ["Action", "Thriller"], 3: ["Drama"]}


def test_next_catalogue_id(spark, tables):
    _, _, movies = tables
    new = spark.createDataFrame([(7, "Made Up (2024)", "Drama|", None)], schemas.NEW_TITLES)
    row = catalogue.assign_new_title_ids(movies, new).collect()[0]
    assert row.movie_id == 51
    assert row.genres == ["Drama", ""]


@pytest.mark.parametrize("weight,picks", [(0.0, [1, 2, 3]), (0.3, [1, 4, 3]), (1.0, [1, 4, 5])])
def test_diversify_worked_example(spark, weight, picks):
    rows = [
        (1, 4.0, ["A", "B"]),
        (2, 3.9, ["A", "B"]),
        (3, 3.8, ["A", "C"]),
        (4, 3.7, ["D"]),
        (5, 3.0, ["E"]),
        (6, 2.0, ["A"]),
    ]
    df = spark.createDataFrame(rows, "movie_id long, score double, genres array<string>")
    packed = df.agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("k"), "movie_id", "score", "genres"))).alias("c"))
    out = packed.select(ranking.diversify(F.col("c"), 3, weight).alias("p")).first().p
    assert [p.movie_id for p in out] == picks
