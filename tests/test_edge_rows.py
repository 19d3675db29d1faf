"""Odd rows through single operators: white space, empty and repeated genres, boundaries (all rows made up)."""

import datetime as dt

from pyspark.sql import functions as F

from reelrank.operators import catalogue, history, stats
from reelrank.sources import schemas

T0 = 1600000000


def _movies(spark, rows):
    return spark.createDataFrame(rows, schemas.MOVIES)


def _ratings(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long, r long")
    return df.withColumn("received_at", F.timestamp_seconds("r")).drop("r")


def test_duplicates_normalise_space_but_not_case(spark):
    movies = _movies(
        spark,
        [
            (1, "A  B (1999)", "Drama"),
            (2, " A B (1999)\t", "Drama"),
            (3, "a b (1999)", "Drama"),
            (4, "Lost", None),
            (5, "Lost", None),
            (6, "A B (1999)", "Drama|"),
        ],
    )
    got = {(r.title_key, r.genres): r.movie_ids for r in catalogue.catalogue_duplicates(movies).collect()}
    assert got == {("A B (1999)", "Drama"): [1, 2], ("Lost", None): [4, 5]}


def test_shared_genres_match_empty_elements_and_keep_movie_order(spark):
    movies = _movies(spark, [(1, "x", "Romance|Drama|"), (2, "y", None), (3, "z", "drama"), (4, "w", "Drama|Romance|Drama")])
    titles = spark.createDataFrame([(9, "new", "Drama|Romance|", None)], schemas.NEW_TITLES)
    got = {r.movie_id: r.common_genres for r in catalogue.shared_genre_titles(movies, titles).collect()}
    assert got == {1: ["Romance", "Drama", ""], 4: ["Drama", "Romance"]}


def test_new_title_ids_follow_request_order(spark):
    movies = _movies(spark, [(7, "a", "Drama"), (3, "b", "Comedy")])
    titles = spark.createDataFrame(
        [(30, "Same", "Drama", None), (10, "Same", "Drama", None), (20, "Other", " Drama | x", None)], schemas.NEW_TITLES
    )
    got = {r.request_id: (r.movie_id, r.genres) for r in catalogue.assign_new_title_ids(movies, titles).collect()}
    assert got == {10: (8, ["Drama"]), 20: (9, [" Drama ", " x"]), 30: (10, ["Drama"])}


def test_popularity_threshold_is_strict(spark):
    movies = _movies(spark, [(1, "a", "Drama"), (2, "b", "Comedy")])
    ratings = _ratings(spark, [(u, 1, 3, T0, T0) for u in range(3)] + [(u, 2, None, T0, T0) for u in range(4)])
    got = {r.movie_id: r.num_ratings for r in catalogue.popular_movies(ratings, movies, min_ratings=3).collect()}
    assert got == {2: 4}


def test_liked_genres_keep_repeats_and_out_of_scale_likes(spark):
    movies = _movies(spark, [(1, "a", "Drama|Drama"), (2, "b", None)])
    ratings = _ratings(spark, [(1, 1, 10, T0, T0), (1, 1, None, T0, T0), (1, 2, 5, T0, T0), (2, 1, 3, T0, T0)])
    rows = history.explode_liked_genres(ratings, movies).collect()
    assert sorted((r.user_id, r.genre) for r in rows) == [(1, "Drama"), (1, "Drama")]


def test_late_boundary_and_utc_days(spark):
    ratings = _ratings(
        spark,
        [
            (1, 1, 4, 946684800, 946684800 + 86400),  # exactly one day: not late
            (1, 1, 4, 946684800, 946684800 + 86401),  # one second more: late
            (1, 1, 4, 946684799, 946684800 + 86401),  # before 2000: not counted
            (1, 1, 4, None, 946684800),
        ],
    )
    got = stats.late_rating_report(ratings).collect()
    assert [(r.arrival_day, r.num_rows, r.late_rows, r.max_delay_seconds) for r in got] == [
        (dt.date(2000, 1, 2), 2, 1, 86401)
    ]
    daily = stats.daily_rating_activity(
        _ratings(spark, [(1, 1, 5, 946684800 + 86399, T0), (2, 1, 3, 946684800 + 86400, T0)])
    ).orderBy("day").collect()
    assert [(r.day, r.num_ratings) for r in daily] == [(dt.date(2000, 1, 1), 1), (dt.date(2000, 1, 2), 1)]
