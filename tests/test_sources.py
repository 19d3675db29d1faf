"""Readers and validation on small invented files and lines (all made up for the tests)."""

import os
import tempfile

from pyspark.sql import functions as F

from reelrank.sources import ingest, schemas, tables


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as handle:
        handle.write(text)
    return path


def test_separated_text_readers(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-text-")
    _write(folder, "ratings.dat", "1::10::5::978300000\n2::20::3::978300100\n")
    _write(folder, "movies.dat", ' 10::"Quoted" Title (1995)::Action|Thriller\n20::Plain (1987)::Drama\n')
    _write(folder, "users.dat", "1::F::25::12::00501\n2::M::18::3::10001-1234\n")
    ratings = tables.read_ratings_text(spark, os.path.join(folder, "ratings.dat")).collect()
    assert [(r.user_id, r.movie_id, r.rating, r.rated_at) for r in ratings] == [(1, 10, 5, 978300000), (2, 20, 3, 978300100)]
    movies = {r.movie_id: r.title for r in tables.read_movies_text(spark, os.path.join(folder, "movies.dat")).collect()}
    assert movies[20] == "Plain (1987)"
    assert '"Quoted" Title (1995)' in movies.values()
    users = {r.user_id: r.zip_code for r in tables.read_users_text(spark, os.path.join(folder, "users.dat")).collect()}
    assert users == {1: "00501", 2: "10001-1234"}


def test_text_lines_keep_exact_numbers(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-lines-")
    _write(folder, "a.dat", "\ufeff1::2::3::1600000000\r\n\r\n4::5::6::7\n")
    _write(folder, "b.dat", "x\ny")
    rows = sorted((r.file_name, r.line_no, r.line) for r in tables.read_text_lines(spark, folder).collect())
    assert rows == [
        ("a.dat", 1, "\ufeff1::2::3::1600000000\r"),
        ("a.dat", 2, "\r"),
        ("a.dat", 3, "4::5::6::7"),
        ("b.dat", 1, "x"),
        ("b.dat", 2, "y"),
    ]


def test_rating_line_validation_reasons(spark):
    lines = [
        ("f", 1, "\ufeff 0042::007::5::1600000000 \r"),
        ("f", 2, "user::movie::rating::time"),
        ("f", 3, ""),
        ("f", 4, "1::2::3"),
        ("f", 5, "1::2::4.5::1600000000"),
        ("f", 6, "1::2::6::1600000000"),
        ("f", 7, "1::2::3::1600000000000"),
        ("f", 8, "1:2:3:1600000000"),
        ("f", 9, "99999999999999999999::2::3::1600000000"),
        ("f", 10, " \ufeff1::2::3::1600000000"),
    ]
    df = spark.createDataFrame(lines, schemas.RATING_LINES)
    checked = ingest.validate_rating_lines(df)
    valid = checked.valid.collect()
    assert [(r.line_no, r.user_id, r.movie_id, r.rating) for r in valid] == [(1, 42, 7, 5)]
    reasons = dict(checked.quarantine.select("line_no", "reason").collect())
    assert reasons == {
        2: "non_numeric_field",
        3: "empty_line",
        4: "wrong_field_count",
        5: "non_numeric_field",
        6: "rating_out_of_scale",
        7: "rated_at_out_of_range",
        8: "wrong_field_count",
        9: "number_out_of_range",
        10: "non_numeric_field",
    }
    assert checked.valid.count() + checked.quarantine.count() == len(lines)


def test_viewer_validation(spark):
    rows = [
        (1, " m", 25, 3, "00501"),
        (2, "U", 25, 3, None),
        (3, "F", 33, 3, "x"),
        (4, "f", 56, 21, "y"),
        (5, None, 1, 0, "z"),
        (6, "F\t", 1, 20, "A1A 1A1"),
    ]
    checked = ingest.validate_viewers(spark.createDataFrame(rows, schemas.VIEWERS))
    assert {(r.user_id, r.gender, r.zip_code) for r in checked.valid.collect()} == {
        (1, "M", "00501"),
        (6, "F", "A1A 1A1"),
    }
    reasons = dict(checked.quarantine.select("user_id", "reason").collect())
    assert reasons == {2: "unknown_gender", 3: "age_not_a_band", 4: "unknown_occupation", 5: "null_gender"}


def test_catalogue_parsing_keeps_every_element(spark):
    rows = [(1, "A (1999)", "Drama|"), (2, "B", ""), (3, "C (12345) (2001)", None), (4, "D", "x | y|x")]
    parsed = {r.movie_id: (r.genres, r.year) for r in ingest.parse_catalogue(spark.createDataFrame(rows, schemas.MOVIES)).collect()}
    assert parsed == {
        1: (["Drama", ""], 1999),
        2: ([""], None),
        3: (None, 2001),
        4: (["x ", " y", "x"], None),
    }


def test_ingest_jobs_write_tables(spark):
    out = tempfile.mkdtemp(prefix="reelrank-ingest-")
    lines = spark.createDataFrame([("f", 1, "1::2::3::1600000000"), ("f", 2, "junk")], schemas.RATING_LINES)
    valid = ingest.ingest_rating_lines(lines, os.path.join(out, "valid"), os.path.join(out, "quarantine"))
    assert valid.count() == 1
    assert spark.read.parquet(os.path.join(out, "quarantine")).where(F.col("line") == "junk").count() == 1
