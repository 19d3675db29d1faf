"""Explicit schemas of the stored tables and of the raw text files."""

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FILE_ARRIVALS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SIGNUPS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("signed_up_at", T.TimestampType()),
    ]
)

NEW_TITLES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "viewers": VIEWERS,
    "rating_lines": RATING_LINES,
    "file_arrivals": FILE_ARRIVALS,
    "rec_requests": REC_REQUESTS,
    "signups": SIGNUPS,
    "new_titles": NEW_TITLES,
}

# The four fields of one line of a rating text file, ``user::movie::stars::epoch_seconds``.
RATING_LINE_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

# Headerless ``::``-separated exports: ratings, movies and users files.
RATINGS_TEXT = RATING_LINE_FIELDS
MOVIES_TEXT = MOVIES
USERS_TEXT = VIEWERS
