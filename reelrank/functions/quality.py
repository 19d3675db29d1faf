"""Validity rules for ratings and demographics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible rating times, in epoch seconds: from 2000-01-01 up to but not including 2030-01-01.
RATED_AT_START = 946684800
RATED_AT_END = 1893456000

# Star scale of a rating.
MIN_STARS = 1
MAX_STARS = 5

# Age band codes: under 18, 18-24, 25-34, 35-44, 45-49, 50-55 and 56+.
AGE_BANDS = (1, 18, 25, 35, 45, 50, 56)

# Occupation codes run from 0 (other) to 20.
MAX_OCCUPATION = 20

# Gender codes accepted after trimming and upper-casing.
GENDERS = ("M", "F")

# A rating counts as liked from this many stars.
LIKED_STARS = 4

# A row arriving more than this many seconds after it was made is late.
LATE_AFTER_SECONDS = 86400


def in_scale(rating: Column) -> Column:
    """True when a rating is a whole star value from 1 to 5; null when the rating is null.

    Plain comparisons (no null handling) let Spark push the filter into the
    Parquet scan; in filters and conditional counts a null acts as false.
    """
    return rating.between(MIN_STARS, MAX_STARS)


def valid_rated_at(rated_at: Column) -> Column:
    """True when epoch seconds fall in the plausible range; null when they are null."""
    return (rated_at >= RATED_AT_START) & (rated_at < RATED_AT_END)


def valid_rating_row(rating: Column, rated_at: Column) -> Column:
    """A rating in scale made at a plausible time."""
    return in_scale(rating) & valid_rated_at(rated_at)


# White space trimmed around codes: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised_gender(gender: Column) -> Column:
    """Gender with surrounding white space removed, upper-cased."""
    return F.upper(F.btrim(gender, F.lit(WHITE_SPACE)))
