"""Parsing of catalogue text: genre lists, release years and title keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is a parenthesised group of exactly four ASCII digits.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def split_genres(genres: Column) -> Column:
    """Split pipe-separated genres in order, keeping every element as it is.

    Case, spaces, repeats and empty elements are kept, an empty text gives one
    empty element and a null text stays null.
    """
    return F.split(genres, r"\|", -1)


def release_year(title: Column) -> Column:
    """The four digits of the first ``(NNNN)`` in a title, as an int; null when there is none."""
    digits = F.regexp_extract(title, YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def title_key(title: Column) -> Column:
    """A title with outer white space removed and inner runs of it collapsed to one space."""
    trimmed = F.regexp_replace(title, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\s+", " ")
