"""Column expressions shared by the operators: parsing, validity rules, time and vector math."""

from reelrank.functions.genres import release_year, split_genres, title_key
from reelrank.functions.quality import (
    AGE_BANDS,
    MAX_OCCUPATION,
    RATED_AT_END,
    RATED_AT_START,
    in_scale,
    valid_rated_at,
)
from reelrank.functions.timecols import epoch_to_timestamp, utc_day_of_epoch, utc_day_of_timestamp

__all__ = [
    "AGE_BANDS",
    "MAX_OCCUPATION",
    "RATED_AT_END",
    "RATED_AT_START",
    "epoch_to_timestamp",
    "in_scale",
    "release_year",
    "split_genres",
    "title_key",
    "utc_day_of_epoch",
    "utc_day_of_timestamp",
    "valid_rated_at",
]
