"""Ingestion of raw data: parse, validate, quarantine what fails and write typed tables.

Each ``parse_*``/``validate_*`` function is a pure DataFrame transformation;
the ``ingest_*`` jobs add the writes. Validation never drops a row silently:
every input row lands either in the valid output or in the quarantine with a
reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.genres import release_year, split_genres
from reelrank.functions.quality import (
    AGE_BANDS,
    GENDERS,
    MAX_OCCUPATION,
    MAX_STARS,
    MIN_STARS,
    RATED_AT_END,
    RATED_AT_START,
    normalised_gender,
)
from reelrank.functions.timecols import epoch_to_timestamp
from reelrank.sources import schemas


@dataclass(frozen=True)
class Validated:
    """The rows that passed and the quarantined rows, each with a ``reason``."""

    valid: DataFrame
    quarantine: DataFrame


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    reason = F.lit(None).cast("string")
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    return reason


# ---------------------------------------------------------------- catalogue


def parse_catalogue(movies: DataFrame) -> DataFrame:
    """Movies with genres split into an ordered list and the release year taken from the title."""
    return movies.select(
        "movie_id",
        "title",
        split_genres(F.col("genres")).alias("genres"),
        release_year(F.col("title")).alias("year"),
    )


def ingest_movie_catalogue(spark: SparkSession, movies_path: str, output_path: str) -> DataFrame:
    """Read the catalogue with an explicit schema, parse it and write it as a Parquet table."""
    movies = spark.read.schema(schemas.MOVIES).parquet(movies_path)
    parse_catalogue(movies).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


# ---------------------------------------------------------------- demographics


def validate_viewers(viewers: DataFrame, id_col: str = "user_id") -> Validated:
    """Split demographics into valid viewers (gender normalised) and a quarantine.

    A row is valid when gender trims and upper-cases to M or F, the age is a
    band code and the occupation a code from 0 to 20. Zip codes are kept as
    given. The same rules apply to sign-ups, keyed by ``id_col``.
    """
    gender = normalised_gender(F.col("gender"))
    checks = [
        (F.col(id_col).isNull(), f"null_{id_col}"),
        (F.col("gender").isNull(), "null_gender"),
        (~gender.isin(*GENDERS), "unknown_gender"),
        (F.col("age").isNull(), "null_age"),
        (~F.col("age").isin(*AGE_BANDS), "age_not_a_band"),
        (F.col("occupation").isNull(), "null_occupation"),
        (~F.col("occupation").between(0, MAX_OCCUPATION), "unknown_occupation"),
    ]
    is_valid = F.coalesce(
        F.col(id_col).isNotNull()
        & gender.isin(*GENDERS)
        & F.col("age").isin(*AGE_BANDS)
        & F.col("occupation").between(0, MAX_OCCUPATION),
        F.lit(False),
    )
    valid = viewers.where(is_valid).select(id_col, gender.alias("gender"), "age", "occupation", "zip_code")
    # The reason is worked out only for the rows that failed.
    quarantine = viewers.where(~is_valid).withColumn("reason", _first_failure(checks))
    return Validated(valid, quarantine)


def ingest_viewer_demographics(
    spark: SparkSession, viewers_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Read demographics with an explicit schema, quarantine invalid rows and write the rest."""
    viewers = spark.read.schema(schemas.VIEWERS).parquet(viewers_path)
    result = validate_viewers(viewers)
    result.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    result.valid.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


# ---------------------------------------------------------------- rating text lines

# One leading byte-order mark, then spaces, tabs and carriage returns around a line.
_BOM = "\ufeff"
_SURROUNDING_SPACE = r"^[ \t\r]+|[ \t\r]+$"
_DIGITS = r"^[0-9]+$"
# Exactly four fields of ASCII digits separated by "::".
_FOUR_NUMBERS = r"^[0-9]+::[0-9]+::[0-9]+::[0-9]+$"


def clean_line(line: Column) -> Column:
    """A raw line without one leading byte-order mark and without surrounding white space."""
    without_bom = F.when(line.startswith(_BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.regexp_replace(without_bom, _SURROUNDING_SPACE, "")


def parse_rating_line(line: Column) -> Column:
    """Split a cleaned line into the four typed fields of ``RATING_LINE_FIELDS``.

    Fields are null unless the line is four digit fields; a number too large
    for its type is null as well.
    """
    parts = F.split(line, "::", -1)
    well_formed = line.rlike(_FOUR_NUMBERS)
    fields = []
    for i, field in enumerate(schemas.RATING_LINE_FIELDS.fields):
        typed = F.when(well_formed, F.get(parts, i).try_cast(field.dataType))
        fields.append(typed.alias(field.name))
    return F.struct(*fields)


def validate_rating_lines(lines: DataFrame) -> Validated:
    """Validate ``(file_name, line_no, line)`` rows of rating text files.

    Valid lines carry typed ``user_id, movie_id, rating`` and ``rated_at`` as a
    UTC timestamp; every other line is quarantined with ``file_name, line_no,
    line`` and a reason. Nothing is checked against other tables.

    All checks are plain expressions (no lambdas), so the whole parse runs in
    generated code and shared subexpressions are computed once per line.
    """
    cleaned = F.col("cleaned")
    f = F.col("fields")
    checks = [
        (cleaned == "", "empty_line"),
        (F.size(F.split(cleaned, "::", -1)) != 4, "wrong_field_count"),
        (~cleaned.rlike(_FOUR_NUMBERS), "non_numeric_field"),
        (
            f.user_id.isNull() | f.movie_id.isNull() | f.rating.isNull() | f.rated_at.isNull(),
            "number_out_of_range",
        ),
        (~f.rating.between(MIN_STARS, MAX_STARS), "rating_out_of_scale"),
        ((f.rated_at < RATED_AT_START) | (f.rated_at >= RATED_AT_END), "rated_at_out_of_range"),
    ]
    # Parsed fields are non-null only for four digit fields that fit their types.
    is_valid = F.coalesce(
        f.user_id.isNotNull()
        & f.movie_id.isNotNull()
        & f.rating.between(MIN_STARS, MAX_STARS)
        & (f.rated_at >= RATED_AT_START)
        & (f.rated_at < RATED_AT_END),
        F.lit(False),
    )
    # Each step is a one-element generator: the optimizer cannot copy its
    # expression into the predicates below, so a line is cleaned and parsed
    # once instead of once per check.
    cleaned_lines = lines.select(
        "file_name", "line_no", "line", F.explode(F.array(clean_line(F.col("line")))).alias("cleaned")
    )
    parsed = cleaned_lines.select("*", F.explode(F.array(parse_rating_line(cleaned))).alias("fields"))
    valid = parsed.where(is_valid).select(
        "file_name",
        "line_no",
        f.user_id.alias("user_id"),
        f.movie_id.alias("movie_id"),
        f.rating.alias("rating"),
        epoch_to_timestamp(f.rated_at).alias("rated_at"),
    )
    # The reason is worked out only for the lines that failed.
    quarantine = parsed.where(~is_valid).select(
        "file_name", "line_no", "line", _first_failure(checks).alias("reason")
    )
    return Validated(valid, quarantine)


def ingest_rating_lines(
    lines: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Validate rating text lines, write the quarantine and the typed rows, and read the rows back."""
    spark = lines.sparkSession
    checked = validate_rating_lines(lines)
    checked.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    checked.valid.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
