"""Rating-history jobs: ingestion of text drops and demographics, selections, cleaning, quality."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import history as ops
from reelrank.operators import merge, profiling
from reelrank.sources import ingest
from reelrank.sources.tables import read_table
from reelrank.sources.workspace import fingerprint, fresh_dir, shared_root


def _three(spark: SparkSession, source_dir: str):
    return (
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "viewers"),
        read_table(spark, source_dir, "movies"),
    )


def ingest_rating_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the raw rating text drop, quarantine bad lines and write typed rows."""
    out = fresh_dir(spark, "rating-files")
    lines = read_table(spark, source_dir, "rating_lines")
    return ingest.ingest_rating_lines(lines, f"{out}/ratings", f"{out}/quarantine")


def ingest_viewer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate demographics, quarantine invalid viewers and write the rest."""
    out = fresh_dir(spark, "viewers")
    return ingest.ingest_viewer_demographics(
        spark, f"{source_dir.rstrip('/')}/viewers.parquet", f"{out}/viewers", f"{out}/quarantine"
    )


def liked_ratings(spark: SparkSession, source_dir: str, min_rating: int = 4) -> DataFrame:
    """Ratings of ``min_rating`` stars or more."""
    return ops.liked_ratings(read_table(spark, source_dir, "ratings"), min_rating)


def user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of the viewers named in the recommendation requests."""
    return ops.user_history(read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "rec_requests"))


def explode_liked_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per liked rating and genre element."""
    return ops.explode_liked_genres(read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "movies"))


def preferred_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each viewer's distinct liked genres."""
    return ops.preferred_genres(read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "movies"))


def merged_rating_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings joined to viewers and movies."""
    return ops.merged_rating_fact(*_three(spark, source_dir))


def merged_fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the merged rating fact."""
    return profiling.table_profile(ops.merged_rating_fact(*_three(spark, source_dir)))


def table_profile(spark: SparkSession, source_dir: str, table: str = "ratings") -> DataFrame:
    """Profile of a stored table as it is."""
    return profiling.table_profile(read_table(spark, source_dir, table))


def orphan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings referring to a missing viewer or movie."""
    return ops.orphan_ratings(*_three(spark, source_dir))


def dedupe_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current valid rating per viewer and movie."""
    return ops.dedupe_ratings(read_table(spark, source_dir, "ratings"))


def rating_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows per data-quality check."""
    return profiling.rating_quality_report(*_three(spark, source_dir))


def upsert_rating_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the validated rating text drop into the rating table, which is kept in the shared folder.

    There is one table for each state of the stored ratings, so a rerun of the same drop finds it merged.
    """
    ratings = read_table(spark, source_dir, "ratings")
    lines = read_table(spark, source_dir, "rating_lines")
    table = f"{shared_root(spark)}/reelrank/rating-tables/{fingerprint(ratings)}"
    return merge.merge_drop_into_table(ratings, lines, table)
