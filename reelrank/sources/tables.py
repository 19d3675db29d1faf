"""Readers for the stored Parquet tables and for ``::``-separated text exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import schemas


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``source_dir`` with its explicit schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _read_separated(spark: SparkSession, path: str, schema, encoding: str) -> DataFrame:
    # Titles are free text: quotes carry no meaning, so quoting is switched off.
    return (
        spark.read.schema(schema)
        .option("sep", "::")
        .option("header", "false")
        .option("quote", "")
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_ratings_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read ``user::movie::stars::epoch_seconds`` files into the ratings layout.

    The epoch seconds stay in ``rated_at``; ``received_at`` is null because a
    text export does not record arrival.
    """
    raw = _read_separated(spark, path, schemas.RATINGS_TEXT, encoding)
    return raw.withColumn("received_at", F.lit(None).cast("timestamp"))


def read_movies_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read ``movie::title::genres`` files."""
    return _read_separated(spark, path, schemas.MOVIES_TEXT, encoding)


def read_users_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read ``user::gender::age::occupation::zip`` files; zip codes stay text."""
    return _read_separated(spark, path, schemas.USERS_TEXT, encoding)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)`` rows.

    Each file is read whole by one task so that line numbers are exact; drops
    are many files of bounded size, which spreads them over the cluster.
    """
    files = spark.read.text(path, wholetext=True)
    parts = F.split(F.col("value"), "\n", -1)
    exploded = files.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.size(parts).alias("num_parts"),
        F.col("value").endswith("\n").alias("ends_with_newline"),
        F.posexplode(parts).alias("pos", "line"),
    )
    # A final newline ends the last line rather than starting an empty one.
    trailing = F.col("ends_with_newline") & (F.col("pos") == F.col("num_parts") - 1)
    return exploded.where(~trailing).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )
