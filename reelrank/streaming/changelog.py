"""Exactly-once micro-batch output and merge-on-read keyed tables.

Each micro-batch writes its rows under ``<table>/batch_id=<id>``, replacing
whatever an earlier attempt of the same batch left there. A micro-batch that
is replayed after a failure therefore rewrites the same rows instead of adding
them again, and together with the query's checkpoint this makes the output
exactly once.

A keyed table keeps, per batch, the new values of the keys that batch changed;
readers take the newest value of each key (merge on read).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.workspace import folder_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")


def open_table(rows: DataFrame, table_dir: str) -> None:
    """Give a new table an empty first batch with the columns of ``rows``, so that it can be read before input arrives."""
    spark = rows.sparkSession
    if not folder_exists(spark, table_dir):
        write_batch(spark.createDataFrame([], rows.schema), table_dir, -1)


def read_appended(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All rows appended by every batch, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} long")
    return reader.parquet(table_dir).drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The newest value of each key across batches.

    The newest row is the maximum of ``(batch_id, row)`` per key, an
    aggregate combined map-side.
    """
    rows = spark.read.parquet(table_dir)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
