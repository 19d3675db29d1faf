"""One-row results attached to every row of a table, and tables dealt into parts of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (such as a packed centroid list) to every row.

    The row is a scalar subquery: Spark computes it once, ships the value
    with the plan and evaluates no join. Callers pass only aggregates whose
    size is bounded (a vocabulary, k centroids, a fixed-length list).
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_single_row")).scalar()
    return df.withColumn("_single_row", packed).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_single_row.{c}").alias(c) for c in one_row.columns]
    )


# Rows that one task groups at most, on average. Its memory grows with them.
ROWS_PER_PART = 250_000


def in_parts(df: DataFrame, rows: int, *columns: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Deal ``df``, which has about ``rows`` rows, by ``columns`` into parts of about ``rows_per_part``.

    Left to itself, Spark merges parts by their compressed size, and well
    compressed rows then fill one task's memory. Grouping by these columns, or
    more, needs no further shuffle.
    """
    return df.repartition(max(1, math.ceil(rows / rows_per_part)), *columns)
