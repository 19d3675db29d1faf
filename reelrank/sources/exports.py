"""Load the ``::``-separated text exports of ratings, movies and viewers; every malformed line goes to a quarantine."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.sources import schemas

EXPORTS = {"ratings": schemas.RATINGS_TEXT, "movies": schemas.MOVIES_TEXT, "viewers": schemas.USERS_TEXT}


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def _fits(value: Column, field: T.StructField) -> Column:
    """Whether a value can stand in a column: text always can, and a number that is not an id may be empty."""
    if _is_text(field):
        return F.lit(True)
    number = value.rlike(r"^-?[0-9]+$") & value.try_cast(field.dataType).isNotNull()
    return number if field.name.endswith("_id") else number | (value == "")


def split_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``line, fields``: the fields as text, or null for a malformed line.

    A line is well formed if it has one field for each column and every number
    fits its column. Text stays exactly as it is, also when it is empty; an empty number is null.
    """
    parts = F.split("line", "::", -1)
    values = [F.get(F.col("parts"), i) for i in range(len(schema))]
    fits = reduce(and_, [_fits(value, field) for value, field in zip(values, schema)], F.size("parts") == len(schema))
    kept = F.array(*[value if _is_text(field) else F.nullif(value, F.lit("")) for value, field in zip(values, schema)])
    split = lines.select("line", F.explode(F.array(parts)).alias("parts"))
    return split.select("line", F.when(fits, kept).alias("fields"))


def typed_rows(split: DataFrame, schema: T.StructType) -> DataFrame:
    """The well-formed lines as rows of the schema."""
    values = [F.col("fields")[i].cast(field.dataType).alias(field.name) for i, field in enumerate(schema)]
    return split.where("fields is not null").select(*values)


def load_exports(spark: SparkSession, source: str, target: str, encoding: str = "UTF-8") -> DataFrame:
    """Load the exports ``source/ratings``, ``movies`` and ``viewers`` (files or folders of text files).

    Writes a typed table of each under ``target``, and the malformed lines of all to
    ``target/quarantine`` with the name of their export. Returns every line with
    ``export, line, loaded, fields``. Lines end with a carriage return, a line feed or both.
    """
    loaded = []
    for name, schema in EXPORTS.items():
        # The reader leaves bytes as they are, so another encoding can be decoded afterwards.
        lines = spark.read.text(f"{source}/{name}").select(F.decode(F.col("value").cast("binary"), encoding).alias("line"))
        split_lines(lines, schema).write.parquet(f"{target}/lines/export={name}")
        split = spark.read.parquet(f"{target}/lines/export={name}")
        typed_rows(split, schema).write.parquet(f"{target}/{name}")
        loaded.append(split.select(F.lit(name).alias("export"), "line", F.col("fields").isNotNull().alias("loaded"), "fields"))
    result = reduce(DataFrame.unionByName, loaded)
    result.where("not loaded").select("export", "line").write.parquet(f"{target}/quarantine")
    return result
