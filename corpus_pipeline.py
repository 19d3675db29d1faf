"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. Its result is written
to the shared folder as Parquet and read again, so a lost executor costs no more
than the running stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from reelrank.llm.token_ids import vocabulary_file
from reelrank.sources.workspace import materialise, shared_root

MIN_QUALITY = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, document``: each row under a number of its own, as ids can be missing or repeated.

    The table is written, because the numbers would change if they were computed again.
    """
    return materialise(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the number as ``doc_id``."""
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of numbered rows whose ``row`` is not among ``rejected``."""
    return rows.join(materialise(rejected.select("row"), "rejected"), "row", "left_anti").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules score below 0.3."""
    model = quality_rules.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return quality_rules.score_documents(rows, model, ["document"]).where(F.col("score") >= MIN_QUALITY).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or without an id if none has any."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicate_classes(_texts(rows)).select(F.col("doc_id").alias("row"), "component_id")
    groups = materialise(groups.join(rows.select("row", F.col("document.doc_id").alias("id")), "row"), "groups")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row")
    return _without(rows, groups.join(kept, "row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _numbered(docs)
    leaks = decontamination.find_leaks(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(rows, leaks.select(F.col("doc_id").alias("row")).distinct())


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a marker and count the characters anew; no document is dropped."""
    ledger = secret_scan.update_ledger(docs, f"{shared_root(spark)}/reelrank/secret-ledger")
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = secret_scan.findings_by_document(rows, ledger, ["document"])
    text = secret_scan.redact(F.col("document.text"), F.col("findings"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[changed[c].alias(c) if c in changed else f"document.{c}" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, vocabulary_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(materialise(pieces, "pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
