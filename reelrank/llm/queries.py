"""The operators applied to the stored tables with production settings, one function of (spark, source_dir) each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    decontamination,
    language_id,
    line_frequency,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    token_store,
    url_filter,
)
from reelrank.llm.token_ids import vocabulary_file
from reelrank.sources.workspace import fresh_dir, materialise, shared_root

BASE_KINDS = ("assign", "access", "hex")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in packed sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), vocabulary_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(materialise(digests, "pieces"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    documents = _table(spark, source_dir, "documents")
    ledger = secret_scan.update_ledger(documents, f"{shared_root(spark)}/reelrank/secret-ledger")
    found = secret_scan.findings_by_document(documents, ledger, ["doc_id"])

    def of(*kinds):
        return F.filter("findings", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back and report each document's ids by position and checksum."""
    path = fresh_dir(spark, "token-shards")
    token_store.write_token_shards(_table(spark, source_dir, "documents"), path, vocabulary_file())
    n_tokens = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return token_store.read_token_shards(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    documents = _table(spark, source_dir, "documents")
    return near_duplicates.near_duplicate_classes(documents, shingle_words=3, min_percent=85)


def document_repetition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return line_frequency.judge_documents(_table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    documents = _table(spark, source_dir, "documents")
    model = quality_rules.fit_on_labels(documents, _table(spark, source_dir, "labels"))
    scored = quality_rules.score_documents(documents, model, ["doc_id"])
    return scored.select("doc_id", quality_rules.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the languages of those outside the held-out third."""
    documents = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(documents.where(~held_out))
    predicted = language_id.predict_languages(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
