"""Text quality by repetition: inside a document, and of its lines across the documents of a host.

Menus, notices and other boilerplate repeat over many documents of a host.
Such lines are worth removing, and a document that is little else is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import WHITE_SPACE, whole_text, words_of
from reelrank.operators.ranking import let
from reelrank.sources.workspace import materialise

WINDOW_WORDS = 8


def repeated_words(words: str) -> Column:
    """Words of the array column ``words`` that stand in a window of 8 which occurs twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))

    def covered(hashes):
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: let(F.sort_array(twins(o)), total))

    def twins(o):
        alike = F.filter(o, lambda s, k: (s["h"] == F.get(o, k - 1)["h"]) | (s["h"] == F.get(o, k + 1)["h"]))
        return F.transform(alike, lambda s: s["i"])

    def total(at):
        # Each window adds the words up to the next one, or all of its own.
        own = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    repeated = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= WINDOW_WORDS, repeated).otherwise(0)


def repetition_stats(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each document with counts over its whole text (null: empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``.
    """
    keep = [c for c in columns if c not in ("_text", "_words")]
    split = documents.select(*keep, whole_text().alias("_text"), words_of(whole_text()).alias("_words"))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        repeated_words("_words").cast("long").alias("n_repeat_words"),
    )


def row_key() -> Column:
    """Identifies a document by id, host and text; equal rows share it and every decision."""
    return F.xxhash64("doc_id", "source", "text")


def document_lines(documents: DataFrame) -> DataFrame:
    """Each document's distinct lines: ``row_key, host, content, line, n_words, n_chars``.

    Lines are compared in lower case, with digits alike and white space joined.
    """
    lines = F.split(whole_text(), "\n", -1)

    def normal(line):
        return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITE_SPACE, " "))

    entries = F.transform(
        F.filter(F.transform(lines, normal), lambda line: line != ""),
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.size(F.split(line, " ")).alias("n_words"), F.length(line).alias("n_chars")
        ),
    )
    return documents.select(
        row_key().alias("row_key"),
        F.col("source").alias("host"),
        F.xxhash64("text").alias("content"),
        F.inline(F.array_distinct(entries)),
    )


def frequent_lines(lines: DataFrame, max_documents: int = 20, min_chars: int = 15) -> DataFrame:
    """Lines ``host, line`` in more than ``max_documents`` documents of their host, however many the host has.

    Documents with the same text count once, so copies do not make their own lines frequent.
    Lines of fewer than ``min_chars`` characters are left out, as they repeat by chance.
    """
    counted = lines.where(F.col("n_chars") >= min_chars).groupBy("host", "line").agg(F.count_distinct("content").alias("n"))
    return counted.where(F.col("n") > max_documents).select("host", "line")


def depleted_documents(documents: DataFrame, min_left: float = 0.3, **limits) -> DataFrame:
    """``row_key`` of documents that keep less than ``min_left`` of their words without frequent lines.

    Each distinct line counts once. Documents without any line are not listed.
    """
    lines = materialise(document_lines(documents), "document-lines")
    frequent = materialise(frequent_lines(lines, **limits), "frequent-lines")
    same = lines["line"].eqNullSafe(frequent["line"]) & lines["host"].eqNullSafe(frequent["host"])
    hit = lines.join(frequent, same, "left_semi").groupBy("row_key").agg(F.sum("n_words").alias("frequent_words"))
    total = lines.groupBy("row_key").agg(F.sum("n_words").alias("all_words"))
    left = 1 - F.col("frequent_words") / F.col("all_words")
    return total.join(hit, "row_key").where(left < min_left).select("row_key")


def remove_frequent_lines(documents: DataFrame, **limits) -> DataFrame:
    """The documents with frequent lines cut out of their texts; all columns stay, in order.

    A document that loses every line has an empty text. Null texts stay null.
    """
    lines = materialise(document_lines(documents), "document-lines")
    frequent = materialise(frequent_lines(lines, **limits), "frequent-lines")
    same = lines["line"].eqNullSafe(frequent["line"]) & lines["host"].eqNullSafe(frequent["host"])
    cut = lines.join(frequent, same, "left_semi").groupBy("row_key").agg(F.collect_set("line").alias("_cut"))

    def stays(line):
        normal = F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITE_SPACE, " "))
        return ~F.array_contains("_cut", F.xxhash64(normal))

    cleaned = F.array_join(F.filter(F.split("text", "\n", -1), stays), "\n")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(cleaned).alias("text")
    keyed = documents.select(F.struct(*documents.columns).alias("document"), "text", row_key().alias("row_key"))
    return keyed.join(cut, "row_key", "left").select(*[text if c == "text" else f"document.{c}" for c in documents.columns])


def judge_documents(documents: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Repetition counts and verdict per document: ``doc_id``, the counts, ``base_failed`` and ``kept``.

    Reads ``doc_id, source, text``. Repeated rows give repeated results.
    """
    stats = repetition_stats(documents.withColumn("row_key", row_key()), ["doc_id", "row_key"])
    depleted = depleted_documents(documents).withColumn("depleted", F.lit(True))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = stats.join(depleted, "row_key", "left").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~(F.col("base_failed") | F.coalesce("depleted", F.lit(False)))).drop("row_key", "depleted")
