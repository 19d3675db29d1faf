"""Benchmark passages inside documents, by SimHash fingerprints of windows of the items' own lengths.

A window and an item are compared exactly only if their 64-bit fingerprints lie
within a Hamming radius. Fingerprints are cut into blocks: two within the radius
differ little in at least one block, so an index of each item's blocks with all
small errors spelled out finds every such pair by equality.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import whole_text
from reelrank.operators.ranking import let
from reelrank.sources.workspace import materialise

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Two texts of similarity 0.8 differ in about 10 of 64 bits, with a deviation below 3; 23 is over four deviations away.
RADIUS, BLOCKS = 23, 8
_WIDTH = 64 // BLOCKS
# Distinct item shingles that are broadcast at once, about 50 bytes each.
BROADCAST_SHINGLES = 1_000_000
_ERRORS = [
    sum(1 << bit for bit in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(_WIDTH), n)
]


def plain_words(text: Column) -> Column:
    """Words in lower case without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words, make) -> Column:
    """``make`` of each run of five words; none for a shorter array."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    runs = F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, runs)


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of that bit over the shingles' hashes, repeated shingles counting again."""

    def majority(hashes):
        def bit(value, k):
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k))
            return value.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), k)).otherwise(F.lit(0).cast("bigint")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), bit)

    return let(F.transform(shingles, lambda s: F.xxhash64(s)), majority)


def numbered(shingles: Column) -> Column:
    """Shingles with the number of equal ones before them, so that set operations respect repeats."""
    return let(
        shingles,
        lambda a: F.transform(a, lambda s, k: F.concat_ws(" ", F.size(F.filter(F.slice(a, 1, k), lambda x: x == s)), s)),
    )


def _block(value: Column, k: int) -> Column:
    return F.shiftrightunsigned(value, k * _WIDTH).bitwiseAND(F.lit((1 << _WIDTH) - 1).cast("bigint"))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, size, shingles, fingerprint``; items of fewer than five words are left out, as they match nothing."""
    words = benchmark.select("item_id", plain_words(whole_text()).alias("words")).distinct()
    rows = words.where(F.size("words") >= SHINGLE_WORDS).select(
        "item_id", F.size("words").alias("size"), _shingles(F.col("words"), lambda *w: F.concat_ws(" ", *w)).alias("shingles")
    )
    return rows.withColumn("fingerprint", fingerprint(F.col("shingles")))


def _stretches(documents: DataFrame, items: DataFrame, longest: int) -> DataFrame:
    """Parts of documents around places where a shingle of some item starts.

    ``doc_id, n_words, size, first, words, places``: ``words`` are up to
    ``2 * longest`` words from place ``first`` on, and ``places`` are the shared
    ones among them, by the size of the item. Everything else has nothing in common with the
    benchmark and stays where it is: only these short parts are moved.
    """
    known = items.select("size", F.explode("shingles").alias("shingle"))
    known = known.select(F.xxhash64(F.split("shingle", " ")).alias("hash"), "size").distinct()
    known = materialise(known, "benchmark-shingles")
    # One-element generators keep the optimizer from copying these costly expressions into filters.
    words = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.explode(F.array(plain_words(whole_text()))).alias("words"))
    hashes = _shingles(F.col("words"), lambda *w: F.xxhash64(F.array(*w)))
    # Worked out before they are exploded: then the words beside them are copied only for places that are shared.
    hashed = words.select("*", F.explode(F.array(hashes)).alias("hashes"))
    places = hashed.select("doc_id", "row_key", "words", F.posexplode("hashes").alias("place", "hash"))
    # The benchmark goes to the documents, in so many turns that each broadcast is bounded.
    turns = max(1, -(-known.count() // BROADCAST_SHINGLES))
    shared = [places.join(F.broadcast(known.where(F.pmod("hash", F.lit(turns)) == turn)), "hash") for turn in range(turns)]
    part = F.floor(F.col("place") / longest).cast("int")
    parts = F.explode(F.array_distinct(F.array(part, F.greatest(part - 1, F.lit(0))))).alias("part")
    near = reduce(DataFrame.union, shared).select("doc_id", "row_key", "size", "place", "words", parts)
    first = F.col("part") * longest
    near = near.select("doc_id", "row_key", "size", "place", F.size("words").alias("n_words"), first.alias("first"), F.slice("words", first + 1, 2 * longest).alias("words"))
    whole = [F.first(column).alias(column) for column in ("doc_id", "n_words", "words")]
    return near.groupBy("row_key", "size", "first").agg(*whole, F.sort_array(F.collect_set("place")).alias("places"))


def _windows(stretches: DataFrame, longest: int) -> DataFrame:
    """Item-sized windows ``doc_id, size, start, shingles`` with enough shared shingles to pass the similarity.

    A window may slide right until it starts on a shared shingle or meets the
    end of the document without losing similarity; other starts are not needed.
    A document shorter than the item is one window. A stretch has the windows that start in its first half.
    """
    n_shingles = F.col("size") - (SHINGLE_WORDS - 1)
    need = F.ceil(n_shingles * (2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)) - 1e-9).cast("int")
    last = F.greatest(F.col("n_words") - F.col("size"), F.lit(0))
    end = F.col("first") + longest
    dense = F.filter(
        "places", lambda p, k: (p <= last) & (p < end) & (F.get("places", k + need - 1) < p + n_shingles)
    )
    short_need = F.ceil(n_shingles * MIN_SIMILARITY - 1e-9).cast("int")
    enough = F.when(F.col("n_words") < F.col("size"), short_need).otherwise(need)
    at_end = (F.get("places", F.size("places") - enough) >= last) & (last >= F.col("first")) & (last < end)
    tail = F.when(at_end, F.array(last)).otherwise(F.array().cast("array<int>"))
    starts = stretches.select("doc_id", "size", "first", "words", F.explode(F.array_distinct(F.concat(dense, tail))).alias("start"))
    window = F.slice("words", F.col("start") - F.col("first") + 1, F.col("size"))
    return starts.select("doc_id", "size", "start", window.alias("window")).select(
        "doc_id", "size", "start", _shingles(F.col("window"), lambda *w: F.concat_ws(" ", *w)).alias("shingles")
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, similarity`` for each benchmark item that a document holds.

    The similarity is the weighted Jaccard index of five-word shingles, each
    weighing as often as it occurs, between the item and the best window of its
    length; ``start`` is that window's first word. Pairs below 0.8 are left out,
    and so are documents and items of fewer than five words and items without an id. Null texts are
    empty, repeated rows count once, and other columns are ignored.
    """
    items = materialise(benchmark_items(benchmark), "benchmark-items")
    longest = items.agg(F.max("size")).first()[0] or SHINGLE_WORDS
    stretches = materialise(_stretches(documents, items, longest), "shared-stretches")
    windows = _windows(stretches, longest).withColumn("fingerprint", fingerprint(F.col("shingles")))

    def with_blocks(rows):
        blocks = F.array(*[F.struct(F.lit(k).alias("block"), _block(F.col("fingerprint"), k).alias("bits")) for k in range(BLOCKS)])
        return rows.select("*", F.inline(blocks))

    errors = F.lit(_ERRORS).cast("array<bigint>")
    index = with_blocks(items.select("item_id", "size", "fingerprint")).select(
        "item_id", "size", F.col("fingerprint").alias("item_fingerprint"), "block",
        F.explode(F.transform(errors, lambda e: e.bitwiseXOR(F.col("bits")))).alias("bits"),
    )
    index = materialise(index, "fingerprint-index")  # many entries to an item: Spark should see their real size
    probes = with_blocks(windows)
    differ = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    # A pair can meet in several blocks; the first of them reports it.
    first = F.coalesce(*[F.when(F.bit_count(_block(differ, k)) <= RADIUS // BLOCKS, F.lit(k)) for k in range(BLOCKS)])
    near = probes.join(index, ["size", "block", "bits"]).where((F.bit_count(differ) <= RADIUS) & (F.col("block") == first))
    near = near.join(
        items.select("item_id", F.col("fingerprint").alias("item_fingerprint"), F.col("shingles").alias("item_shingles")),
        ["item_id", "item_fingerprint"],
    )
    both = F.size(F.array_intersect(numbered(F.col("shingles")), numbered(F.col("item_shingles"))))
    similarity = let(both, lambda n: n / (F.size("shingles") + F.size("item_shingles") - n))
    scored = near.select("doc_id", "item_id", "start", similarity.alias("similarity")).where(F.col("similarity") >= MIN_SIMILARITY)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
