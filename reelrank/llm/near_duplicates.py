"""Near-duplicate documents by MinHash signatures, searched through a multi-index Hamming join.

A signature is cut into 8 chunks. If two signatures differ in at most 15
places, some chunk differs in at most one, so keys that leave out one place of
a chunk at a time bring every such pair together, and most pairs that differ
in more. Those that share a key and differ in at most ``MAX_DISTANCE`` places
are candidates, to be confirmed on their full shingle sets.

Documents with equal sets form a class and are compared as one. Classes whose
signatures are close, directly or through others, form a family, and a link can
only lie inside a family. Each family's shingle sets are then compared exactly,
in blocks. Both steps return no more than a spanning forest of what they find,
so the pairs of a large group are never listed.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.sources.workspace import materialise

CHUNKS, CHUNK_PLACES = 8, 5
PLACES = CHUNKS * CHUNK_PLACES
# Signatures of two texts of similarity 0.8 differ in 8 places on average, and in more than 20 once in 200,000 pairs.
MAX_DISTANCE = 20
# Large groups are compared two blocks at a time: so many signatures, or shingle sets, make a block.
SIGNATURE_BLOCK, SET_BLOCK = 4000, 300

_random = np.random.default_rng(20)
_ODD = _random.integers(0, 1 << 63, (3, PLACES), np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[2, 0]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text, ASCII letters in lower case.

    Words are runs of anything but ASCII white space. A shorter text is one
    shingle; a text without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(shingle_words, len(words))
    if not n:
        return hashes
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = _mix(mixed * _ODD[0, 0] + hashes[k : len(words) - n + 1 + k])
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature: 16 bits of the least hash under each of 40 functions."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[k : k + 4096, None] * _ODD[0] + _ODD[1]).min(0))
    return (least & np.uint64(0xFFFF)).astype("<u2")


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each signature, chunk and left-out place, in this order."""
    terms = (signatures.astype(np.uint64) * _ODD[2]).reshape(-1, CHUNKS, CHUNK_PLACES)
    keys = terms.sum(2, dtype=np.uint64)[:, :, None] - terms
    slots = np.arange(PLACES, dtype=np.uint64) * _ODD[1, 0]
    return _mix(keys.reshape(-1, PLACES) + slots).view(np.int64)


def document_sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature``; equal digests mean equal shingle sets."""

    def sketch(batches):
        import pandas as pd
        from xxhash import xxh3_128_digest

        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxh3_128_digest(s.tobytes()) for s in sets],
                    "signature": [signature(s).tobytes() for s in sets],
                }
            )

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _shared_keys(classes: DataFrame) -> DataFrame:
    """``group, class_id`` for keys that two or more classes have."""

    def index(batches):
        import pandas as pd

        for batch in batches:
            keys = chunk_keys(np.frombuffer(b"".join(batch["signature"]), "<u2").reshape(-1, PLACES))
            yield pd.DataFrame({"group": keys.ravel(), "class_id": np.repeat(batch["class_id"].to_numpy(), PLACES)})

    keys = classes.select("class_id", "signature").mapInPandas(index, "group long, class_id long")
    return keys.join(keys.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "group")


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a symmetric matrix of links connects: from the first node of each part to its others."""
    left, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            new = np.flatnonzero(linked[reached.pop()] & left)
            left[new] = False
            edges += [(root, other) for other in new.tolist()]
            reached += new.tolist()
    return edges


def close_signatures(values: list[bytes]) -> np.ndarray:
    """Which signatures differ in at most ``MAX_DISTANCE`` places."""
    signatures = np.frombuffer(b"".join(values), "<u2").reshape(-1, PLACES)
    differ = np.zeros((len(values), len(values)), np.uint8)
    for place in signatures.T:
        differ += place[:, None] != place
    return differ <= MAX_DISTANCE


def alike_sets(sets: list[np.ndarray], min_percent: int, columns: int = 16_384) -> np.ndarray:
    """Which sets share at least ``min_percent`` of their union, counted exactly by products of 0-1 matrices."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two or more sets can be shared.
    number = np.cumsum(counts > 1) - 1
    rows, place = rows[counts[place] > 1], number[place[counts[place] > 1]]
    shared = np.diag(sizes).astype(np.int64)
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    off_diagonal = ~np.eye(len(sets), dtype=bool)
    for first in range(0, int(number[-1]) + 1, columns):
        part = slice(*np.searchsorted(place, [first, first + columns]))
        block = np.zeros((len(sets), columns), np.float32)
        block[rows[part], place[part] - first] = 1
        shared += np.where(off_diagonal, block @ block.T, 0).astype(np.int64)
    return 100 * shared >= min_percent * (sizes[:, None] + sizes - shared)


def _links_in_groups(members: DataFrame, value: str, block_size: int, compare) -> DataFrame:
    """Links ``a, b`` that connect the classes of each group as ``compare`` of their values does.

    ``members`` has ``group, n, class_id`` and the value column. Groups of more
    than ``block_size`` are split by hash, and all pairs of blocks are compared.
    """

    def link(batches):
        import pandas as pd

        def connect(rows):
            ids, edges = rows[0], spanning_forest(compare(rows[1]))
            return [(ids[a], ids[b]) for a, b in edges]

        group, held = None, ([], [])
        for batch in batches:
            links = []
            for *key, class_id, content in batch[["group", "low", "high", "class_id", value]].itertuples(index=False):
                if key != group:
                    links += connect(held) if len(held[0]) > 1 else []
                    group, held = key, ([], [])
                held[0].append(class_id)
                held[1].append(content)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if len(held[0]) > 1:
            yield pd.DataFrame(connect(held), columns=["a", "b"], dtype="int64")

    blocks = F.ceil(F.col("n") / block_size).cast("int")
    placed = members.withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
    # One block alone, or with each other block: two blocks together also cover the pairs inside them.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (F.col("blocks") == 1) | (k != F.col("block")))
    spread = placed.withColumn("other", F.explode(others))
    spread = spread.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class_id", value)
    # In order of class_id, the smallest class of a part is its root in every block, so few steps are left to join them.
    spread = spread.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "class_id")
    return spread.mapInPandas(link, "a long, b long")


def _shingle_sets(documents: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """``group, n, class_id, shingles`` of the given classes, from the document that stands for each."""

    def build(batches):
        import pandas as pd
        from xxhash import xxh3_128_digest

        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            own = [xxh3_128_digest(s.tobytes()) == d for s, d in zip(sets, batch["digest"])]
            rows = batch[["group", "n", "class_id"]].assign(shingles=[s.view(np.int64) for s in sets])
            yield rows[own]

    stands = classes.select(F.col("doc_id").alias("stand"), "group", "n", "class_id", "digest")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(stands, F.col("doc_id").eqNullSafe(F.col("stand"))).select("group", "n", "class_id", "digest", "text")
    return texts.mapInPandas(build, "group long, n long, class_id long, shingles array<long>")


def near_duplicate_classes(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked if ``100 * shared >= min_percent * all`` distinct
    shingles, and ``component_id`` is the smallest id reachable over links.
    ``kept`` marks the document with that id. Null and empty texts have no
    shingles and are linked with nothing. Other columns are ignored, and
    repeated rows give repeated results. ``min_percent`` should be 80 or more:
    pairs that are less alike can lie beyond the distance of the search.
    """
    sketches = materialise(document_sketches(documents, shingle_words), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("digest")
    classes = classes.agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    classes = materialise(classes.withColumn("class_id", F.monotonically_increasing_id()), "classes")
    keys = _shared_keys(classes).join(classes.select("class_id", "signature"), "class_id")
    close = _links_in_groups(keys, "signature", SIGNATURE_BLOCK, close_signatures)
    families = materialise(connected_components(close), "families")
    sizes = families.groupBy("component").agg(F.count("*").alias("n"))
    families = families.join(sizes, "component").select(F.col("component").alias("group"), "n", F.col("node").alias("class_id"))
    sets = _shingle_sets(documents, classes.join(families, "class_id"), shingle_words)
    links = _links_in_groups(sets, "shingles", SET_BLOCK, lambda values: alike_sets(values, min_percent))
    parts = connected_components(links)

    named = classes.join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
    named = named.select("digest", "doc_id", F.coalesce("component", "class_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_digest = named.join(smallest, "component").select("digest", "component_id")
    # Documents without shingles share a digest but stand alone.
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return sketches.join(by_digest, "digest", "left").select("doc_id", "n_shingles", component).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
