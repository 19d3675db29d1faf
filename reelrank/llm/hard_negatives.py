"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Scores are inner products. Each vector is cut into segments, of which the mean
and the deviation are kept. The product of two segments is the product of their means,
give or take that of their deviations, so these few numbers bound a score from
both sides. Pairs that the bounds rule out are dropped; the others are bounded
again with shorter segments, and only what is left is scored exactly.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_k_per_group
from reelrank.sources.workspace import materialise

SEGMENTS = (16, 2)
# Anchors and rows are compared in groups of about so many of each, and inside a group so many anchors at a time.
ANCHOR_GROUP, ROW_GROUP, STRIP = 32_768, 16_384, 128


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or has a null or non-finite component."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(doubles, lambda x: F.floor(x * scale).cast("double")))


def summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of segments of ``length`` components, scaled so that plain products bound the score."""
    cut = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).reshape(len(vectors), -1, length)
    return cut.mean(2) * length**0.5, cut.std(2) * length**0.5


def _products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs of rows: one matrix product if they are many, else pair by pair."""
    if 16 * len(i) > len(left) * len(right):
        return (left @ right.T)[i, j]
    return np.einsum("ij,ij->i", left[i], right[j])


def pairs_within(anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Allowed pairs ``i, j`` whose exact score lies between ``low`` and ``high`` of the anchor, and that score."""
    i, j = np.nonzero(allowed)
    for length in SEGMENTS:
        (mean, deviation), (row_mean, row_deviation) = summaries(anchors, length), summaries(rows, length)
        middle = _products(mean, row_mean, i, j)
        spread = _products(deviation, row_deviation, i, j) * (1 + 1e-9) + 1e-6 * (1 + abs(middle))
        near = (middle + spread >= low[i]) & (middle - spread <= high[i])
        i, j = i[near], j[near]
    score = _products(anchors, rows, i, j)
    inside = (score >= low[i]) & (score <= high[i])
    return i[inside], j[inside], score[inside]


def _first(i: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best pairs of each ``i``: by score downwards, then by id."""
    order = np.lexsort((ids, -score, i))
    begin = np.searchsorted(i[order], i[order])
    return order[np.arange(len(order)) - begin < k]


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, with zeros after the end of shorter ones."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _strips(anchors, rows):
    """The anchors in strips, each with its matrix, and the matrix of all rows."""
    width = max(anchors["components"].map(len).max(), rows["components"].map(len).max(), 1)
    matrix = _matrix(rows["components"], width)
    for k in range(0, len(anchors), STRIP):
        part = anchors.iloc[k : k + STRIP]
        yield part, _matrix(part["components"], width), matrix


def _positives_in(k: int):
    def find(anchors, rows):
        import pandas as pd

        found = []
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for part, left, right in _strips(anchors, rows) if len(anchors) and len(rows) else ():
            own = part["vec_id"].to_numpy()
            allowed = (part["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids)
            # The k-th best score among the rows with the best means is a score to beat.
            mean, row_mean = summaries(left, SEGMENTS[-1])[0], summaries(right, SEGMENTS[-1])[0]
            guess = np.where(allowed, mean @ row_mean.T, -np.inf)
            low = np.full(len(part), -np.inf)
            if 4 * k < len(rows):
                tried = np.argpartition(-guess, 4 * k, axis=1)[:, : 4 * k]
                scores = np.einsum("ij,ikj->ik", left, right[tried])
                scores[~np.take_along_axis(allowed, tried, 1)] = -np.inf
                low = np.sort(scores, axis=1)[:, -k]
            i, j, score = pairs_within(left, right, allowed, low, np.full(len(part), np.inf))
            best = _first(i, score, ids[j], k)
            found.append(pd.DataFrame({"anchor_id": own[i[best]], "positive_id": ids[j[best]], "positive_score": score[best].astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")

    return find


def _negatives_in(k: int, low_percent: int, high_percent: int):
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def find(anchors, rows):
        import pandas as pd

        found = []
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for part, left, right in _strips(anchors, rows) if len(anchors) and len(rows) else ():
            places = part["positives"].map(len).to_numpy()
            positives = np.array([pair for held in part["positives"] for pair in held])
            of = np.repeat(np.arange(len(part)), places)
            low, high = np.full(len(part), np.inf), np.full(len(part), -np.inf)
            # Where a positive scores below 0, the two limits change places and nothing lies between them.
            np.minimum.at(low, of, positives[:, 1] * low_percent / 100 - 0.5)
            np.maximum.at(high, of, positives[:, 1] * high_percent / 100 + 0.5)
            i, j, score = pairs_within(left, right, part["label"].to_numpy()[:, None] != labels, low, high)
            score = score.astype("int64")
            by_rank = np.arange(len(of)) - np.searchsorted(of, of)
            for rank in range(places.max()):
                (held,) = np.nonzero(by_rank == rank)
                own = np.full(len(part), -1)
                own[of[held]] = held
                mine = own[i]
                limit = positives[mine, 1]
                inside = (mine >= 0) & (low_percent * limit <= 100 * score) & (100 * score <= high_percent * limit)
                a, b, s, mine = i[inside], j[inside], score[inside], mine[inside]
                best = _first(a, s, ids[b], k)
                values = (part["vec_id"].to_numpy()[a[best]], *positives[mine[best]].T, ids[b[best]], s[best])
                found.append(pd.DataFrame(dict(zip(columns, values))))
        return pd.concat(found) if found else pd.DataFrame(columns=columns, dtype="int64")

    return find



def _in_groups(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], find, schema: str) -> DataFrame:
    """``find`` applied to each group of anchors with each group of rows; ids are spread over groups by hash."""
    n_anchor_groups, n_row_groups = -(-counts[0] // ANCHOR_GROUP) or 1, -(-counts[1] // ROW_GROUP) or 1

    def place(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def each(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = anchors.withColumn("anchor_group", place(n_anchor_groups)).withColumn("row_group", each(n_row_groups))
    right = rows.withColumn("row_group", place(n_row_groups)).withColumn("anchor_group", each(n_anchor_groups))
    key = ["anchor_group", "row_group"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(find, schema)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchor`` is a condition on
    ``vec_id`` that chooses the anchors. An anchor's positives are the best rows
    of its label, and the negatives of a positive are the best rows of other
    labels with a score from ``low_percent`` to ``high_percent`` of the positive's.
    Ties go to the smaller id.

    Rows without an id, a label or a vector take no part, nor do vectors with a null
    or non-finite component. Shorter vectors count as filled up with zeros. Of
    rows with the same id, the one with the smallest label and vector counts.
    Scores are exact up to 2**53.
    """
    usable = vectors.select("vec_id", "label", whole_components(F.col("embedding")).alias("components"))
    usable = usable.where("vec_id is not null and label is not null and components is not null")
    rows = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct("label", "components")).alias("row")).select("vec_id", "row.*")
    rows = materialise(rows, "vectors")
    anchors = rows.where(anchor)
    counts = anchors.count(), rows.count()

    pair = "anchor_id long, positive_id long, positive_score long"
    best = _in_groups(anchors, rows, counts, _positives_in(positives), pair)
    best = top_k_per_group(best, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    held = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.array("positive_id", "positive_score")).alias("positives"))
    anchors = materialise(anchors.join(held, "vec_id"), "anchors")
    found = _in_groups(anchors, rows, counts, _negatives_in(negatives, low_percent, high_percent), f"{pair}, negative_id long, negative_score long")
    order = [F.desc("negative_score"), F.col("negative_id")]
    return top_k_per_group(found, ["anchor_id", "positive_id"], order, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
