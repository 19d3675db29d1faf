"""Ranking: per-group top-k and the greedy genre-diversifying re-rank.

Scores are compared after rounding to ``SCORE_DIGITS`` decimals, so values
that differ only by floating-point summation order count as ties and fall to
the stated tie-break.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.sizing import attach_single_row

SCORE_DIGITS = 10


def comparable(score: Column) -> Column:
    """A score rounded for ranking and tie detection."""
    return F.round(score, SCORE_DIGITS)


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1.

    Filtering ``row_number`` on a literal plans a group limit that trims each
    partition to ``k`` rows per group before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def _diversity(candidate: Column, picked: Column, genres_field: str) -> Column:
    """min over picked s of 1 - |set(G(c)) & set(G(s))| / len(G(c)); 1.0 for an empty or null G(c)."""
    own = candidate[genres_field]
    length = F.size(own)
    overlap = F.aggregate(
        picked,
        F.lit(float("inf")),
        lambda m, s: F.least(
            m,
            F.lit(1.0)
            - F.coalesce(F.size(F.array_intersect(own, s[genres_field])), F.lit(0)) / length,
        ),
    )
    return F.when(own.isNull() | (length == 0), F.lit(1.0)).otherwise(overlap)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; lambdas do not share common subexpressions."""
    return F.get(F.transform(F.array(value), body), 0)


def diversify(
    candidates: Column,
    n: int,
    weight: float = 0.3,
    score_field: str = "score",
    genres_field: str = "genres",
) -> Column:
    """Greedy maximal-marginal-relevance re-rank of an array of candidate structs.

    ``candidates`` is in candidate order, best first; its head is the first
    pick. Each later pick is the remaining candidate with the largest
    ``(1 - weight) * score + weight * diversity``, where diversity is the
    least ``1 - |shared genres| / len(own genres)`` against the picks so far
    (overlap is divided by the candidate's own list length, repeats
    included). Ties go to the earlier candidate. It stops after ``n`` picks
    or when no candidate remains, and returns the picks in order.

    The fold runs inside one row per request, so the sequential choice costs
    ``n`` passes over at most a few dozen candidates and never leaves the JVM.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    weight_col = F.lit(float(weight))
    keep_col = F.lit(round(1.0 - float(weight), 12))

    def step(state: Column, _unused: Column) -> Column:
        picked = state["picked"]
        remaining = state["remaining"]
        valued = F.transform(
            remaining,
            lambda c: F.struct(
                c.alias("c"),
                comparable(keep_col * c[score_field] + weight_col * _diversity(c, picked, genres_field)).alias("v"),
            ),
        )

        def choose(values: Column) -> Column:
            best = F.aggregate(
                F.slice(values, 2, F.greatest(F.size(values), F.lit(1))),
                F.get(values, 0),
                lambda acc, x: F.when(x["v"] > acc["v"], x).otherwise(acc),
            )["c"]
            return let(
                best,
                lambda b: F.struct(
                    F.concat(picked, F.array(b)).alias("picked"),
                    F.filter(remaining, lambda c: c["_pos"] != b["_pos"]).alias("remaining"),
                ),
            )

        return let(valued, choose)

    def run(indexed: Column) -> Column:
        start = F.struct(
            F.slice(indexed, 1, 1).alias("picked"),
            F.slice(indexed, 2, F.greatest(F.size(indexed), F.lit(1))).alias("remaining"),
        )
        rounds = F.array_repeat(F.lit(0), F.greatest(F.least(F.lit(n - 1), F.size(indexed) - 1), F.lit(0)))
        done = F.aggregate(rounds, start, step)
        return F.transform(done["picked"], lambda c: c.dropFields("_pos"))

    return let(F.transform(candidates, lambda c, i: c.withField("_pos", i)), run)


def ordered_sequence(df: DataFrame, order_col: str, out_col: str = "seq", buckets: int = 256) -> DataFrame:
    """Number the rows 1, 2, ... in ascending ``order_col`` without gathering them in one task.

    Rows are cut into at most ``buckets`` value ranges at approximate
    quantiles; each range counts its rows, the running total of those few
    counts gives each range its offset, and rows are numbered within their
    range. Values of ``order_col`` are expected to be unique.
    """
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order_col, probabilities, 10_000).alias("_cuts"))
    value = F.col(order_col)
    bucketed = (
        attach_single_row(df, cuts)
        .withColumn("_bucket", F.size(F.filter(F.col("_cuts"), lambda c: c < value)))
        .drop("_cuts")
    )
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )
