"""Best-fit packing of documents into fixed-length training sequences, planned on a histogram of lengths.

The plan never sees a document: it places counts of equal lengths, longest
first, into the fullest sequences that still have room. Its size depends on the
sequence length alone. Documents then take their slots by their rank among the
pieces of the same length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.token_ids import encode_in_blocks

# Pieces of one length are ranked in so many independent groups, so that a very common length is spread over tasks.
RANK_GROUPS = 1024


def token_pieces(documents: DataFrame, vocabulary: str, sequence_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces of at most ``sequence_tokens`` ids.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty
    text is the end id alone. Only a document that is too long for a sequence is
    cut; its first piece takes what is left over, all others are full. Returns
    ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian unsigned
    32-bit integers. Repeated rows give repeated pieces.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode_in_blocks(vocabulary, batch["text"])):
                ids += end
                total = len(ids) // 4
                bounds = [0, *range(total % sequence_tokens or sequence_tokens, total + 1, sequence_tokens)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "piece", "start", "length", "ids"]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: ``histogram`` maps a length to its number of pieces.

    Returns rows ``(length, first_rank, last_rank, per_sequence, first_sequence,
    offset)``: pieces of that length with those ranks fill consecutive sequences
    from ``first_sequence``, ``per_sequence`` to each, from ``offset`` on.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free ids -> runs of (first sequence, number of sequences)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = next((f for f in range(length, capacity) if open_runs.get(f)), capacity)
            each = free // length
            if free == capacity:
                first, count = sequences, -(-left // each)
                sequences += count
            else:
                first, count = open_runs[free].pop()
            placed = min(left, each * count)
            plan.append((length, rank, rank + placed - 1, each, first, capacity - free))
            full, rest = divmod(placed, each)
            for run_first, run_count, room in (
                (first, full, free - each * length),
                (first + full, int(rest > 0), free - rest * length),
                (first + full + (rest > 0), count - full - (rest > 0), free),
            ):
                if run_count and room:
                    open_runs.setdefault(room, []).append((run_first, run_count))
            rank, left = rank + placed, left - placed
    return plan


def pack_pieces(pieces: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``doc_id, piece, length``.

    Sequences are filled without gaps from offset 0. Equal rows are
    interchangeable. Lengths must lie between 1 and ``sequence_tokens``. The
    table is read three times, so pass one that is written, not a computation.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(
        F.struct(*columns).alias("row"),
        F.col("length").cast("long").alias("length"),
        F.pmod(F.xxhash64(*columns), F.lit(RANK_GROUPS)).alias("rank_group"),
    )
    counts = rows.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(histogram, sequence_tokens),
        "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "rank_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_group = Window.partitionBy("length", "rank_group").orderBy("row")
    ranked = (
        rows.withColumn("in_group", F.row_number().over(in_group) - 1)
        .join(before, ["length", "rank_group"])
        .select("row", "length", (F.col("before") + F.col("in_group")).alias("rank"))
    )
    # The plan has a few rows for each possible length, however large the corpus is.
    slot = (ranked["length"] == plan["length"]) & ranked["rank"].between(plan["first_rank"], plan["last_rank"])
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), slot).select(
        "row.*",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )
