"""Token ids on disk as wavelet matrices: one compressed row per shard, searchable without decoding.

A wavelet matrix keeps one bit-plane per bit of the ids. Each plane holds that
bit of every id, in the order left by a stable split of all higher planes into
zeros and ones. Counting the ones before a position leads from plane to plane,
which gives any token, the number of times an id occurs, and where.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.token_ids import encode_in_blocks
from reelrank.sources.workspace import materialise

SHARD_TOKENS = 4_000_000
SHARD_SCHEMA = (
    "partition int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, n_planes int, planes binary"
)
_BLOCK = 512  # bits between stored counts of ones


class WaveletMatrix:
    """Token access, counting and occurrence lookup over one shard's bit-planes."""

    def __init__(self, planes: bytes, n_planes: int, size: int):
        width = -(-size // _BLOCK) * _BLOCK // 8
        self.size, self.n_planes = size, n_planes
        self._planes = np.frombuffer(planes, np.uint8).reshape(n_planes, width)
        self._zeros = [size - int(np.bitwise_count(plane).sum()) for plane in self._planes]
        self._ranks: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        ids = np.asarray(ids, np.uint32)
        n_planes = max(1, int(ids.max(initial=0)).bit_length())
        order = ids.astype(np.uint16) if n_planes <= 16 else ids
        width = -(-len(ids) // _BLOCK) * _BLOCK // 8
        planes = np.zeros((n_planes, width), np.uint8)
        for level in range(n_planes):
            ones = (order >> (n_planes - 1 - level)) & 1 != 0
            packed = np.packbits(ones)
            planes[level, : len(packed)] = packed
            order = np.concatenate([order[~ones], order[ones]])
        return cls(planes.tobytes(), n_planes, len(ids))

    def to_bytes(self) -> bytes:
        return self._planes.tobytes()

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self._planes[level], count=self.size).view(bool)

    def _ones_before(self, level: int, position: int) -> int:
        """Rank: ones of a plane before ``position``, from the stored count of its block and the bits after it."""
        if level not in self._ranks:
            per_block = np.bitwise_count(self._planes[level]).reshape(-1, _BLOCK // 8).sum(1, dtype=np.int64)
            self._ranks[level] = np.concatenate([[0], np.cumsum(per_block)])
        block = position // _BLOCK
        bits = np.unpackbits(self._planes[level][block * _BLOCK // 8 : -(-position // 8)], count=position % _BLOCK)
        return int(self._ranks[level][block]) + int(bits.sum())

    def token(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level in range(self.n_planes):
            bit = int(self._planes[level][position // 8] >> (7 - position % 8)) & 1
            ones = self._ones_before(level, position)
            position = self._zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where all occurrences of ``token`` stand together below the last plane."""
        start, stop = 0, self.size
        if token >> self.n_planes:
            return 0, 0
        for level in range(self.n_planes):
            before, through = self._ones_before(level, start), self._ones_before(level, stop)
            if token >> (self.n_planes - 1 - level) & 1:
                start, stop = self._zeros[level] + before, self._zeros[level] + through
            else:
                start, stop = start - before, stop - through
        return start, stop

    def count(self, token: int) -> int:
        start, stop = self._range(token)
        return stop - start

    def positions(self, token: int) -> np.ndarray:
        """Select: ascending positions of ``token``, followed from the last plane back to the first."""
        found = np.arange(*self._range(token))
        for level in reversed(range(self.n_planes)):
            if not len(found):
                break
            bits = self._bits(level)
            if token >> (self.n_planes - 1 - level) & 1:
                found = np.flatnonzero(bits)[found - self._zeros[level]]
            else:
                found = np.flatnonzero(~bits)[found]
        return found

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the split of each plane from the last to the first."""
        values = np.zeros(self.size, np.uint16 if self.n_planes <= 16 else np.uint32)
        for level in reversed(range(self.n_planes)):
            bits, split = self._bits(level), values
            values = np.empty_like(split)
            values[~bits] = split[: self._zeros[level]]
            values[bits] = split[self._zeros[level] :] | (1 << (self.n_planes - 1 - level))
        return values.astype(np.uint32)


def write_token_shards(
    documents: DataFrame, path: str, vocabulary: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``doc_id, text`` and write shards of whole documents in ascending ``doc_id`` order.

    A null or empty text is the end id alone. Rows with a null id come first;
    rows that share an id keep an order fixed by their text. Other columns are
    ignored. A shard closes at ``shard_tokens`` ids or just past them.
    """
    end = end_id.to_bytes(4, "little")

    def build(batches):
        import pandas as pd
        from pyspark import TaskContext

        partition, shard = TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def close():
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(encoded), "<u4"))
            row = (partition, shard, matrix.size, doc_ids, [len(e) // 4 for e in encoded], matrix.n_planes, matrix.to_bytes())
            return pd.DataFrame([row], columns=[field.split()[0] for field in SHARD_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encode_in_blocks(vocabulary, batch["text"])):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    doc_ids, encoded, size, shard = [], [], 0, shard + 1
        if encoded:
            yield close()

    (
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInPandas(build, SHARD_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of stored shards: ``doc_id, start, ids``; ``start`` counts the ids of all documents before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches):
        import pandas as pd

        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = WaveletMatrix(row.planes, row.n_planes, row.n_tokens).decode().astype("<u4").tobytes()
                stops = np.cumsum(row.doc_tokens)
                starts = stops - row.doc_tokens
                for k in range(0, len(stops), 2000):
                    part = slice(k, k + 2000)
                    yield pd.DataFrame(
                        {
                            "partition": row.partition,
                            "shard": row.shard,
                            "doc_id": pd.array(row.doc_ids[part], "Int64"),
                            "in_shard": starts[part],
                            "ids": [ids[4 * a : 4 * b] for a, b in zip(starts[part], stops[part])],
                        }
                    )

    documents = shards.mapInPandas(decode, "partition int, shard int, doc_id long, in_shard long, ids binary")
    # Written, so that Spark knows how small it is and leaves the ids where they are.
    starts = materialise(_shard_starts(shards), "shard-starts")
    return documents.join(starts, ["partition", "shard"]).select(
        "doc_id", (F.col("first") + F.col("in_shard")).alias("start"), "ids"
    )


def _shard_starts(shards: DataFrame) -> DataFrame:
    """Ids before each shard: a running sum over partitions, then one inside each partition."""
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = (
        shards.groupBy("partition")
        .agg(F.sum("n_tokens").alias("n"))
        .select("partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("partition").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (
        shards.select("partition", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside"))
        .join(partitions, "partition")
        .select("partition", "shard", (F.col("before") + F.col("inside")).alias("first"))
    )


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each stored shard, answered by rank alone."""

    def count(batches):
        for batch in batches:
            batch["occurrences"] = [
                WaveletMatrix(r.planes, r.n_planes, r.n_tokens).count(token) for r in batch.itertuples(index=False)
            ]
            yield batch[["partition", "shard", "occurrences"]]

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInPandas(count, "partition int, shard int, occurrences long")
