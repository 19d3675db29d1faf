"""Token counts of the documents in flat token files that carry no index.

A flat file is a plain run of fixed-width ids in which an end-of-document id
closes each document. Files are searched in blocks by many tasks at once; a
running maximum over the blocks of a file then joins documents that cross them.
"""

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.workspace import materialise

BLOCK_BYTES = 8_000_000


def open_store(path: str):
    """The file system and inner path of a URI or plain path, for reading or writing bytes inside tasks."""
    from pyarrow import fs

    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def document_token_counts(
    spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document of the flat files under ``path``: ``file, document, start, n_tokens, closed``.

    ``document`` numbers a file's documents from 0, ``start`` is the position of
    the first id in the file and ``n_tokens`` leaves the end id out. Two end ids
    in a row give a document of 0 tokens. Ids after the last end id form a
    document with ``closed`` false. An empty file has no documents. A file whose
    size is no multiple of ``id_bytes`` (2 or 4) is an error.
    """
    block_ids = block_bytes // id_bytes

    def search(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for file, size, block in zip(batch["path"], batch["length"], batch["block"]):
                if size % id_bytes:
                    raise ValueError(f"{file}: {size} bytes do not hold whole ids")
                store, inner = open_store(file)
                with store.open_input_file(inner) as source:
                    source.seek(block * block_ids * id_bytes)
                    ids = np.frombuffer(source.read(block_ids * id_bytes), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + block * block_ids
                is_open = bool((block + 1) * block_ids * id_bytes >= size and ids[-1] != end_id)
                if is_open:
                    ends = np.append(ends, size // id_bytes)
                rows.append((file, block, ends, is_open))
            yield pd.DataFrame(rows, columns=["file", "block", "ends", "open_end"])

    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    last_block = F.floor((F.col("length") - 1) / F.lit(block_ids * id_bytes))
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = materialise(
        blocks.repartition("path", "block").mapInPandas(
            search, "file string, block long, ends array<long>, open_end boolean"
        ),
        "document-ends",
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open_start"),
    )
    # The end before each end: the previous one of the block, or the last one of the blocks before it.
    starts = F.concat(F.array("open_start"), F.transform("ends", lambda end: end + 1))
    return (
        found.join(before, ["file", "block"])
        .select("file", "open_end", "documents_before", starts.alias("start"), F.col("ends").alias("end"))
        .select("*", F.size("end").alias("n"), F.posexplode(F.arrays_zip("start", "end")).alias("k", "span"))
        .where("span.end is not null")
        .select(
            "file",
            (F.col("documents_before") + F.col("k")).alias("document"),
            "span.start",
            (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
            (~(F.col("open_end") & (F.col("k") == F.col("n") - 1))).alias("closed"),
        )
    )
