"""Where jobs write their tables: the shared folder the cluster names for checkpoints."""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint
    directory. Jobs never fall back to a machine-local folder, so a session
    without one is an error.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a folder every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpoints (used by iterative model fits) land in the shared folder."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/reelrank/{label}/{uuid.uuid4().hex}"


def materialise(df, label: str):
    """Write an intermediate result under the shared root and read it back.

    Used where a small result feeds several later steps: it is computed once,
    and the lineage after it is short, so a lost executor re-reads the table
    instead of recomputing its inputs.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def fingerprint(df: DataFrame, *settings) -> str:
    """A name for the state of a table's files (paths, sizes and times of change) together with some settings."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    parts = [repr(settings)]
    for file in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        status = path.getFileSystem(conf).getFileStatus(path)
        parts.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def saved(spark: SparkSession, name: str, build: Callable[[str], None]) -> str:
    """The folder ``name`` under the shared root, built on first use.

    ``build`` writes to a new folder, which then takes the name by a rename: a run
    that dies leaves nothing behind under that name.
    """
    path = f"{shared_root(spark)}/reelrank/{name}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        building = fresh_dir(spark, "building")
        build(building)
        store.mkdirs(folder.getParent())
        if not store.exists(folder) and not store.rename(spark._jvm.org.apache.hadoop.fs.Path(building), folder):
            raise OSError(f"{building} could not be renamed to {path}")
    return path
