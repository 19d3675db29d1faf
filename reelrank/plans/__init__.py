"""Runnable jobs: each reads the stored tables under a source folder and returns its result.

Every job has the signature ``job(spark, source_dir, **parameters)``, reads
only the tables it needs with explicit schemas and returns a lazy DataFrame,
except where it must write tables (ingestion, models), in which case it
writes them under the session's shared folder and returns what it wrote.
``reference_sql(name)`` gives the plain SQL statement of a job's result where
one exists, used to test the job against another engine.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a job, over views named after the stored tables."""
    return resources.files("reelrank.plans").joinpath("sql", f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files("reelrank.plans").joinpath("sql", f"{name}.sql").is_file()
