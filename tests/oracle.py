"""Compare a job's Spark result with its reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("ratings", "movies", "viewers", "rating_lines", "file_arrivals", "rec_requests", "signups", "new_titles")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        x = float(value)
        if math.isnan(x):
            return "nan"
        return float(f"{x:.9g}") + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    return value


def normalised_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, source_dir: str, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; return the row count."""
    names, expected = duckdb_rows(source_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalised_rows(spark_df.collect())
    want = normalised_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
