"""Compare a Spark result with a DuckDB statement of the same result, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "flight_messages",
    "flight_events",
    "feature_store",
    "feature_writes",
    "feature_map_batches",
    "lookup_requests",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.{digits}g}"))
    if isinstance(v, dict):
        return (2, tuple(_norm(x, digits) for x in v.values()))
    if hasattr(v, "asDict"):
        return (2, tuple(_norm(x, digits) for x in v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int,)):
        return (1, v)
    return (4, str(v))


def normalise(rows, digits: int = 10) -> list:
    return sorted(tuple(_norm(x, digits) for x in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 10) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement return the same rows."""
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, w = normalise(got, digits), normalise(want, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
    return len(g)
