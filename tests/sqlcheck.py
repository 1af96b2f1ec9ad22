"""Helpers for comparing jobs with SQL run in DuckDB, and locating test tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("business", "covid", "reviews", "tip", "checkin", "users")


def data_dir(name: str) -> str:
    """Folder of one table set below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the raw inputs of ``base_dir`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-insensitive comparison."""
    out = [tuple(_norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rows):
    got = normalized(spark_df.collect())
    want = normalized(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
