"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb



def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - _EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(0, digits - 1 - mag))
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect a DataFrame with timestamps read as UTC instants."""
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple, digits: int):
    return tuple((v is None, repr(_norm(v, digits))) for v in row)


def same_rows(spark_df, sql: str, root: str, rel: float = 1e-9) -> tuple[bool, str]:
    """True when both results hold the same rows in some order, numbers within ``rel``."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return False, f"{len(s_rows)} vs {len(d_rows)} rows"
    a = sorted((tuple(_norm(v, 17) for v in r) for r in s_rows), key=lambda r: _sort_key(r, 6))
    b = sorted((tuple(_norm(v, 17) for v in r) for r in d_rows), key=lambda r: _sort_key(r, 6))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if not bad:
        return True, f"{len(s_rows)} rows"
    return False, f"{len(bad)} of {len(a)} rows differ, e.g. {bad[:2]}"
