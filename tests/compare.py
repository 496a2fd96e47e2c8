"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "stations", "readings", "station_pages", "sensor_pages", "reading_pages", "geocode_cache",
    "retired_stations", "keyword_rules", "city_states", "boundaries", "aqi_breakpoints",
]


def data_dir(name: str) -> str:
    """A data folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm_value(x) for x in r) for r in rel.fetchall()]


def _split(row):
    key = tuple((x is None, str(type(x)), str(x)) for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return key, floats


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6) for x, y in zip(a, b))


def diff(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal).

    Rows are matched order-insensitively; floating values may differ by
    summation-order noise only.
    """
    problems = []
    d_cols, d_rows = rows_of_duck(con, sql)
    s_cols = spark_df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    s_rows = rows_of_spark(spark_df)
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    a = sorted(map(_split, s_rows))
    b = sorted(map(_split, d_rows))
    mismatched = [(x, y) for x, y in zip(a, b) if x[0] != y[0] or not _close(x[1], y[1])]
    if mismatched:
        problems.append(f"first mismatches (spark, duckdb): {mismatched[:limit]}")
    return problems
