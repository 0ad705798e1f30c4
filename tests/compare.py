"""Helpers for comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["exam_records", "exam_csv_lines", "model_grids", "fold_predictions", "tuning_trials", "tuning_epochs",
          "metric_ledger", "orders", "customer", "lineitem"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_value(a, b, tol: float = 1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows, tol: float = 1e-7) -> str | None:
    """None when equal as multisets of rows (columns by name), else a description of the first difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        if not same_value(x, y, tol):
            return f"rows differ: {x} vs {y}"
    return None
