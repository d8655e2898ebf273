"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["teams", "team_pages", "landed_files", "load_log", "player_stats_raw", "players_current", "merge_inputs"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
        except (TypeError, ValueError):
            return str(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    assert len(a) == len(b)
    assert a == b


def raw_rows(spark, records: list[dict]):
    """A raw-table DataFrame from partial records; unnamed columns are NULL."""
    import datetime as dt

    from hoopline.functions.layout import RAW_COLUMNS, raw_schema

    default_ts = dt.datetime(2025, 10, 1, 23, 30, tzinfo=dt.timezone.utc)
    full = []
    for r in records:
        row = {c: None for c in RAW_COLUMNS}
        row["_load_timestamp"] = default_ts
        row.update(r)
        full.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, raw_schema())
