"""Helpers to compare a Spark result with its SQL definition run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = (
    "registry_export",
    "export_files",
    "release_organizations",
    "release_trials",
    "release_conditions",
    "release_interventions",
    "release_trial_conditions",
    "release_trial_interventions",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def normalize(rows, ordered: bool):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return rows if ordered else sorted(rows, key=_key)


def sql_is_ordered(sql: str) -> bool:
    tail = sql.strip().upper().rsplit(")", 1)[-1]
    return "ORDER BY" in tail


def compare(spark_df, con, sql: str):
    """Return None when equal, else a short description of the difference."""
    ordered = sql_is_ordered(sql)
    got = normalize([tuple(r) for r in spark_df.collect()], ordered)
    res = con.execute(sql)
    want = normalize(res.fetchall(), ordered)
    cols = [d[0] for d in res.description]
    if list(spark_df.columns) != cols:
        return f"columns {spark_df.columns} != {cols}"
    if got != want:
        gs, ws = set(got), set(want)
        return (
            f"{len(got)} rows vs {len(want)}; only spark: {sorted(gs - ws, key=_key)[:3]}; "
            f"only sql: {sorted(ws - gs, key=_key)[:3]}"
        )
    return None
