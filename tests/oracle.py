"""Runs a query's DuckDB SQL over the same Parquet tables and compares results as multisets."""

from __future__ import annotations

import datetime as dt
import importlib
import math
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "blotter" / "plans"
MODULES = [
    "legacy_reports",
    "records_reports",
    "saved_counts",
    "loading",
    "versions",
    "estimates",
    "spelling",
    "arrest_model",
    "history",
    "series",
    "hot_spots",
    "periods",
    "areas",
]
TABLES = ["incident_lines", "incident_records", "count_lines", "incident_entries", "landing_log", "patrol_areas"]


def sql_names() -> list[str]:
    return sorted(p.stem for p in PLANS.glob("*.sql"))


def query_function(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"blotter.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark, tables_dir: str, name: str) -> tuple[bool, str]:
    sql = (PLANS / f"{name}.sql").read_text()
    df = query_function(name)(spark, tables_dir)
    got_cols = df.columns
    got = normalized([tuple(r) for r in df.collect()])
    cols, want_rows = duckdb_rows(tables_dir, sql)
    want = normalized(want_rows)
    if got_cols != cols:
        return False, f"columns {got_cols} != {cols}"
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        return False, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
    return True, f"{len(got)} rows"
