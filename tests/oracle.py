"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

from utxolake.sources.tables import LEDGER_TABLES, table_path


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _plain(v):
    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def spark_rows(df):
    return [{k: _plain(r[k]) for k in df.columns} for r in df.collect()]


def assert_same(df, folder: str, sql: str, columns=None):
    """Row multisets equal (floats to 9 significant digits) over ``columns``."""
    cols, want = duck_rows(folder, sql)
    got = spark_rows(df)
    columns = columns or df.columns
    missing = [c for c in columns if c not in cols]
    assert not missing, f"oracle lacks columns {missing}"

    def key(rows):
        out = [tuple(_norm(r[c]) for c in columns) for r in rows]
        return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))

    g, w = key(got), key(want)
    assert len(g) == len(w), f"row count {len(g)} != oracle {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
