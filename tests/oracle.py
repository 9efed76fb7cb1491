"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "flight_survey",
    "coach_pay",
    "speeches",
    "state_codes",
    "geo_responses",
    "state_outlines",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if hasattr(v, "is_integer") and not isinstance(v, float):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns, places):
    return sorted(
        (tuple(_norm(r[c], places) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, folder: str, sql: str, places: int = 6):
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols, places)
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == cols, (names, cols)
    exp = rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols, places)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
