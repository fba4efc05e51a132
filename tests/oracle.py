"""Compare a Spark query result with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("checklists", "hand_hygiene_rooms", "kmc_rooms", "cleanliness_checks",
          "facilities", "unit_codes", "review_lists")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, root: str, sql: str) -> tuple[list, list]:
    """Spark and DuckDB rows, normalised and sorted, over the Spark column order."""
    cols, rows = duckdb_rows(root, sql)
    assert sorted(cols) == sorted(spark_df.columns), (cols, spark_df.columns)
    order = [cols.index(c) for c in spark_df.columns]
    duck = normalized([tuple(r[i] for i in order) for r in rows])
    got = normalized([tuple(r) for r in spark_df.collect()])
    return got, duck
