"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import Row

FEED_TABLES = (
    "feed_versions", "feed_files", "factions", "rulebooks", "stratagems", "abilities", "datasheets",
    "datasheet_abilities", "datasheet_keywords", "datasheet_wargear", "datasheet_stratagems",
    "datasheet_leaders", "events",
)


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def same_rows(spark_df, cols, duck_rows) -> tuple[bool, str]:
    got = Counter(norm(tuple(r[c] for c in cols)) for r in spark_df.collect())
    want = Counter(norm(tuple(r)) for r in duck_rows)
    if got == want:
        return True, ""
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    return False, f"spark only: {only_got}\nduckdb only: {only_want}"
