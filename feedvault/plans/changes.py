"""The change log: every stored row that a delivery inserted, updated or deleted.

It is written when a delivery is published and named by the same log record, so it can't differ from
the store, and readers of changes never compare whole tables again."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.functions import casts
from feedvault.plans import store as st
from feedvault.session import written_copy

CHANGES = ("snap_id bigint, table_name string, key_values array<string>, change string, "
           "differences array<struct<column_name:string,old_value:string,new_value:string>>")


def row_hashes(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart, to compare tables without shuffling their texts."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]  # a hash passes over NULLs
    return [F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b")]


def _key_hash(s: catalog.TableSpec) -> Column:
    return F.xxhash64(F.lit(s.name), *s.key)


def _changed_keys(before: st.Store, after: st.Store, tables: list[str]) -> DataFrame:
    """Hashes of the keys whose rows differ, from the hashes of keys and rows alone; written, as mostly they are few."""
    def rows(store: st.Store, name: str, n: int) -> DataFrame:
        s = catalog.spec(name)
        return store.table(name).select(_key_hash(s).alias("_key"), *row_hashes(s.column_names), F.lit(n).alias("_n"))

    both = reduce(DataFrame.unionAll, [rows(store, t, n) for t in tables for store, n in ((before, -1), (after, 1))])
    return written_copy(both.groupBy("_key", "_a", "_b").agg(F.sum("_n").alias("_n")).where("_n <> 0").select("_key").distinct(), "changed")


def _table_changes(before: st.Store, after: st.Store, name: str, snap_id: int, keys: DataFrame | None) -> DataFrame:
    """The changes of a table among rows with these ``keys``; without any, all rows are new."""
    s = catalog.spec(name)

    def side(store: st.Store, mark: str) -> DataFrame:
        rows = store.table(name)
        if keys is not None:
            rows = rows.join(keys, _key_hash(s) == F.col("_key"), "left_semi")
        return rows.select(*[F.col(c).cast("string").alias(f"{mark}{c}") for c in s.column_names], F.lit(True).alias(mark))

    if keys is None:
        both = side(after, "_new").select("*", *[F.lit(None).cast("string").alias(f"_old{c}") for c in s.column_names], F.lit(None).cast("boolean").alias("_old"))
    else:
        both = side(before, "_old").join(side(after, "_new"), [F.col(f"_old{k}") == F.col(f"_new{k}") for k in s.key], "full_outer")
    old, new = (lambda c: F.col(f"_old{c}")), (lambda c: F.col(f"_new{c}"))
    changed = F.array(*[F.when(~old(c).eqNullSafe(new(c)), F.struct(F.lit(c).alias("column_name"), old(c).alias("old_value"), new(c).alias("new_value"))) for c in s.column_names])
    kind = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").otherwise("updated")
    key = F.array(*[F.coalesce(new(k), old(k)) for k in s.key])
    return both.select(F.lit(snap_id).cast("bigint").alias("snap_id"), F.lit(name).alias("table_name"), key.alias("key_values"), kind.alias("change"),
                       F.filter(changed, lambda d: d.isNotNull()).alias("differences")).where(F.size("differences") > 0)


def write_changes(before: st.Store, after: st.Store, snap_id: int, root: str) -> str | None:
    """Write how ``after`` differs from ``before``, but for import times; None where no table was written."""
    tables = [t for t in catalog.BY_NAME if t in after.paths and after.paths[t] != before.paths.get(t)]
    if not tables:
        return None
    path = f"{root}/changes/{snap_id}-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        filled = [t for t, empty in zip(tables, pool.map(lambda t: before.table(t).isEmpty(), tables)) if not empty]
    keys = _changed_keys(before, after, filled) if filled else None
    parts = [_table_changes(before, after, t, snap_id, keys if t in filled else None) for t in tables]
    reduce(DataFrame.union, parts).write.partitionBy("table_name").option("compression", "zstd").parquet(path)
    return path


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every logged change: the delivery, table, key and kind ('inserted', 'updated' or 'deleted') and
    the differing columns with their old and new values as text; a row that is not stored is all NULL."""
    paths = [e.changes for e in st.log_entries(spark, root) if e.changes]
    order = [c.split()[0] for c in CHANGES.split(", ")]
    parts = [spark.read.schema(CHANGES).parquet(p).select(*order) for p in paths]
    return reduce(DataFrame.union, parts, spark.createDataFrame([], CHANGES))


def _difference(column: str, side: str) -> Column:
    return F.get(F.filter("differences", lambda d: d["column_name"] == column), F.lit(0))[side]


def points_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which points costs each applied delivery changed, added or removed, from the change log.

    One row per delivery and cost line whose points differ as numbers: the datasheet's name and the
    line's description after the delivery (or before it, if the line is gone), and both costs."""
    costs = change_feed(spark, root).where(F.col("table_name") == "datasheets_models_cost")
    points = lambda side: casts.int_value(_difference("cost", side))
    moved = costs.select(
        "snap_id", F.col("key_values")[0].alias("datasheet_id"), F.col("key_values")[1].cast("int").alias("line"),
        F.when(F.col("change") == "deleted", _difference("description", "old_value")).alias("gone"),
        points("old_value").alias("points_before"), points("new_value").alias("points_after"),
    ).where(~F.col("points_before").eqNullSafe(F.col("points_after")))
    # names and descriptions as stored after each delivery; only the changed ids' rows are needed
    applied = [(e.snap_id, st.Store(spark, e.tables)) for e in st.log_entries(spark, root) if e.changes]
    if not applied:
        return moved.select("snap_id", "datasheet_id", "line", F.lit("").alias("name"), F.col("gone").alias("description"), "points_before", "points_after")
    after = lambda table, *columns: reduce(DataFrame.union, [s.table(table).select(F.lit(k).cast("bigint").alias("snap_id"), *columns) for k, s in applied])
    names = after("datasheets", F.col("id").alias("datasheet_id"), "name")
    lines = after("datasheets_models_cost", "datasheet_id", "line", "description")
    return moved.join(names, ["snap_id", "datasheet_id"], "left").join(lines, ["snap_id", "datasheet_id", "line"], "left").select(
        "snap_id", "datasheet_id", "line", "name", F.coalesce("description", "gone").alias("description"), "points_before", "points_after")
