"""Upkeep of a published store: retire datasheets with all that refers to them, and take back a delivery.

Both publish their result as a log of its own at a new root.  Tables that do not change are shared
with the original store, whose files are never touched."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.plans import store as st
from feedvault.plans.changes import row_hashes
from feedvault.plans.indexes import write_indexes
from feedvault.sources.feed import Feed


def republish(spark: SparkSession, entries: list[st.LogEntry], root: str) -> st.Store:
    """Start a store at ``root`` with these log records; a later refresh goes on after the last."""
    for e in entries:
        st.append_log(spark, root, [(e.snap_id, e.version, e.decision, e.outcome, e.tables, e.staged)], e.changes)
    return st.open_store(spark, root)


def cascade(store: st.Store, parent: str, ids: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(kept, deleted) rows per table once the ``parent`` rows with these ids go: of the parent, and of
    every table that refers to a row that goes, however far down.  Referring tables come first."""
    gone = {parent: ids.select("id")}
    out = {parent: (store.table(parent).join(gone[parent], "id", "left_anti"), store.table(parent).join(gone[parent], "id", "left_semi"))}
    for s in catalog.SPECS:  # parents come before the tables that refer to them
        broken: list[Column] = []
        rows = store.table(s.name)
        for k, fk in enumerate(f for f in s.foreign_keys if f.parent in gone and s.name != parent):
            rows = rows.join(gone[fk.parent].select(F.col("id").alias(f"_id{k}")), F.col(fk.column) == F.col(f"_id{k}"), "left")
            broken.append(F.col(f"_id{k}").isNotNull())
        if not broken:
            continue
        hit = reduce(Column.__or__, broken)
        out[s.name] = (rows.where(~hit).select(*s.stored_columns), rows.where(hit).select(*s.stored_columns))
        if s.key == ("id",):
            gone[s.name] = out[s.name][1].select("id")
    return dict(reversed(out.items()))


def broken_references(store: st.Store, tables: list[str]) -> DataFrame:
    """Non-NULL references of these tables, or to them, that have no parent row."""
    checks = [(s, fk) for s in catalog.SPECS for fk in s.foreign_keys if s.name in tables or fk.parent in tables]
    refs = reduce(DataFrame.union, [store.table(s.name).select(F.lit(s.name).alias("table_name"), F.lit(fk.parent).alias("parent"), F.col(fk.column).alias("id")) for s, fk in checks])
    parents = reduce(DataFrame.union, [store.table(p).select(F.lit(p).alias("parent"), "id") for p in sorted({fk.parent for _, fk in checks})])
    return refs.where("id is not null").distinct().join(parents, ["parent", "id"], "left_anti")


def retired_ids(feed: Feed, entries: list[st.LogEntry], store: st.Store) -> DataFrame:
    """Stored datasheets that the newest applied delivery no longer has; none if it has no datasheets."""
    applied = [e.snap_id for e in entries if e.outcome == "applied"]
    rows = feed.rows(catalog.spec("datasheets"), max(applied)) if applied else None
    if rows is None or rows.isEmpty():
        return store.table("datasheets").select("id").limit(0)
    return store.table("datasheets").select("id").join(rows.select("id"), "id", "left_anti")


def prune_store(feed: Feed, from_root: str, root: str) -> DataFrame:
    """Publish the store of ``from_root`` at the new ``root`` without retired datasheets and all rows
    that refer to them; per stored table, the rows deleted and remaining."""
    spark = feed.spark
    entries = st.log_entries(spark, from_root)
    store = st.Store(spark, entries[-1].tables)
    folder = st.new_attempt(root)
    ids_path = f"{folder}/_retired"
    retired_ids(feed, entries, store).write.parquet(ids_path)
    parts = cascade(store, "datasheets", spark.read.schema("id string").parquet(ids_path))
    pruned = store.with_paths({t: st.write_table(kept, t, folder) for t, (kept, _) in parts.items() if t in store.paths})
    if not broken_references(pruned, list(parts)).isEmpty():
        raise ValueError("a reference would lose its parent; nothing was published")
    write_indexes(pruned, store)
    now = republish(spark, [*entries[:-1], replace(entries[-1], tables=pruned.paths)], root)
    tag = lambda df, t, gone: df.select(F.lit(t).alias("table_name"), F.lit(gone).alias("gone"))
    rows = [tag(now.table(t), t, 0) for t in catalog.BY_NAME] + [tag(deleted, t, 1) for t, (_, deleted) in parts.items()]
    counted = reduce(DataFrame.union, rows).groupBy("table_name").agg(F.sum("gone").alias("deleted"), F.sum(1 - F.col("gone")).alias("remaining"))
    return _every_table(counted, ["deleted", "remaining"])


def _every_table(counted: DataFrame, columns: list[str]) -> DataFrame:
    names = counted.sparkSession.createDataFrame([(t,) for t in catalog.BY_NAME], "table_name string")
    return names.join(counted, "table_name", "left").select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])


def undo_refresh(spark: SparkSession, from_root: str, root: str) -> DataFrame:
    """Publish the store of ``from_root`` at the new ``root`` as it was before its newest applied
    delivery, which a later refresh there applies again; per stored table, how many rows there were
    before and after, and how many have no equal on the other side."""
    entries = st.log_entries(spark, from_root)
    applied = [e.snap_id for e in entries if e.outcome == "applied"]
    kept = [e for e in entries if not applied or e.snap_id < max(applied)]
    before, after = st.Store(spark, entries[-1].tables), republish(spark, kept, root)
    parts = []
    for t in catalog.BY_NAME:
        old, new = before.table(t), after.table(t)
        rows = [("rows_before", old), ("rows_after", new)]
        if before.paths.get(t) != after.paths.get(t):
            was, now = (df.select(*row_hashes(df.columns)) for df in (old, new))
            rows += [("removed", was.exceptAll(now)), ("restored", now.exceptAll(was))]
        parts += [df.select(F.lit(t).alias("table_name"), F.lit(k).alias("k")) for k, df in rows]
    kinds = ["rows_before", "rows_after", "removed", "restored"]
    return _every_table(reduce(DataFrame.union, parts).groupBy("table_name").agg(*[F.count_if(F.col("k") == k).alias(k) for k in kinds]), kinds)
