"""How the store changed over the replay: versions of each datasheet, per-delivery
changes, stale child rows, a keyed delete and a forced rerun.

Per-delivery states come from the refresh log (the folders of every published
table) and the staged rows of each run, so nothing is recomputed from the feed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.operators.merge import delete_by_keys as delete_rows
from feedvault.plans import refresh as rf
from feedvault.plans import store as st
from feedvault.plans.changes import row_hashes
from feedvault.plans.loaders import ts_literal
from feedvault.operators.ranking import position_within, prefix_within, range_partitions
from feedvault.sources.feed import Feed, path_bytes, path_exists

DATASHEET_COLUMNS = catalog.BY_NAME["datasheets"].column_names
TRACKED = [c for c in DATASHEET_COLUMNS if c != "id"]


def _same(a: str, b: str):
    """Null-safe equality of every tracked column between prefixes ``a`` and ``b``."""
    return reduce(lambda x, y: x & y, [F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}")) for c in TRACKED])


def _applied_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The datasheets rows each applied delivery wrote (its last row per id), with its version."""
    parts = []
    for e in st.log_entries(spark, root):
        if e.outcome != "applied":
            continue
        path = f"{e.staged}/datasheets"
        if not path_exists(spark, path):
            continue
        rows = spark.read.parquet(path).where(F.col("reason").isNull())
        parts.append(rows.select(F.lit(e.snap_id).cast("bigint").alias("snap_id"),
                                 ts_literal(e.version).alias("version"), *DATASHEET_COLUMNS))
    if not parts:
        schema = catalog.BY_NAME["datasheets"].schema
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != "date_imported")
        return spark.createDataFrame([], f"snap_id bigint, version timestamp_ntz, {cols}")
    return reduce(DataFrame.unionByName, parts)


def datasheet_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per datasheet and distinct run of stored values: valid_from, valid_to (NULL
    while current) and the stored columns.

    A stored row changes only when an applied delivery upserts the id, so the versions are
    the islands of consecutive equal rows among those upserts, ordered by delivery.
    """
    rows = _applied_candidates(spark, root)
    w = Window.partitionBy("id").orderBy("snap_id")
    prev = rows.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED], F.lag("snap_id").over(w).alias("_p_snap"))
    starts = prev.where(F.col("_p_snap").isNull() | ~_same("", "_p_"))
    nxt = Window.partitionBy("id").orderBy("snap_id")
    out = starts.select(
        "id", F.col("version").alias("valid_from"), F.lead("version").over(nxt).alias("valid_to"), *TRACKED
    )
    return out


def changed_datasheets(spark: SparkSession, root: str) -> DataFrame:
    """Per applied delivery, every datasheet stored after it: 'inserted', 'updated' (with the
    differing columns in stored order), 'unchanged' (delivered, same values) or 'absent'."""
    parts = []
    prev = None
    for e in st.log_entries(spark, root):
        if e.snap_id == 0:
            prev = e
            continue
        if e.outcome != "applied":
            prev = e
            continue
        after = st.Store(spark, dict(e.tables)).table("datasheets").select(*DATASHEET_COLUMNS)
        before = st.Store(spark, dict(prev.tables)).table("datasheets").select(
            *[F.col(c).alias(f"_b_{c}") for c in DATASHEET_COLUMNS], F.lit(True).alias("_b_hit")
        )
        path = f"{e.staged}/datasheets"
        if path_exists(spark, path):
            delivered = spark.read.parquet(path).select(F.col("id").alias("_d_id"), F.lit(True).alias("_d_hit")).distinct()
        else:
            delivered = spark.createDataFrame([], "_d_id string, _d_hit boolean")
        j = after.join(before, F.col("id") == F.col("_b_id"), "left").join(delivered, F.col("id") == F.col("_d_id"), "left")
        diffs = F.filter(
            F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in TRACKED]), lambda x: x.isNotNull()
        )
        change = (
            F.when(F.col("_b_hit").isNull(), F.lit("inserted"))
            .when(F.size(diffs) > 0, F.lit("updated"))
            .when(F.col("_d_hit").isNotNull(), F.lit("unchanged"))
            .otherwise(F.lit("absent"))
        )
        parts.append(j.select(
            F.lit(e.snap_id).cast("bigint").alias("snap_id"), "id", change.alias("change"),
            F.when(change == "updated", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        ))
        prev = e
    if not parts:
        return spark.createDataFrame([], "snap_id bigint, id string, change string, changed_columns array<string>")
    return reduce(DataFrame.unionByName, parts)


def _newest_applied(spark: SparkSession, root: str):
    applied = [e for e in st.log_entries(spark, root) if e.outcome == "applied"]
    return applied[-1] if applied else None


def stale_ids(feed: Feed, store: st.Store, root: str) -> DataFrame:
    """Stored datasheet ids with no datasheets row in the newest applied delivery."""
    spark = feed.spark
    newest = _newest_applied(spark, root)
    ids = store.table("datasheets").select("id")
    if newest is None:
        return ids
    delivered = feed.landed("datasheets").where(F.col("snap_id") == F.lit(newest.snap_id)).select(F.col("id").alias("_n_id"))
    return ids.join(delivered, F.col("id") == F.col("_n_id"), "left_anti")


def stale_child_rows(feed: Feed, store: st.Store, root: str) -> DataFrame:
    """Per child table and stale datasheet with stored rows there: rows and last write."""
    stale = stale_ids(feed, store, root).select(F.col("id").alias("_sid"))
    parts = []
    for t in catalog.CHILD_TABLES:
        per = store.table(t).groupBy("datasheet_id").agg(
            F.count(F.lit(1)).alias("rows"), F.max("date_imported").alias("last_written")
        )
        parts.append(per.join(stale, F.col("datasheet_id") == F.col("_sid"), "left_semi")
                     .select(F.lit(t).alias("table_name"), "datasheet_id", "rows", "last_written"))
    return reduce(DataFrame.unionByName, parts)


def delete_by_keys(store: st.Store, root: str, keys: DataFrame, tables: tuple[str, ...] = catalog.CHILD_TABLES) -> DataFrame:
    """Delete the rows whose datasheet_id is in ``keys`` from each named child table, writing
    each remaining table to a fresh folder; one row per table with deleted and remaining."""
    spark = store.spark
    folder = st.new_attempt(root)
    rows = []
    for t in tables:
        if t not in store.paths:
            raise KeyError(f"table {t} is not stored")
        kept, deleted = delete_rows(store.table(t), "datasheet_id", keys)
        path = st.write_table(kept, t, folder)
        rows.append(
            deleted.select(F.lit(t).alias("table_name"), F.lit(1).alias("_d"))
            .unionByName(spark.read.parquet(path).select(F.lit(t).alias("table_name"), F.lit(0).alias("_d")))
        )
    u = reduce(DataFrame.unionAll, rows).groupBy("table_name").agg(
        F.sum("_d").cast("bigint").alias("deleted"), F.sum(1 - F.col("_d")).cast("bigint").alias("remaining")
    )
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    return names.join(u, "table_name", "left").select(
        "table_name", F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
        F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
    )


def file_places(df: DataFrame, rows_a_file: int) -> DataFrame:
    """``df`` with ``_file``: rows in ascending datasheet_id are dealt to files of about that many rows.

    All rows of a datasheet share a file, by the running total of the datasheets before it.  Only one
    that alone exceeds a file gets several, by line number, and no other datasheet is in these."""
    sizes = df.groupBy("datasheet_id").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_large", F.col("_n") > rows_a_file)
    # a large datasheet counts as whole files, with a free one's worth before it for those still open
    room = F.when(F.col("_large"), (F.ceil(F.col("_n") / rows_a_file) + 1) * rows_a_file).otherwise(F.col("_n"))
    before = prefix_within(sizes, [], ["datasheet_id"], room, "_before")
    first = F.floor(F.col("_before") / rows_a_file) + F.col("_large").cast("int")
    placed = df.join(before.select("datasheet_id", "_large", first.alias("_file")), "datasheet_id")
    small, large = placed.where("not _large").drop("_large"), placed.where("_large").drop("_large")
    spread = position_within(large, ["datasheet_id"], [c for c in ("line", "line_in_wargear") if c in df.columns], "_at")
    return small.unionByName(spread.withColumn("_file", F.col("_file") + F.floor((F.col("_at") - 1) / rows_a_file)).drop("_at"))


def clustered_write(store: st.Store, root: str, table: str = "datasheets_wargear", rows_a_file: int | None = None) -> DataFrame:
    """Rewrite a child table laid out for lookups by datasheet and return the written copy.

    Files hold disjoint, ascending ranges of datasheets, sorted by key, so a lookup opens one file.
    Without ``rows_a_file`` a file gets about ``spark.sql.files.maxPartitionBytes``.
    """
    s, spark = catalog.spec(table), store.spark
    df = store.table(table)
    if rows_a_file is None:
        files = range_partitions(spark, path_bytes(spark, store.paths[table]), least=1)
        rows_a_file = max(1, -(-df.count() // files))
    placed = file_places(df, rows_a_file)
    folder = st.new_attempt(root)
    placed.write.parquet(f"{folder}/_placed")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/_placed")
    n = (placed.agg(F.max("_file")).first()[0] or 0) + 1
    laid = placed.repartitionById(n, F.col("_file").cast("int")).sortWithinPartitions(*s.key).select(*s.stored_columns)
    laid.write.mode("errorifexists").parquet(f"{folder}/{table}")
    return spark.read.schema(s.schema).parquet(f"{folder}/{table}")


def forced_refresh(feed: Feed, store: st.Store, root: str, run_ts) -> DataFrame:
    """Empty the version marker, rerun the newest applied delivery ungated at ``run_ts`` into a
    fork of the store, publish it there, and compare every table before and after."""
    spark = feed.spark
    newest = _newest_applied(spark, root)
    fork_root = f"{root}/forced/{uuid.uuid4().hex}"
    folder = st.new_attempt(fork_root)
    emptied = store.with_paths({"last_update": st.write_table(st.empty_table(spark, "last_update"), "last_update", folder)})
    after, outcome = emptied, "failed"
    if newest is not None:
        plan = rf.make_plan(feed)
        load, _, ok = rf.stage_delivery(feed, plan, newest.snap_id, emptied, fork_root, run_ts=run_ts)
        if ok:
            after, outcome = rf.publish(load, fork_root), "applied"
    st.append_log(spark, fork_root, [(newest.snap_id if newest else 0, run_ts, "run", outcome, after.paths, None)])
    parts = []
    for t in catalog.CORE_TABLES:
        cols = [c for c in catalog.spec(t).column_names]
        b = store.table(t).select(*cols)
        a = after.table(t).select(*cols)
        changed = a.select(*row_hashes(cols)).exceptAll(b.select(*row_hashes(cols)))
        parts.append(
            b.select(F.lit(t).alias("table_name"), F.lit("before").alias("k"))
            .unionAll(a.select(F.lit(t).alias("table_name"), F.lit("after").alias("k")))
            .unionAll(changed.select(F.lit(t).alias("table_name"), F.lit("changed").alias("k")))
        )
    u = reduce(DataFrame.unionAll, parts).groupBy("table_name").agg(
        *[F.count_if(F.col("k") == k).cast("bigint").alias(n) for k, n in
          (("before", "rows_before"), ("after", "rows_after"), ("changed", "rows_changed"))]
    )
    names = spark.createDataFrame([(t,) for t in catalog.CORE_TABLES], "table_name string")
    return names.join(u, "table_name", "left").select(
        "table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "rows_changed")]
    )


CHANGE_KINDS = ("inserted", "updated", "unchanged", "absent")


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per applied delivery, how many stored datasheets it inserted, updated, left unchanged
    or did not deliver, and how often each column changed."""
    changes = changed_datasheets(spark, root)
    counts = changes.groupBy("snap_id").agg(
        *[F.count_if(F.col("change") == k).cast("bigint").alias(k) for k in CHANGE_KINDS]
    )
    per_column = changes.select("snap_id", F.explode("changed_columns").alias("column_name")).groupBy(
        "snap_id", "column_name").agg(F.count(F.lit(1)).alias("n"))
    columns = per_column.groupBy("snap_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("column_name", "n")))).alias("column_changes")
    )
    return counts.join(columns, "snap_id", "left").select(
        "snap_id", *CHANGE_KINDS,
        F.coalesce(F.col("column_changes"), F.create_map().cast("map<string,bigint>")).alias("column_changes"),
    )
