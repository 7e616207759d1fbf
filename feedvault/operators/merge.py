"""Table changes as pure functions from (stored table, input) to the next table.

Plain Parquet has no MERGE or DELETE, so each change is a join: an upsert adds the new rows,
with their first import time, to the stored ones whose key is not among them; a per-parent
replace adds them to the rows of other parents; a delete is an anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvault.session import written_copy


def packed(keys: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """``keys`` by the hash of their ``columns`` (and by ``more``), written, for ``with_key``.

    Spark then knows their size, and passes a few of them to the rows instead of shuffling these.  A
    table of numbers to look up also takes much less memory on the driver than one of texts.
    """
    rest = [c for c in keys.columns if c not in (*columns, *more)]
    entry = F.struct(_as_key(columns).alias("key"), *rest)
    return written_copy(keys.groupBy(*more, F.xxhash64(*columns).alias("_hash")).agg(F.collect_set(entry).alias("_entries")), "keys")


def _as_key(columns: list[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)])


def with_key(df: DataFrame, columns: list[str], keys: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the entry of the ``packed`` keys that equals the row's ``columns`` (NULLs are equal), or NULL."""
    j = df.join(keys.select("_hash", "_entries"), F.xxhash64(*columns) == F.col("_hash"), "left")
    found = F.get(F.filter("_entries", lambda e: e["key"].eqNullSafe(_as_key(columns))), F.lit(0))
    return j.withColumn(name, found).drop("_hash", "_entries")


def upsert(stored: DataFrame, new: DataFrame, key, columns, run_ts: Column) -> DataFrame:
    """Insert new keys, overwrite matching ones in every column (a NULL included), keep the rest.

    A stored row keeps its first ``date_imported``; an inserted one takes ``run_ts``.  Both are found from
    the keys alone: which stored rows stay, and which new rows have another import time than most.
    """
    key = list(key)
    o = stored.select(*[F.col(k).alias(f"_o_{k}") for k in key], F.col("date_imported").alias("_o_date"), F.lit(True).alias("_o"))
    n = new.select(*key, F.lit(True).alias("_n"))
    both = n.join(o, [F.col(k) == F.col(f"_o_{k}") for k in key], "full_outer")
    date = F.when(F.col("_o").isNotNull(), F.col("_o_date")).otherwise(run_ts).alias("date")
    both = written_copy(both.select(*[F.coalesce(k, f"_o_{k}").alias(k) for k in key], F.col("_n").isNotNull().alias("new"), date), "merged")
    dates = both.where("new").groupBy("date").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "date").select(F.col("date").cast("string")).first()
    usual = F.lit(dates[0] if dates else None).cast("timestamp_ntz")
    special = packed(both.where(~F.col("new") | ~F.col("date").eqNullSafe(usual)), key, "new")
    kept = with_key(stored, key, special.where("not new"), "_kept").where(F.col("_kept").isNotNull())
    stamped = with_key(new, key, special.where("new"), "_date")
    stamp = F.when(F.col("_date").isNull(), usual).otherwise(F.col("_date.date")).alias("date_imported")
    return kept.select(*columns, "date_imported").unionByName(stamped.select(*columns, stamp))


def replace_children(stored: DataFrame, scope: DataFrame, new: DataFrame, key: str = "datasheet_id") -> DataFrame:
    """Drop every stored row of the parents in ``scope``, then add the new rows."""
    inside = scope.select(F.col(key).alias("_scope_key")).distinct()
    outside = stored.select(key).distinct().join(inside.hint("merge"), F.col(key) == F.col("_scope_key"), "left_anti")
    kept = with_key(stored, [key], packed(outside, [key]), "_kept").where(F.col("_kept").isNotNull())
    return kept.select(*stored.columns).unionByName(new.select(*stored.columns))


def delete_by_keys(stored: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows left after deleting those whose ``column`` is in ``keys`` (NULL never matches),
    and the deleted rows."""
    k = keys.select(F.col(keys.columns[0]).alias("_del_key")).where(F.col("_del_key").isNotNull()).distinct()
    cond = F.col(column) == F.col("_del_key")
    return stored.join(k, cond, "left_anti"), stored.join(k, cond, "left_semi")
