"""Secondary indexes: which files of a stored table hold a value of an indexed column.

An index belongs to one written version of a table and lies beside it.  It is written before the log
record that publishes the version, so a lookup never meets an outdated index.  A version without one
(of a store refreshed without indexes) is searched whole, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.plans import store as st
from feedvault.sources.feed import path_exists

# Every reference to another table is indexed, and besides:
_FURTHER = {"source": ("errata_date",), "datasheets_keywords": ("keyword",)}
INDEXED: dict[str, tuple[str, ...]] = {
    s.name: columns for s in catalog.SPECS if (columns := (*(fk.column for fk in s.foreign_keys), *_FURTHER.get(s.name, ())))
}
ENTRIES = "table_name string, column_name string, value string, key_values array<string>, file string"
_ORDER = [c.split()[0] for c in ENTRIES.split(", ")]


def _entries(store: st.Store, name: str) -> DataFrame:
    """One row per indexed column and stored row that is not NULL there, with the row's key and file."""
    s = catalog.spec(name)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in INDEXED[name]])
    key = F.array(*[F.col(k).cast("string") for k in s.key])
    file = F.col("_metadata.file_name") if name in store.paths else F.lit(None).cast("string")
    rows = store.table(name).select(F.explode(values).alias("_v"), key.alias("key_values"), file.alias("file"))
    return rows.where("_v.value is not null").select(F.lit(name).alias("table_name"), "_v.column_name", "_v.value", "key_values", "file")


def _folder(store: st.Store, name: str) -> str:
    return f"{store.paths[name].rsplit('/', 1)[0]}/indexes"


def write_indexes(store: st.Store, before: st.Store) -> None:
    """Index every table of ``store`` that was written anew since ``before``, in one job.

    Entries are sorted by value, so a lookup reads few of them, and one value's may span files."""
    changed = [t for t in INDEXED if t in store.paths and store.paths[t] != before.paths.get(t)]
    if not changed:
        return
    order = ["table_name", "column_name", "value", "key_values"]
    entries = reduce(DataFrame.union, [_entries(store, t) for t in changed])
    ranges = st.key_ranges(store.spark, [store.paths[t] for t in changed])
    entries.repartitionByRange(ranges, *order).sortWithinPartitions(*order).write.partitionBy("table_name", "column_name").parquet(_folder(store, changed[0]))


def table_index(store: st.Store, name: str) -> DataFrame:
    """The index of a stored table, computed from its rows where none was written."""
    if name not in store.paths or not path_exists(store.spark, _folder(store, name)):
        return _entries(store, name)
    return store.spark.read.schema(ENTRIES).parquet(_folder(store, name)).where(F.col("table_name") == name).select(*_ORDER)


def indexed_values(store: st.Store) -> DataFrame:
    """All indexes: table_name, column_name, value as text and the stored row's key_values."""
    return reduce(DataFrame.union, [table_index(store, t) for t in INDEXED]).drop("file")


def lookup(store: st.Store, table: str, column: str, value: str) -> DataFrame:
    """The stored rows of ``table`` with exactly this ``value`` (as text) in an indexed column.

    Only files that hold such rows are opened; their names, not rows, pass through the driver."""
    if column not in INDEXED.get(table, ()):
        raise KeyError(f"no index on {table}.{column}")
    if table not in store.paths:
        return store.table(table)
    hits = table_index(store, table).where((F.col("column_name") == column) & (F.col("value") == value))
    files = [f"{store.paths[table]}/{r.file}" for r in hits.select("file").distinct().collect()]
    if not files:
        return st.empty_table(store.spark, table)
    return store.spark.read.schema(catalog.spec(table).schema).parquet(*files).where(F.col(column).cast("string") == value)
