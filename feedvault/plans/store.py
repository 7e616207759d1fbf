"""The store: typed Parquet tables published per applied delivery, plus a log.

Layout under a store root (a folder on the cluster's shared file system)::

    <root>/tables/<attempt>/<table>/   one folder per table version written
    <root>/staged/<delivery>-<id>/     a run's tagged rows and violations
    <root>/log/<delivery>-<id>.json    one record per handled delivery

Every write goes to a fresh, attempt-unique folder, so nothing is ever
overwritten or deleted.  A delivery is published by its log record, which
names the folder of every table after it; the record is written only after
all its tables are written, the version marker last, and renamed into place
so it appears whole.  Readers take the store from the newest record, so a
stopped refresh leaves the last published store in place and a restart
resumes after the last logged delivery.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.operators.ranking import range_partitions
from feedvault.sources.feed import path_bytes

CREATED = "created"


@dataclass(frozen=True)
class Store:
    """One published state: the folder holding each stored table."""

    spark: SparkSession
    paths: dict[str, str]

    def table(self, name: str) -> DataFrame:
        """A stored table; empty while no delivery has filled it."""
        s = catalog.spec(name)
        if name not in self.paths:
            return empty_table(self.spark, name)
        return self.spark.read.schema(s.schema).parquet(self.paths[name])

    def tables(self) -> list[str]:
        return [t for t in catalog.CORE_TABLES if t in self.paths] + [
            t for t in self.paths if t not in catalog.CORE_TABLES
        ]

    def with_paths(self, changed: dict[str, str]) -> Store:
        return Store(self.spark, {**self.paths, **changed})


def new_attempt(root: str) -> str:
    return f"{root}/tables/{uuid.uuid4().hex}"


def key_ranges(spark: SparkSession, paths: list[str]) -> int:
    """Into how many ranges to sort the rows under these paths: at least 8, and one for about a quarter
    of ``spark.sql.files.maxPartitionBytes``, as sorted rows take more room than their files.  Spark
    samples a number of rows for each range and gathers them on the driver."""
    return range_partitions(spark, 4 * sum(path_bytes(spark, p) for p in paths), least=8)


def write_table(df: DataFrame, name: str, folder: str, ranges: int | None = None) -> str:
    """Write one stored table in its declared column order and types; return its path.  With ``ranges``
    the files of a child table hold so many successive ranges of its key, for lookups by datasheet."""
    s = catalog.spec(name)
    path = f"{folder}/{name}"
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in s.schema.fields])
    if ranges and s.kind == "child":
        typed = typed.repartitionByRange(ranges, *s.key).sortWithinPartitions(*s.key)
    typed.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], catalog.spec(name).schema)


@dataclass(frozen=True)
class LogEntry:
    """One handled delivery: its decision and outcome, and the folder of every table after it."""

    snap_id: int
    version: datetime | None
    decision: str
    outcome: str
    tables: dict[str, str]
    staged: str | None
    changes: str | None = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def append_log(spark: SparkSession, root: str, rows: list[tuple], changes: str | None = None) -> None:
    """Append log records (``changes`` is the folder of their change log), one small JSON file each, written under a temporary name and then
    renamed into place, so a reader never sees a partial record."""
    for snap_id, version, decision, outcome, tables, staged in rows:
        record = {
            "snap_id": snap_id, "version": version.isoformat(sep=" ") if version else None,
            "decision": decision, "outcome": outcome, "tables": tables, "staged": staged, "changes": changes,
        }
        name = uuid.uuid4().hex
        tmp, fs = _fs(spark, f"{root}/log/_{name}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(json.dumps(record, ensure_ascii=True).encode("ascii")))
        out.close()
        final, _ = _fs(spark, f"{root}/log/{snap_id:012d}-{name}.json")
        if not fs.rename(tmp, final):
            raise OSError(f"could not publish log record {final}")


def log_entries(spark: SparkSession, root: str) -> list[LogEntry]:
    """The handled deliveries, one per snap_id (the first record logged wins), in order."""
    folder, fs = _fs(spark, f"{root}/log")
    if not fs.exists(folder):
        return []
    io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not name.endswith(".json"):
            continue
        stream = fs.open(status.getPath())
        try:
            record = json.loads(io.toString(stream, "UTF-8"))
        finally:
            stream.close()
        found.append((record["snap_id"], status.getModificationTime(), name, record))
    seen: dict[int, LogEntry] = {}
    for snap_id, _, _, r in sorted(found, key=lambda f: (f[0], f[1], f[2])):
        version = datetime.fromisoformat(r["version"]) if r["version"] else None
        seen.setdefault(snap_id, LogEntry(snap_id, version, r["decision"], r["outcome"], r["tables"], r["staged"], r.get("changes")))
    return [seen[k] for k in sorted(seen)]


def create_store(spark: SparkSession, root: str, tables: tuple[str, ...] = catalog.CORE_TABLES) -> Store:
    """Create the empty typed tables of a new store and log them as its first state.

    An existing store at ``root`` is returned as it is.
    """
    existing = open_store(spark, root)
    if existing is not None:
        return existing
    folder = new_attempt(root)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        paths = dict(zip(tables, pool.map(lambda t: write_table(empty_table(spark, t), t, folder), tables)))
    append_log(spark, root, [(0, None, CREATED, CREATED, paths, None)])
    return Store(spark, paths)


def open_store(spark: SparkSession, root: str) -> Store | None:
    """The newest published store under root, or None when none was created."""
    entries = log_entries(spark, root)
    if not entries:
        return None
    return Store(spark, dict(entries[-1].tables))


_TYPE_NAMES = {"string": "string", "int": "int", "boolean": "boolean", "date": "date", "timestamp_ntz": "timestamp_ntz"}


def describe_store(spark: SparkSession, store: Store) -> DataFrame:
    """One row per stored column: table_name, position, column_name, data_type (read from the
    written table), max_length, required and key_position (from the catalog)."""
    rows = []
    for t in store.tables():
        s = catalog.spec(t)
        written = {f.name: f.dataType.simpleString() for f in spark.read.parquet(store.paths[t]).schema.fields}
        cols = list(s.columns) + [catalog.Column("date_imported", "timestamp_ntz")]
        for i, c in enumerate(cols, start=1):
            key_pos = s.key.index(c.name) + 1 if c.name in s.key else None
            required = c.name != "date_imported" and (c.required or c.name in s.key)
            dtype = _TYPE_NAMES.get(written.get(c.name), written.get(c.name))
            rows.append((t, i, c.name, dtype, c.max_length if c.dtype == "string" else None, required, key_pos))
    schema = (
        "table_name string, position int, column_name string, data_type string, "
        "max_length int, required boolean, key_position int"
    )
    return spark.createDataFrame(rows, schema)


def register_views(store: Store) -> None:
    """Register every stored table as a temporary view under its stored name."""
    for t in store.tables():
        store.table(t).createOrReplaceTempView(t)
