"""Landed feed: the parsed files of every delivery, one table per feed file.

A landed table holds one row per data line, every field a string as written,
plus ``snap_id`` (the delivery, in arrival order) and ``row_no`` (the line's
position in its file).  ``feed_files`` lists each delivery's files with their
HTTP status and raw header line.  A delivery whose file was missing, empty or
header-only has no rows in that file's table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvault import catalog
from feedvault.catalog import TableSpec


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under a path (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength())


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


@dataclass
class Feed:
    """Handle on a landed feed directory holding ``<table>.parquet`` per landed table."""

    spark: SparkSession
    path: str
    full: bool = False  # also the files listed in further_files, landed in shared tables
    _tables: dict[str, DataFrame | None] = field(default_factory=dict)
    _manifest: list | None = None

    def landed(self, name: str) -> DataFrame | None:
        """A landed table read with its declared all-string schema; None if it was never landed."""
        if name not in self._tables:
            if name == "feed_files":
                df = _read(self.spark, f"{self.path}/{name}.parquet", catalog.FEED_FILES_SCHEMA)
                further = _read(self.spark, f"{self.path}/further_files.parquet", catalog.FEED_FILES_SCHEMA) if self.full else None
                self._tables[name] = df.unionByName(further) if df is not None and further is not None else df
            else:
                self._tables[name] = self._landed_file(catalog.BY_LANDED[name])
        return self._tables[name]

    def _landed_file(self, s: TableSpec) -> DataFrame | None:
        schema = catalog.landed_schema(s)
        shared = catalog.SHARED_LANDED.get(s.file_name)
        own = _read(self.spark, f"{self.path}/{s.landed}.parquet", schema)
        if own is None and (shared is None or self.full) and path_exists(self.spark, f"{self.path}/lines.parquet"):
            from feedvault.sources.landing import landed_lines, table_of

            return table_of(landed_lines(self.spark, self.path), s)
        if own is not None or shared is None or not self.full:
            return own
        df = _read(self.spark, f"{self.path}/{shared}.parquet", T.StructType(schema.fields + [T.StructField("file_name", T.StringType())]))
        return None if df is None else df.where(F.col("file_name") == s.file_name).drop("file_name")

    def rows(self, s: TableSpec, snap_id: int | None = None) -> DataFrame | None:
        df = self.landed(s.landed)
        if df is not None and snap_id is not None:
            df = df.where(F.col("snap_id") == F.lit(snap_id))
        return df

    @property
    def feed_files(self) -> DataFrame:
        df = self.landed("feed_files")
        if df is None:
            raise FileNotFoundError(f"no feed_files table under {self.path}")
        return df

    def manifest(self) -> list:
        """The feed_files rows: one per delivery and file, a small fixed-size listing."""
        if self._manifest is None:
            self._manifest = self.feed_files.select("snap_id", "file_name", "http_status", "header").collect()
        return self._manifest

    def header_names(self, snap_id: int, file_name: str) -> list[str]:
        """Cleaned header names of one delivered file (see normalize_headers)."""
        from feedvault.sources.headers import clean_header_names

        for r in self.manifest():
            if r.snap_id == snap_id and r.file_name == file_name:
                if r.http_status != 200 or not r.header:
                    return []
                return clean_header_names(r.header)
        return []


def restricted(feed: Feed, snaps: list[int]) -> Feed:
    """The same feed limited to the given deliveries (a partition filter on landed tables)."""
    keep = F.col("snap_id").isin(*snaps)
    tables = {}
    for name in ("feed_files", *catalog.BY_LANDED):
        df = feed.landed(name)
        tables[name] = None if df is None else df.where(keep)
    return Feed(feed.spark, feed.path, feed.full, tables)


def read_feed(spark: SparkSession, path: str, full: bool = False) -> Feed:
    return Feed(spark, path.rstrip("/"), full)
