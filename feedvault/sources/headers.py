"""Feed file headers: cleaning, binding to stored columns, and auditing.

The importer cleans a header before binding columns by name: a leading
byte-order mark goes, surrounding white space goes, names left empty (the one
after a trailing pipe) are dropped, and of two equal names the last wins.  The
checker instead compares raw names with the expected set.  All three jobs run
over ``feed_files`` as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedvault import catalog

BOM = "\ufeff"  # byte-order mark
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def clean_header_names(header: str) -> list[str]:
    """Cleaned names of one raw header line, in header order (small driver-side helper)."""
    names = header.split("|")
    if names and names[0].startswith(BOM):
        names[0] = names[0][1:]
    kept: dict[str, int] = {}
    for i, n in enumerate(names):
        n = n.strip()
        if n:
            kept[n] = i
    return [n for n, _ in sorted(kept.items(), key=lambda kv: kv[1])]


def _delivered(feed_files: DataFrame) -> DataFrame:
    return feed_files.where((F.col("http_status") == 200) & F.col("header").isNotNull() & (F.col("header") != ""))


def _raw_names(feed_files: DataFrame) -> DataFrame:
    """One row per raw header name: snap_id, file_name, position (1-based), raw_name, bom_free."""
    exploded = _delivered(feed_files).select(
        "snap_id", "file_name", F.posexplode(F.split("header", r"\|", -1)).alias("pos", "raw_name")
    )
    bom_free = F.when(F.col("pos") == 0, F.regexp_replace("raw_name", f"^{BOM}", "")).otherwise(F.col("raw_name"))
    return exploded.select(
        "snap_id", "file_name", (F.col("pos") + 1).alias("position"), "raw_name", bom_free.alias("bom_free")
    )


def normalize_headers(feed_files: DataFrame) -> DataFrame:
    """Kept, cleaned names of each delivered header: snap_id, file_name, position, column_name, raw_name."""
    names = _raw_names(feed_files).withColumn("column_name", F.regexp_replace("bom_free", _OUTER_SPACE, ""))
    names = names.where(F.col("column_name") != "")
    last = Window.partitionBy("snap_id", "file_name", "column_name").orderBy(F.col("position").desc())
    return (
        names.withColumn("_r", F.row_number().over(last))
        .where("_r = 1")
        .select("snap_id", "file_name", F.col("position").cast("int"), "column_name", "raw_name")
    )


def _expected(spark, stored_names: bool) -> DataFrame:
    rows = []
    for s in catalog.SPECS:
        cols = [s.feed_to_stored(c) for c in s.feed_columns] if stored_names else list(s.feed_columns)
        rows.append((s.file_name, cols))
    return spark.createDataFrame(rows, "file_name string, expected array<string>")


def _sorted_distinct(c):
    return F.array_sort(F.array_distinct(c))


def audit_headers(feed_files: DataFrame) -> DataFrame:
    """Raw header names against the expected column set: missing, extra, matches."""
    return (
        header_report(feed_files)
        .select("snap_id", "file_name", "missing", "extra", (F.size("missing") + F.size("extra") == 0).alias("matches"))
    )


def header_report(feed_files: DataFrame) -> DataFrame:
    """Per delivered file: raw names (one leading BOM removed), expected names, missing and extra."""
    raw = _raw_names(feed_files).groupBy("snap_id", "file_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "bom_free"))).alias("_n")
    ).select("snap_id", "file_name", F.col("_n.bom_free").alias("names"))
    exp = _expected(feed_files.sparkSession, stored_names=False)
    joined = raw.join(F.broadcast(exp), "file_name", "left").withColumn(
        "expected", F.coalesce("expected", F.array().cast("array<string>"))
    )
    return joined.select(
        "snap_id",
        "file_name",
        "names",
        _sorted_distinct(F.array_except("expected", "names")).alias("missing"),
        _sorted_distinct(F.array_except("names", "expected")).alias("extra"),
    )


def conform_schema(feed_files: DataFrame) -> DataFrame:
    """Bind each delivered file's cleaned names to its stored table's columns.

    Names are renamed as the loaders rename aliases and lower-case statistics;
    unknown names reject the file, absent columns are NULL on insert.
    """
    spark = feed_files.sparkSession
    kept = normalize_headers(feed_files)
    rename_rows = []
    for s in catalog.SPECS:
        for src, dst in list(s.aliases.items()) + list(s.lower_case.items()):
            rename_rows.append((s.file_name, src, dst))
    renames = spark.createDataFrame(rename_rows, "file_name string, column_name string, target string")
    bound = kept.join(F.broadcast(renames), ["file_name", "column_name"], "left").select(
        "snap_id", "file_name", F.coalesce("target", "column_name").alias("name")
    )
    per_file = bound.groupBy("snap_id", "file_name").agg(F.collect_set("name").alias("names"))
    exp = _expected(spark, stored_names=True)
    delivered = feed_files.where("http_status = 200 and header <> ''").select("snap_id", "file_name").distinct()
    none = F.array().cast("array<string>")  # a header may hold no name at all
    j = delivered.join(per_file, ["snap_id", "file_name"], "left").join(F.broadcast(exp), "file_name", "left").withColumns(
        {"names": F.coalesce("names", none), "expected": F.coalesce("expected", none)}
    )
    unknown = _sorted_distinct(F.array_except("names", "expected"))
    absent = _sorted_distinct(F.array_except("expected", "names"))
    return j.select(
        "snap_id", "file_name", unknown.alias("unknown"), absent.alias("absent"), (F.size(unknown) == 0).alias("accepted")
    )
