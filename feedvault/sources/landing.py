"""Landing raw deliveries: pipe files become one table of all data lines and a list of the files.

A delivery is a folder ``snap_id=<k>`` with its files, each a file or a folder of parts with one
header, such as ``snap_id=3/Datasheets.csv``.  What is landed is a feed folder like any other:
``read_feed`` takes every feed table from the lines by file and column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.sources.headers import normalize_headers
from feedvault.sources.pipe_csv import fields_of, no_longer_than, pipe_records

_PLACE = r"/snap_id=([0-9]+)/(?:file_name=)?([^/]+)(?:/[^/]*)?$"
LINES = "snap_id bigint, file_name string, line_no bigint, names array<string>, fields array<string>"


def land(spark: SparkSession, raw_dir: str, feed_dir: str) -> DataFrame:
    """Land every delivery under ``raw_dir`` into the new feed folder ``feed_dir``; return the lines.

    ``lines`` has one row a data line, with its file's cleaned header names in order and the values
    below them: strings as written, '' where empty, NULL where a short row lacks them.  ``feed_files``
    lists every known file of each delivery, as unavailable where it was not delivered.  A line longer
    than its header fails the landing and names its file."""
    place = lambda k: F.regexp_extract("file_path", _PLACE, k)
    records = pipe_records(spark, raw_dir).select(place(1).cast("bigint").alias("snap_id"), place(2).alias("file_name"), "file_path", "record", "value")
    headers = records.where("record = 0").select("snap_id", "file_name", F.lit(200).alias("http_status"), F.col("value").alias("header"))
    known = spark.createDataFrame([(s.file_name,) for s in catalog.SPECS], "file_name string")
    missing = headers.select("snap_id").distinct().join(known).join(headers, ["snap_id", "file_name"], "left_anti")
    files_dir = f"{feed_dir}/feed_files.parquet"
    headers.unionByName(missing.withColumns({"http_status": F.lit(404), "header": F.lit(None).cast("string")})).write.parquet(files_dir)
    files = spark.read.schema(catalog.FEED_FILES_SCHEMA).parquet(files_dir)

    kept = normalize_headers(files).groupBy("snap_id", "file_name").agg(F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("kept"))
    named = files.where("http_status = 200").join(kept, ["snap_id", "file_name"], "left").select(
        "snap_id", "file_name", F.size(F.split("header", r"\|")).alias("width"), F.coalesce("kept", F.array().cast(kept.schema["kept"].dataType)).alias("kept"))
    lines = records.where("record > 0").withColumn("fields", fields_of(F.col("value"))).join(named, ["snap_id", "file_name"]).where(no_longer_than(F.col("width")))
    lines.select("snap_id", "file_name", F.col("record").alias("line_no"), F.col("kept.column_name").alias("names"),
                 F.transform("kept", lambda k: F.get("fields", k["position"] - 1)).alias("fields")).write.partitionBy("snap_id", "file_name").parquet(f"{feed_dir}/lines.parquet")
    return landed_lines(spark, feed_dir)


def landed_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    lines = spark.read.schema(LINES).parquet(f"{feed_dir}/lines.parquet")
    return lines.select("snap_id", "file_name", "line_no", "names", "fields")


def table_of(lines: DataFrame, s: catalog.TableSpec) -> DataFrame:
    """One file's rows of all deliveries, as its landed table has them."""
    columns = [f.name for f in catalog.landed_schema(s).fields if f.name not in ("snap_id", "row_no")]
    value = lambda c: F.get("fields", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c)
    return lines.where(F.col("file_name") == s.file_name).select("snap_id", F.col("line_no").alias("row_no"), *map(value, columns))
