"""Ranks within groups that stay correct and parallel when one group is huge.

A window partitioned by the group sends each group to one task.  Here the rows are
range-partitioned on (group, order) instead, so a large group spans several
partitions; each partition sums within itself, and a small per-(group, partition)
total supplies the offset of the earlier partitions.  On top of that prefix sum:

* ``position_within``: the 1-based position of each row in its group;
* ``rank_by_value``: 1 plus the number of rows with a smaller value, computed over
  the distinct values of each group (counted first) and joined back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedvault.session import work_dir


def range_partitions(spark, input_bytes: int | None = None, least: int | None = None) -> int:
    """Partitions for a range repartition: the session's shuffle partitions (or ``least``), or more when
    the input is large, aiming at ``spark.sql.files.maxPartitionBytes`` per partition."""
    n = least or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes:
        text = spark.conf.get("spark.sql.files.maxPartitionBytes", "128m")
        target = int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(text))
        n = max(n, -(-input_bytes // target))
    return n


def prefix_within(df: DataFrame, group: list[str], order: list[str], weight: Column, name: str,
                  input_bytes: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows before this one in its group, in
    ``order`` (unique within the group)."""
    n = range_partitions(df.sparkSession, input_bytes)
    dealt = df.withColumn("_w", weight).repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id())
    # Range boundaries are sampled anew each time they are computed, so both branches below must
    # read one written copy.
    folder = f"{work_dir(df.sparkSession)}/ranked/{uuid.uuid4().hex}"
    dealt.write.parquet(folder)
    ranged = df.sparkSession.read.schema(dealt.schema).parquet(folder)
    before = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = local.groupBy(*group, "_pid").agg(F.sum("_w").alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")
    keys = [*group, "_pid"]
    o = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_off")
    out = local.join(o, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys], "inner")
    return out.withColumn(name, F.col("_local") + F.col("_off")).drop("_w", "_pid", "_local", "_off", *[f"_o_{k}" for k in keys])


def position_within(df: DataFrame, group: list[str], order: list[str], name: str,
                    input_bytes: int | None = None) -> DataFrame:
    """1-based position of each row within its group when sorted by ``order``
    (unique within the group); ``input_bytes`` sizes the range partitions."""
    out = prefix_within(df, group, order, F.lit(1), "_before", input_bytes)
    return out.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before")


def rank_by_value(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """1 plus the number of rows of the same group whose ``value`` sorts before this one
    (byte order); equal values share a rank."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = prefix_within(counts, group, [value], F.col("_n"), "_before")
    ranks = ranks.select(*group, value, (F.col("_before") + 1).cast("int").alias(name))
    keys = [*group, value]
    r = ranks.select(*[F.col(k).alias(f"_r_{k}") for k in keys], name)
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return df.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])
