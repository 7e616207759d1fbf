"""Groups of near-duplicate documents by SuperMinHash, banding, verification and union-find."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvault.llm.groups import groups, labelled
from feedvault.llm.shingles import band_keys, shingle_set, super_min_hash
from feedvault.llm.work import portions, written

BANDS, ROWS = 20, 4  # a pair at similarity 0.85 shares no band once in two million cases

MOST_PAIRS, CENTRES = 64, 10  # pairs a node that are compared at once; centres in turn before all are


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in portions(batches):
            sizes, keys, bands = [], [], []
            for text in b.column(1):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_keys(super_min_hash(found, BANDS * ROWS), ROWS) if len(found) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
            })

    return sign


def _sets(words: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in portions(batches):
            sets = [shingle_set(t.as_py(), words).view(np.int64) for t in b.column(1)]
            yield pa.RecordBatch.from_pydict({"doc": b.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return shingles


def _stars(buckets: DataFrame) -> DataFrame:
    """(a, b): each bucket's ``far`` node that shares most buckets with others, and every other node."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    ranks = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("rank"))
    middle = buckets.where("far").join(ranks, "node").groupBy("bucket").agg(F.max_by("node", F.struct("rank", -F.col("node"))).alias("a"))
    return buckets.join(middle, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) by their full shingle sets: ``linked``, whether they are alike enough;
    ``common``, ``n_a`` and ``n_b``, the sizes; and ``own``, the shingles of b that a lacks."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", (100 * common >= percent * (F.size("x") + F.size("y") - common)).alias("linked"), common.alias("common"),
        F.size("x").alias("n_a"), F.size("y").alias("n_b"), F.array_except("y", "x").alias("own"))


def _rarest_own(compared: DataFrame, percent: int) -> DataFrame:
    """(a, node, n_b, linked, shingle, short): of the shingles that a node has and a lacks, the rarest among
    all compared with a: as many as the node can lack in a linked text, and one more.

    So if two linked texts must share such shingles, the lists share one.  It is even among the
    ``short`` ones of the smaller text, which can lack less in a larger one.  Shingles that no other
    text has come first, meet nothing, and are left out."""
    own = compared.select("a", F.col("b").alias("node"), "n_b", "linked", F.explode("own").alias("shingle"), (F.col("n_b") - F.col("common")).alias("n_own"))
    seen = own.groupBy("a", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    kept = own.join(seen, ["a", "shingle"]).groupBy("a", "node", "n_b", "linked", "n_own").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("own"))
    placed = kept.select("a", "node", "n_b", "linked", (F.col("n_own") - F.size("own")).alias("alone"), F.posexplode("own").alias("k", "at"))
    place = F.col("alone") + F.col("k")
    lacking = (100 - percent) * F.col("n_b")
    return placed.where(place <= F.floor(lacking / 100)).select(
        "a", "node", "n_b", "linked", "at.shingle", (place <= F.floor(lacking / (100 + percent))).alias("short"))


def _left_over(compared: DataFrame, percent: int, most: float) -> tuple[DataFrame, DataFrame]:
    """What is still to be compared among the nodes compared with each a: pairs (x, y), and buckets
    (bucket, node, far) of nodes that would make more than ``most`` pairs a node.

    Let x not be linked to a (``far``).  If x and another node y share no shingle that a lacks, they
    share at most what x and a do, which is enough for a link only where y is a good deal smaller than
    a.  So x meets only those small nodes, and the nodes that have one of its rarest such shingles."""
    held = written(_rarest_own(compared, percent).withColumn("far", ~F.col("linked")), "own")
    per_shingle = held.groupBy("a", "shingle").agg(F.count_if("short").alias("short"), F.max("far").alias("far"), F.count("*").alias("n")).where("far and short > 0 and n > 1")
    held = held.join(per_shingle.select("a", "shingle", (F.col("short") > most).alias("crowded")), ["a", "shingle"])
    few = held.where("not crowded")
    shorter = few.where("short").select("a", "shingle", F.col("node").alias("y"), F.col("n_b").alias("n_y"), F.col("far").alias("far_y"))
    meet = few.join(shorter, ["a", "shingle"]).where("(n_y, y) < (n_b, node) and (far or far_y)").select(F.col("node").alias("x"), "y")

    # the greatest size at which a node can be linked to b by what b and a share alone
    reach = F.floor(F.when(~F.col("linked"), F.col("common") * (100 + percent) / percent - F.col("n_b")))
    sized = compared.select("a", F.col("b").alias("node"), "n_b", reach.alias("reach"), ((F.col("n_b") < F.col("n_a")) & (100 * F.col("common") >= percent * F.col("n_b"))).alias("small"))
    sizes = sized.where("small").select("a", F.col("n_b").alias("at"), F.lit(1).alias("y"), F.lit(0).alias("x")).union(sized.where("reach > 0").select("a", "reach", F.lit(0), F.lit(1)))
    up_to = Window.partitionBy("a").orderBy("at")
    counted = sizes.groupBy("a", "at").agg(F.sum("x").alias("x"), F.sum("y").alias("y")).select("a", "at", "x", "y", (F.sum("y").over(up_to) * F.col("x")).alias("pairs"))
    limits = counted.groupBy("a").agg((F.sum("pairs") > most * F.sum(F.col("x") + F.col("y"))).alias("crowded"), F.sum("pairs").alias("pairs"),
                                      F.min(F.when(F.col("y") > 0, F.col("at"))).alias("least"), F.max(F.when(F.col("x") > 0, F.col("at"))).alias("most")).where("pairs > 0")
    sized = sized.join(limits.drop("pairs"), "a").withColumn("low", F.col("small") & (F.col("n_b") <= F.col("most"))).withColumn("high", F.coalesce(F.col("reach") >= F.col("least"), F.lit(False)))
    low = sized.where("low and not crowded").select("a", F.col("node").alias("y"), F.col("n_b").alias("n_y"))
    close = sized.where("high and not crowded").join(low, "a").where("n_y <= reach and node <> y").select(F.col("node").alias("x"), "y")

    crowds = held.where("crowded").select(F.xxhash64("a", "shingle").alias("bucket"), "node", "far").union(
        sized.where("crowded and (low or high)").select(F.xxhash64("a").alias("bucket"), "node", F.col("reach").isNotNull()))
    pairs = meet.union(close).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    return written(pairs, "pairs"), written(crowds, "buckets")


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest id reachable over links)
    and kept (it is that smallest one).

    Two documents are linked when 100 times the shingles they share is at least ``percent`` times
    those that either has.  Equal sets count as one node from the start.  In each bucket of equal
    bands, all nodes are compared with a central one, and those that may still be linked to each other
    with each other.  Where these would be many pairs a node, they form a smaller bucket with a new
    centre instead.  So comparisons grow with a bucket's size and the number of its unlike versions,
    not with the square of its size, and no link within a bucket is missed.

    A null or empty text has no shingles and no links; rows with a null id are returned as kept,
    with component_id null; rows that repeat an id share its group; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = written(texts.mapInArrow(_signatures(words), "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"), "signatures")
    nodes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("n"))
    rows = nodes.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = written(rows.join(shared, "band").select(F.col("band").alias("bucket"), "node", F.lit(True).alias("far")), "buckets")
    wanted = buckets.select(F.col("node").alias("id")).distinct()
    sets = written(texts.join(wanted, "id", "left_semi").mapInArrow(_sets(words), "doc bigint, shingles array<bigint>").dropDuplicates(["doc"]), "sets")
    linked = []
    for most in [MOST_PAIRS] * CENTRES + [float("inf")]:
        compared = written(_compared(_stars(buckets), sets, percent), "compared")
        pairs, buckets = _left_over(compared, percent, most)
        linked += [compared.where("linked").select("a", "b"), _compared(pairs, sets, percent).where("linked").select("a", "b")]
        if buckets.isEmpty():
            break
    found = groups(reduce(DataFrame.union, linked))

    named = nodes.join(found, "node", "left").select("set_key", "n", F.coalesce("root", "node").alias("component_id"))
    alone = signed.where("set_key is null").withColumn("component_id", F.col("doc_id"))
    return alone.unionByName(labelled(signed, named, "set_key")).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
