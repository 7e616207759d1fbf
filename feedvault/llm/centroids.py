"""Cluster vectors around centroids with exact integer distances from bit planes.

A vector of 64 integers is kept as bit planes: plane i holds bit i of every component in one 64-bit
word, in two's complement.  The ones in (plane i of a vector AND plane j of a centroid), weighted by
both planes' worth and added up, are their dot product, and that gives the squared distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.work import written

WIDTH = 64
MOST = 1 << 27  # components are held to this size, so every squared distance fits a long


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(n, planes) words for (n, 64) integers; the last plane holds the signs."""
    planes = int(np.abs(values).max(initial=0)).bit_length() + 1
    bits = [np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for i in range(planes)]
    return np.concatenate(bits, axis=1)


def plane_weights(planes: int) -> np.ndarray:
    """What a one in each plane is worth."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """(n, k) exact dot products of n and k vectors given as bit planes."""
    out = np.zeros((len(planes), len(others)), np.int64)
    for i, w in enumerate(plane_weights(planes.shape[1]).tolist()):
        row = np.zeros(out.shape, np.int64)
        for j, u in enumerate(plane_weights(others.shape[1]).tolist()):
            row += np.bitwise_count(planes[:, i, None] & others[None, :, j]) * np.int64(u)
        out += row * w
    return out


def _column(batch: pa.RecordBatch, k: int) -> np.ndarray:
    """A column of planes as a matrix; a row with fewer planes repeats its last, as signs do."""
    lists = batch.column(k)
    ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    most = int(np.diff(ends).max(initial=1))
    at = np.minimum(ends[:-1, None] + np.arange(most), ends[1:, None] - 1)
    return lists.flatten().to_numpy().view(np.uint64)[at]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for some in (b.slice(at, 4096) for at in range(0, b.num_rows, 4096)):
            values = some.column(1).flatten().to_numpy().reshape(-1, WIDTH)
            planes = bit_planes(values)
            lists = pa.ListArray.from_arrays(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1], planes.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([some.column(0), lists, pa.array((values**2).sum(1))], ["vec_id", "planes", "norm"])


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with their planes, the number of each row's nearest centroid, of equally
    near ones the smallest, and the squared distance."""
    others, norms = bit_planes(centroids), (centroids**2).sum(1)
    for b in batches:
        for some in (b.slice(at, 4096) for at in range(0, b.num_rows, 4096)):
            planes = _column(some, 1)
            apart = some.column(2).to_numpy()[:, None] + norms - 2 * dot_products(planes, others)
            nearest = apart.argmin(1)
            yield some, planes, nearest, apart[np.arange(len(apart)), nearest]


def _sums(centroids: np.ndarray):
    """Per centroid that has vectors in the partition: their number and componentwise sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for _, planes, nearest, _ in _nearest(batches, centroids):
            order = np.argsort(nearest, kind="stable")
            some, first = np.unique(nearest[order], return_index=True)
            bits = np.unpackbits(planes[order].astype("<u8").view(np.uint8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, first, axis=0, dtype=np.int64).reshape(len(some), -1, WIDTH)
            sums[some] += (ones * plane_weights(planes.shape[1])[:, None]).sum(1)
            counts += np.bincount(nearest, minlength=len(centroids))
        cluster, place = np.divmod(np.arange(sums.size), WIDTH)
        used = counts[cluster] > 0
        yield pa.RecordBatch.from_pydict({"cluster": cluster[used], "place": place[used], "total": sums.ravel()[used], "n": counts[cluster][used]})

    return add


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, nearest, apart in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(nearest.astype(np.int32)), pa.array(apart)], ["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector: its id, cluster (int), distance (squared), cluster_inertia and inertia (distance
    summed over its cluster and over all), and centroid_sha256 (of the final centroid's components,
    in decimal and comma-joined).

    Vectors are kept if they have exactly 64 components, none null, infinite or not a number; each
    component x becomes floor(``scale`` * x), held to ±2^27.  The first centroids are the vectors with
    the smallest SHA-256 of "``seed``:id".  ``rounds`` times, every vector goes to its nearest centroid,
    and every centroid with vectors moves to their componentwise floor of the mean; then vectors are
    assigned once more.  Only centroids and their sums reach the driver.

    Fewer vectors than ``clusters`` make as many clusters, an empty table gives no rows, repeated rows
    are all returned, a null id counts as an empty one, and other columns are ignored.
    """
    spark, x = vectors.sparkSession, F.col(vector_col).cast("array<double>")
    whole = (F.size(x) == WIDTH) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.floor(F.greatest(F.lit(-1.0 * MOST), F.least(F.lit(1.0 * MOST), v * scale))))).cast("bigint"))
    kept = vectors.where(whole).select(F.col(id_col).cast("bigint").alias("vec_id"), scaled.alias("x"))
    packed = written(kept.mapInArrow(_pack, "vec_id bigint, planes array<bigint>, norm bigint"), "planes")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(drawn, "norm", "planes").limit(clusters).collect()
    centroids = np.zeros((len(first), WIDTH), np.int64)
    for k, row in enumerate(first):
        bits = np.unpackbits(np.array(row.planes, "<i8").view(np.uint8), bitorder="little").reshape(-1, WIDTH)
        centroids[k] = plane_weights(len(bits)) @ bits
    for _ in range(rounds if first else 0):
        sums = packed.mapInArrow(_sums(centroids), "cluster bigint, place bigint, total bigint, n bigint")
        centroids = centroids.copy()
        for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            centroids[r.cluster, r.place] = r.total // r.n

    final = written(packed.mapInArrow(_assigned(centroids), "vec_id bigint, cluster int, distance bigint"), "assigned")
    inertia = {r.cluster: r.inertia for r in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()
    about = spark.createDataFrame([(k, n, sum(inertia.values()), digest(k)) for k, n in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every whole embedding, and how tight the clusters are."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
