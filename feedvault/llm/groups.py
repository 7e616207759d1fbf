"""Union-find over links of any number, as Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvault.llm.work import written


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by one link from each node to the smallest of its group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(p, p)
        return x

    for b in batches:
        for x, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
    links = [(x, r) for x in list(parent) if (r := root(x)) != x]
    for k in range(0, len(links), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links[k : k + 50_000])], ["node", "root"])


def groups(links: DataFrame) -> DataFrame:
    """(node, root): for each node of ``links`` (two bigint columns) that isn't the smallest of its
    connected group, that smallest node.

    Every round joins the links of each node to its smallest neighbour and lets each partition's
    union-find shorten what it holds; a node with very many links is only ever a grouped minimum
    and one side of a join.  It ends when each node has one link and no root has any.
    """
    stars = written(links.toDF("node", "root").mapInArrow(_union_find, "node bigint, root bigint"), "links")
    while True:
        # all of a node's roots belong together, and a root may have a root of its own
        least = stars.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        above = least.select(F.col("node").alias("root"), F.col("least").alias("above"))
        open_links = least.where("least < most").limit(1).count() or stars.join(above, "root", "left_semi").limit(1).count()
        if not open_links:
            return stars.distinct()
        hooked = stars.join(least, "node").where("root <> least").select("root", "least")
        jumped = least.join(above.withColumnRenamed("root", "least"), "least", "left").select("node", F.coalesce("above", "least").alias("root"))
        up = least.join(above.withColumnRenamed("root", "least"), "least").select("least", "above")
        both = hooked.union(jumped).union(up).toDF("node", "root")
        stars = written(both.distinct().mapInArrow(_union_find, "node bigint, root bigint"), "links")


def labelled(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``labels`` (one row a ``key``, with ``n``, how many of ``rows``
    have it) instead of ``n``; all rows with a label are returned.

    Keys with over a thousandth of the rows, of which there are under a thousand, are joined by
    broadcast, the others by a shuffle, so no task gets a key with very many rows.
    """
    total = labels.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(labels.where(F.col("n") > total / 1000).drop("n"))
    seldom = labels.where(F.col("n") <= total / 1000).drop("n")
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(seldom, key))
