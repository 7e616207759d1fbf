"""Near duplicates by SimHash: fingerprints a few bits apart, found by joining binary tries with themselves.

Two 64-bit fingerprints that differ in at most 4 bits agree in one of five runs of bits.  So there are
five tries, each with another run first, and only leaves that agree in it are compared.  Spark deals
these subtries to the tasks and splits those that are too large for one; a task walks pairs of nodes
down together, adds up the bits in which they differ and gives a pair up beyond the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.groups import groups, labelled
from feedvault.llm.shingles import lower_words
from feedvault.llm.work import written

BITS, MOST_APART = 64, 4
_RUNS = (0, 13, 26, 39, 52)  # where the runs begin; the shortest has 12 bits
_AGREED = 12


def simhash(raw: bytes | None, words: int = 4, seed: int = 42) -> int:
    """Bit k is 1 where over half of the text's word shingles, repeats included, have it in their
    XXH64.  A text of fewer words is one shingle; one without words gives 0."""
    found = lower_words(raw)
    if not found:
        return 0
    text, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]) - 1
    k = min(words, len(found))
    starts = np.append(0, ends[: len(found) - k] + 1).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(text[a:b], seed) for a, b in zip(starts, ends[k - 1 :].tolist())), "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = np.fromiter((simhash(t.as_py(), words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(made.view(np.int64))], ["doc_id", "bits"])

    return make


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest place of each place's group, after linking places a[i] and b[i]."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        a, b = a[apart], b[apart]
        group = group.copy()
        np.minimum.at(group, high[apart], low[apart])
        while not np.array_equal(up := group[group], group):
            group = up
    return group


def walk(bits: np.ndarray, pairs: tuple[np.ndarray, ...], depth: int, most: int, group: np.ndarray) -> np.ndarray:
    """Walk down pairs of trie nodes together and put leaves at most ``most`` bits apart in one group.

    A node at ``depth`` is a range of ``bits``, sorted within it.  ``pairs`` has both ranges' starts
    and ends, and the number of bits in which they differ so far.  A step goes one bit down on both
    sides.  Pairs beyond ``most`` are given up, and so are those whose leaves are one group already.
    """
    pending = [(depth, pairs)]
    while pending:
        depth, (a, a_end, b, b_end, apart) = pending.pop()
        if len(a) > 200_000:  # the second half waits, which bounds the memory
            half = len(a) // 2
            pending += [(depth, tuple(c[part] for c in (a, a_end, b, b_end, apart))) for part in (slice(half, None), slice(half))]
            continue
        changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        wanted = (changes[a] != changes[a_end - 1]) | (changes[b] != changes[b_end - 1]) | (group[a] != group[b])
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[wanted & leaves], b[wanted & leaves]
        near = np.bitwise_count(bits[x] ^ bits[y]) <= most
        if near.any():
            group = _joined(group, x[near], y[near])
        a, a_end, b, b_end, apart = (c[wanted & ~leaves] for c in (a, a_end, b, b_end, apart))
        if not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum(bits >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)])
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])  # first leaf with a one here
        other = a != b  # a node paired with itself meets its halves once
        steps = [(a, a_one, b, b_one, apart, True), (a_one, a_end, b_one, b_end, apart, True),
                 (a, a_one, b_one, b_end, apart + 1, True), (a_one, a_end, b, b_one, apart + 1, other)]
        kept = [[c[keep] for c in step[:5]] for step in steps for keep in [(step[0] < step[1]) & (step[2] < step[3]) & (step[4] <= most) & step[5]]]
        pending.append((depth + 1, tuple(np.concatenate(c) for c in zip(*kept))))
    return group


def _links(depth: int, most: int, block: int = 200_000):
    """Links that join the groups of each pair of subtries: rows come sorted by pair (tree, low,
    high), then by side and bits."""

    def linked(part: np.ndarray) -> pa.RecordBatch | None:
        pair, side, bits, nodes = part[:3].T, part[3], part[4].view(np.uint64), part[5]
        new = np.append(True, (pair[1:] != pair[:-1]).any(1))
        first = np.flatnonzero(new)
        ends = np.append(first[1:], len(side))
        middle = np.add.reduceat(1 - side, first) + first  # the second side, where there is one
        two = middle < ends
        b, a_end = np.where(two, middle, first), np.where(two, middle, ends)
        pairs = (first, a_end, b, ends, np.bitwise_count(part[1][first] ^ part[2][first]).astype(np.int64))
        group = np.arange(len(side))
        for limit in (1, most):  # dense places become one group cheaply and are then passed over
            group = walk(bits, pairs, depth, limit, group)
        a, b = nodes, nodes[group]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((6, 0), np.int64)
        for b in batches:
            held = np.concatenate([held, [c.to_numpy() for c in b.columns]], axis=1)
            if held.shape[1] >= block:  # the last pair may go on in the next batch
                cut = np.flatnonzero((held[:3, :-1] != held[:3, 1:]).any(0))
                if len(cut):
                    yield linked(held[:, : cut[-1] + 1])
                    held = held[:, cut[-1] + 1 :]
        if held.shape[1]:
            yield linked(held)

    return join


def _start(bits: Column, depth: int) -> Column:
    return F.shiftrightunsigned(bits, BITS - depth)


def near_fingerprints(nodes: DataFrame, most: int = MOST_APART, leaves: int = 50_000) -> DataFrame:
    """(a, b): links between the ``node`` ids of distinct ``bits`` that connect all those at most
    ``most`` (up to 4) bits apart, over others where needed; far fewer than all such pairs.

    Pairs of subtries with more than ``leaves`` leaves are split, four bits at a time.
    """
    turned = F.array(*[F.struct(F.lit(k).cast("bigint").alias("tree"), F.shiftleft("bits", r).bitwiseOR(F.shiftrightunsigned("bits", BITS - r) if r else F.lit(0)).alias("bits")) for k, r in enumerate(_RUNS)])
    rows = nodes.select(F.explode(turned).alias("t"), "node").select("t.tree", "t.bits", "node")
    depth, found = _AGREED, []

    def walked(pairs: DataFrame) -> None:
        dealt = pairs.repartition("tree", "low", "high").sortWithinPartitions("tree", "low", "high", "side", "bits")
        found.append(dealt.select("tree", "low", "high", "side", "bits", "node").mapInArrow(_links(depth, most), "a bigint, b bigint"))

    sizes = lambda df: df.groupBy("tree", _start(F.col("bits"), depth).alias("low")).agg(F.count("*").alias("n"))
    large = written(sizes(rows).where(F.col("n") > leaves).select("tree", "low", F.col("low").alias("high")), "large-tries")
    one_side = rows.withColumn("low", _start(F.col("bits"), depth)).withColumn("high", F.col("low")).withColumn("side", F.lit(0).cast("bigint"))
    walked(one_side.join(large.select("tree", "low"), ["tree", "low"], "left_anti"))
    while not large.isEmpty():
        open_nodes = large.select("tree", F.explode(F.array("low", "high")).alias("low")).distinct()
        rows = rows.withColumn("low", _start(F.col("bits"), depth)).join(open_nodes, ["tree", "low"], "left_semi").drop("low")
        depth += 4
        parts = written(sizes(rows), "tries").withColumn("above", F.shiftrightunsigned("low", 4))
        low = parts.select("tree", F.col("above").alias("low"), F.col("low").alias("x"), F.col("n").alias("n_x"))
        high = parts.select("tree", F.col("above").alias("high"), F.col("low").alias("y"), F.col("n").alias("n_y"))
        pairs = large.join(low, ["tree", "low"]).join(high, ["tree", "high"]).where("(low < high or x <= y) and bit_count(x ^ y) <= {0}".format(most))
        size = F.when(F.col("x") == F.col("y"), F.col("n_x")).otherwise(F.col("n_x") + F.col("n_y"))
        pairs = written(pairs.select("tree", F.col("x").alias("low"), F.col("y").alias("high"), size.alias("n")), "trie-pairs")
        small, large = pairs.where(F.col("n") <= leaves), pairs.where(F.col("n") > leaves).drop("n")
        sides = small.selectExpr("tree", "low", "high", "explode(sequence(0L, if(low = high, 0L, 1L))) side")
        sides = sides.withColumn("start", F.when(F.col("side") == 0, F.col("low")).otherwise(F.col("high")))
        walked(rows.withColumn("start", _start(F.col("bits"), depth)).join(sides, ["tree", "start"]))
    return reduce(DataFrame.union, found)


def simhash_groups(docs: DataFrame, most: int = MOST_APART, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    id reachable over links between fingerprints at most ``most`` (up to 4) bits apart.

    A null, empty or blank text has fingerprint zero, which is linked like any other.  Rows with a
    null id have a null component_id, repeated rows are all returned, an empty table gives no rows,
    and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    made = written(texts.mapInArrow(_fingerprints(words), "doc_id bigint, bits bigint"), "simhash")
    nodes = written(made.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct-simhash")
    found = groups(near_fingerprints(nodes.where("node is not null"), most))
    labels = nodes.join(found, "node", "left").select("bits", "n", F.coalesce("root", "node").alias("component"))
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return labelled(made, labels, "bits").select("doc_id", fingerprint.alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of documents with close ones."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
