"""Pack documents of any length into token sequences of one length, with next to no padding."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.tokens import tokenizer

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SCHEMA = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")])


class SumOfSquares:
    """Online bin packing: ``counts[h]`` is the number of open sequences filled up to ``h``.

    A document's rest goes to the fill level that leaves the sum of the squared counts smallest
    (ties: the fullest), a fresh sequence being level 0.  Unequal levels stay rare that way, so a
    later rest finds a sequence that it fills exactly.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def place(self, piece: tuple) -> list | None:
        """Put a piece (its length first) into a sequence; return that sequence once it is full."""
        length = piece[0]
        n, last = self.counts, self.size - length
        # counts of a full sequence and of a fresh one don't weigh: levels 0 and size stay at 0
        cost = n[length:] - n[: last + 1]
        cost[1:last] += 1
        cost[(n[: last + 1] == 0) & (np.arange(last + 1) > 0)] = np.iinfo(np.int64).max
        level = last - int(np.argmin(cost[::-1]))
        sequence = self.open[level].pop() if level else []
        sequence.append(piece)
        if level:
            n[level] -= 1
        if level + length == self.size:
            return sequence
        n[level + length] += 1
        self.open[level + length].append(sequence)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all sequences still open, the fullest first."""
        return [p for level in sorted(self.open, reverse=True) for s in self.open[level] for p in s]


def recut(pieces: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Refill left-over pieces into full sequences, cutting where one ends; what remains becomes
    sequences of descending powers of two, which need no padding."""
    pieces = list(pieces)
    total = sum(p[0] for p in pieces)
    room = [size] * (total // size) + [1 << b for b in range(size.bit_length(), -1, -1) if (total % size) >> b & 1]
    at = iter(room)
    left, out = next(at, 0), []
    for length, doc, start, tokens, ids in pieces:
        while length:
            take = min(left, length)
            out.append((take, doc, start, tokens, ids[:take]))
            ids, start, length, left = ids[take:], start + take, length - take, left - take
            if not left:
                yield out
                left, out = next(at, 0), []


def _packer(path: str, end_id: int, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = tokenizer(path), SumOfSquares(size)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close(sequence: list[tuple]) -> None:
            nonlocal sequence_id
            offset = 0
            for length, doc, start, tokens, ids in sequence:
                rows.append((doc, start, length, tokens, sequence_id, offset, ids.tobytes()))
                offset += length
            sequence_id += 1

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
            rows.clear()
            return made

        for b in batches:
            for doc, ids in zip(b.column(0).to_pylist(), encoder.encode(b.column(1), slice_bytes=4_000_000)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    close([(size, doc, start, len(ids), ids[start : start + size])])
                if whole < len(ids) and (full := bins.place((len(ids) - whole, doc, whole, len(ids), ids[whole:]))):
                    close(full)
                if len(rows) >= 500:
                    yield batch()
        for sequence in recut(bins.rest(), size):
            close(sequence)
        if rows:
            yield batch()

    return pack


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``size`` tokens, one row per piece of a document.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone.  Full
    sequences are cut from long documents first, the rest is placed by sum of squares, and what is
    still open at a partition's end is cut anew, so only powers of two are shorter than ``size``.
    Each partition packs its own rows, in one pass and without a shuffle.  Rows with equal ids are
    packed like any others; an id may be null; other columns of ``docs`` are ignored; an empty
    table gives no rows.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return rows.mapInArrow(_packer(tokenizer_file, end_id, size), PIECES)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
