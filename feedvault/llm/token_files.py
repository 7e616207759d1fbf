"""Documents as token ids in Arrow files that trainers map into memory.

A file is an Arrow IPC file of equal-length sequences: ``input_ids`` and ``attention_mask`` are
fixed-size lists, so sequence k lies at a known place and is read without a copy.  ``documents``
lists the documents that begin in a sequence, with their place in it and their length.  Files hold
the documents in ascending id order; only a file's last sequence is padded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvault.llm.tokens import tokenizer
from feedvault.llm.work import new_folder

_MAGIC = b"ARROW1"  # every Arrow file ends with these bytes
_STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32()), ("length", pa.int64())]))


def arrow_file(docs: list[tuple[int | None, np.ndarray]], size: int, id_type: str, place: tuple[int, int]) -> bytes:
    """One file for some consecutive documents; ``place`` orders it among the others."""
    ids = np.concatenate([i for _, i in docs]).astype(id_type)
    rows = -(-len(ids) // size)
    mask = np.arange(rows * size) < len(ids)
    starts: list[list] = [[] for _ in range(rows)]
    at = 0
    for doc_id, own in docs:
        starts[at // size].append({"doc_id": doc_id, "offset": at % size, "length": len(own)})
        at += len(own)
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, rows * size - len(ids)))), size),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), size),
        "documents": pa.array(starts, _STARTS),
    }
    table = pa.table(columns).replace_schema_metadata({"part": str(place[0]), "number": str(place[1]), "tokens": str(len(ids))})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as out:
        out.write_table(table, max_chunksize=1024)
    return sink.getvalue().to_pybytes()


def _files(path: str, end_id: int, size: int, file_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = tokenizer(path), TaskContext.get().partitionId(), 0
        id_type = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"
        held: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def file() -> pa.RecordBatch:
            content = arrow_file(held, size, id_type, (part, number)).removesuffix(_MAGIC)
            return pa.RecordBatch.from_pydict({"content": pa.array([content], pa.binary())})

        for b in batches:
            for doc_id, ids in zip(b.column(0).to_pylist(), encoder.encode(b.column(1))):
                held.append((doc_id, np.append(ids, end_id).astype(id_type)))
                tokens += len(ids) + 1
                if tokens >= file_tokens:
                    yield file()
                    held, tokens, number = [], 0, number + 1
        if held:
            yield file()

    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, size: int = 2048, file_tokens: int = 2_000_000, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, to Arrow files in ``folder``.

    Rows are range-partitioned by id.  The files go through Spark's text writer, one value a file,
    whose "line end" is the magic that closes an Arrow file: so any store that Spark can write to
    does, and a retried task leaves no second copy.  A null text counts as empty, a null id comes
    first, rows with equal ids are all kept, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(_files(tokenizer_file, end_id, size, file_tokens), "content binary")
    files.select(F.col("content").cast("string")).write.option("lineSep", _MAGIC.decode()).option("maxRecordsPerFile", 1).text(folder)


def _open(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_file(pa.BufferReader(content.as_buffer())).read_all()


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for content in b.column(0):
            about = pa.ipc.open_file(pa.BufferReader(content.as_buffer())).schema.metadata
            yield pa.RecordBatch.from_pydict({k: [int(about[k.encode()])] for k in ("part", "number", "tokens")})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for content in b.column(0):
            table = _open(content)
            about = table.schema.metadata
            docs = table["documents"].combine_chunks().flatten()
            ids = table["input_ids"].combine_chunks().flatten().to_numpy()
            lengths = docs.field("length").to_numpy()
            ends = np.cumsum(lengths)
            for k in range(0, len(docs), 4000):
                some = slice(k, k + 4000)
                own = [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends[some], lengths[some])]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(about[b"part"])] * len(own)),
                    "number": pa.array([int(about[b"number"])] * len(own)),
                    "doc_id": docs.field("doc_id")[some],
                    "before": pa.array(ends[some] - lengths[some]),
                    "n_tokens": pa.array(lengths[some]),
                    "ids": pa.array(own, pa.binary()),
                })


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("content")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of such files: doc_id, n_tokens, ids (little-endian unsigned 32-bit), and
    their place: file (part, number) and the tokens before them in it."""
    return _contents(spark, folder).mapInArrow(_documents, "part bigint, number bigint, doc_id bigint, before bigint, n_tokens bigint, ids binary")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file (part, number), the tokens of all files before it; one small row a file."""
    places = _contents(spark, folder).mapInArrow(_place, "part bigint, number bigint, tokens bigint")
    before = F.sum("tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return places.select("part", "number", F.coalesce(before, F.lit(0)).alias("file_start"))


def token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to Arrow files, read them back, and tell where each
    document starts in the whole stream, its length and a checksum of its ids."""
    folder = new_folder(spark, "tokens")
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_file, end_id=2)
    docs = read_documents(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return docs.join(file_starts(spark, folder), ["part", "number"]).select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
