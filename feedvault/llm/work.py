"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared work folder; nothing is created yet."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage in a way that survives lost executors, computes ``df`` once for all
    its readers, and lets Spark see the true size, so that it broadcasts only small tables.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def block_files(blocks: DataFrame, name: str) -> list[str]:
    """Write ``blocks``, large rows of which a task needs one at a time, as a file each; return the
    files' paths, which ``block`` reads."""
    folder = new_folder(blocks.sparkSession, name)
    blocks.write.option("maxRecordsPerFile", 1).parquet(folder)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(folder).inputFiles()


def block(path: str, columns: list[str] | None = None) -> dict:
    """The row of such a file, read within a task from the shared work folder."""
    local = re.fullmatch(r"(?:file:/*)?(/.*|[^/:][^:]*)", path)
    files, at = (pa.fs.LocalFileSystem(), re.sub("^file:/*", "/", path)) if local else pa.fs.FileSystem.from_uri(path)
    with files.open_input_file(at) as source:
        table = pa.parquet.read_table(source, columns=columns)
    return {c: table[c].combine_chunks()[0] for c in table.column_names} if len(table) else {}


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that results of their size stay small in memory."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


def computed(text: Column, make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], fields: str) -> Column:
    """A struct of ``fields`` that ``make`` computes from batches with ``text`` alone, row by row.

    Only the text goes to Python, in one copy; the row's other columns wait in Spark."""

    @F.arrow_udf(f"struct<{fields}>")
    def column(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for b in make(portions(pa.RecordBatch.from_arrays([t], ["text"]) for t in texts)):
            yield b.to_struct_array()

    return column.asNondeterministic()(text.cast("string"))  # so that no filter computes it again
