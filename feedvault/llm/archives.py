"""Write pages to WARC archives that hold every payload once, and read such archives."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.work import new_folder, written

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) for every page whose payload, of ``least_bytes`` or more, a page
    with a smaller id has too.  Only ids and digests are shuffled."""
    heads = written(pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("digest")), "heads")
    first = heads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    return heads.join(first, "digest").where("page_id > refers_to").distinct()


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.coalesce(page_id.cast("string"), F.lit("-")).cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record() -> Column:
    """A record as text, without the two line breaks that end it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("-"))))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))),
        F.when(F.col("page_id").isNotNull(), line("Page-ID", F.col("page_id"))).otherwise(""),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)), line("WARC-Refers-To", _record_id(F.col("refers_to"))), line("Refers-To-Page-ID", F.col("refers_to")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(_END), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, file_records: int = 5000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """One record a row of ``pages``: a response, or a revisit that refers to the response with the
    same payload and the smallest id.

    Smaller payloads than ``least_bytes`` are always responses.  A null payload is empty, a null url
    becomes an urn, a page without id is a response, and rows that repeat an id and payload are all
    responses.  Records go through Spark's text writer, with the end of a record as "line end".
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("payload"))
    revisits = written(find_revisits(rows, least_bytes), "revisits")  # small tables are then broadcast
    full = rows.withColumn("digest", F.sha2("payload", 256)).join(revisits, ["page_id", "digest"], "left")
    full.select(_record()).write.option("lineSep", _END).option("maxRecordsPerFile", file_records).text(folder)


def records(archive: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and block of each record of an uncompressed archive; blocks aren't copied."""
    raw, at = archive.obj, 0
    while at < len(archive):
        end = raw.find(b"\r\n\r\n", at)
        lines = str(archive[at:end], "utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines[1:])
        size = int(head["Content-Length"])
        yield head, archive[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda text: None if text is None else int(text)
    for b in batches:
        for content in b.column(0):
            rows = []
            for head, block in records(memoryview(content.as_py())):
                start = bytes(block[:400]).find(b"\r\n\r\n") + 4
                kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
                size = int(bytes(block[: start - 4]).rpartition(b"Content-Length: ")[2])
                if kind == "response" and (len(block) - start != size or hashlib.sha256(block[start:]).hexdigest() != digest):
                    raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                rows.append((number(head.get("Page-ID")), size, digest, kind, number(head.get("Refers-To-Page-ID"))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row a record, with its payload's size and digest; responses are checked against theirs."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and tell from the archives how each was stored."""
    folder = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
