"""Fingerprints of texts that survive insertions: digests of content-defined chunks."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

LEAST, NORMAL, MOST = 4, 16, 64  # bytes of a chunk: short texts, too, have several
_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, 256, np.uint64).astype(np.uint32)
# Normalised chunking: a cut is four times rarer than usual before the normal length, and four times
# more likely after it, so lengths stay close to normal.
_RARE, _OFTEN = np.uint32(0xFC000000), np.uint32(0xC0000000)


def chunks(raw: bytes) -> list[bytes]:
    """Split where a rolling gear hash of the last 8 bytes hits a mask; so an edit moves only the
    boundaries near it."""
    hashes = _GEAR[np.frombuffer(raw, np.uint8)]
    for reach in (1, 2, 4):  # hash of the last 2, 4, 8 bytes, newest unshifted
        hashes[reach:] = hashes[reach:] + (hashes[:-reach] << np.uint32(reach))
    often = np.flatnonzero(hashes & _OFTEN == 0) + 1
    rare = often[hashes[often - 1] & _RARE == 0].tolist()
    often = often.tolist()
    out, at = [], 0
    while at < len(raw):
        k = bisect_left(rare, at + LEAST)
        if k < len(rare) and rare[k] < at + NORMAL:
            end = rare[k]
        else:
            k = bisect_left(often, at + NORMAL)
            end = min(often[k] if k < len(often) else len(raw), at + MOST, len(raw))
        out.append(raw[at:end])
        at = end
    return out


def fingerprint(text: str | None) -> str:
    """Each distinct chunk's digest and its total length in bytes, in order of digest; empty for a
    text that is null or empty."""
    lengths: dict[str, int] = {}
    for c in chunks((text or "").encode("utf-8", "surrogatepass")):
        digest = hashlib.blake2b(c, digest_size=6).hexdigest()
        lengths[digest] = lengths.get(digest, 0) + len(c)
    return " ".join(f"{d}:{n}" for d, n in sorted(lengths.items()))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):  # fingerprints are about as long as the texts
        made = [pa.array([fingerprint(t.as_py()) for t in b.column(k)], pa.string()) for k in range(1, b.num_columns)]
        yield pa.RecordBatch.from_arrays([b.column(0), *made], b.schema.names)


def fingerprints(docs: DataFrame, text_cols: list[str], id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` its id and, under their own names, the fingerprints of whole texts."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, *[F.col(c).cast("string").alias(c) for c in text_cols])
    return rows.mapInArrow(_fingerprints, f"`{id_col}` {kind}, " + ", ".join(f"`{c}` string" for c in text_cols))


def _lengths(fingerprint: str) -> dict[str, int]:
    return {digest: int(n) for digest, n in (part.split(":") for part in fingerprint.split())}


@F.pandas_udf(DoubleType())
def containment(of: pd.Series, within: pd.Series) -> pd.Series:
    """The share of one fingerprint's length whose chunks the other has too, from 0 to 1; an empty
    one is wholly contained only in another empty one."""
    shares = []
    for a, b in zip(map(_lengths, of), map(_lengths, within)):
        shares.append(sum(n for digest, n in a.items() if digest in b) / sum(a.values()) if a else float(not b))
    return pd.Series(shares, dtype="float64")
