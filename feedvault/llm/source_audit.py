"""How far each source's word use lies from that of the others, and by which words.

Terms that enough of a language's documents hold make up its vocabulary, a minimal transducer.  The
texts stream through it once more for exact counts by source, and its places, which are the terms'
byte order, stand for the terms from then on, also where two are equally telling.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvault.llm.transducer import Transducer, transducer
from feedvault.llm.work import block, block_files, written

# Terms are runs of ASCII letters and of all characters beyond ASCII; capitals count as small letters.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
SCALE, SMOOTHING = 1_000_000_000, 5
_HELD = 500_000  # distinct counts that a task holds before it passes them on
_ARCS = {"keys": np.int64, "targets": np.int64, "outputs": np.int64, "last": np.bool_}


def terms_of(raw: bytes | None) -> list[bytes]:
    return (raw or b"").translate(_TERMS).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, n): in how many documents each term is."""
    counts: dict[str, Counter] = {}

    def passed() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(list(own), pa.binary()), pa.array(list(own.values()), pa.int64())], ["lang", "term", "n"])
        counts.clear()

    for b in batches:
        for lang, text in zip(b.column(0).to_pylist(), b.column(2)):
            counts.setdefault(lang, Counter()).update(set(terms_of(text.as_py())))
        if sum(map(len, counts.values())) > _HELD:
            yield from passed()
    yield from passed()


def _transducers(most: int):
    """Rows (lang, term), in order, become one row (lang, size, arcs) for up to ``most`` terms."""

    def made(lang: str, first: bytes, terms: list[bytes]) -> pa.RecordBatch:
        t = transducer(terms)
        arcs = {name: [getattr(t, name)] for name in _ARCS}
        return pa.RecordBatch.from_pydict({"lang": pa.array([lang], pa.string()), "first": pa.array([first], pa.binary()), "size": [len(terms)], "start": [t.start], **arcs})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        own = None
        for b in batches:
            for lang, term in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if held and (lang != own or len(held) == most):
                    yield made(own, held[0], held)
                    held = []
                own = lang
                held.append(term)
        if held:
            yield made(own, held[0], held)

    return build


@lru_cache(maxsize=4)
def _loaded(path: str) -> Transducer:
    row = block(path)
    return Transducer(*[row[name].values.to_numpy(zero_copy_only=False) for name in _ARCS], row["start"].as_py())


Blocks = dict[str, list[tuple[int, int, str]]]  # per language, its transducers' first places, sizes and files


def _vocabulary(kept: DataFrame, most: int) -> Blocks:
    """Transducers for the (lang, term) rows of ``kept``; only their places in the work folder and
    their sizes reach the driver."""
    parts = -(-kept.count() // most) or 1
    made = kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        _transducers(most), "lang string, first binary, size bigint, start bigint, keys array<bigint>, targets array<bigint>, outputs array<bigint>, last array<boolean>")
    files = block_files(made, "transducers")
    blocks: Blocks = {}
    about = kept.sparkSession.read.schema(made.schema).parquet(*files).select("lang", "first", "size", F.input_file_name().alias("file"))
    for r in sorted(about.collect(), key=lambda r: (r.lang, bytes(r.first))):
        own = blocks.setdefault(r.lang, [])
        own.append((own[-1][0] + own[-1][1] if own else 0, r.size, r.file))
    return blocks


def _recount(blocks: Blocks):
    """(lang, source, place, n): how often each source of a language has each kept term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = {}

        def passed() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in sorted(counts.items()):
                terms, n = list(own), np.fromiter(own.values(), np.int64, len(own))
                for first, _, file in blocks.get(lang, ()):
                    place = _loaded(file).places(terms)
                    known = place >= 0
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * int(known.sum()), pa.string()), "source": pa.array([source] * int(known.sum()), pa.string()),
                                                      "place": place[known] + first, "n": n[known]})
            counts.clear()

        for b in batches:
            for lang, source, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                counts.setdefault((lang, source), Counter()).update(terms_of(text.as_py()))
            if sum(map(len, counts.values())) > _HELD:
                yield from passed()
        yield from passed()

    return count


def _spelt(blocks: Blocks):
    """Put the term's spelling for its place."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            items = []
            for lang, place in zip(b.column("lang").to_pylist(), b.column("place").to_pylist()):
                first, _, file = max(k for k in blocks[lang] if k[0] <= place)
                items.append(_loaded(file).term(place - first))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.binary()) if c == "place" else b.column(c) for c in b.schema.names], ["item" if c == "place" else c for c in b.schema.names])

    return spell


def _share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact where 64 bits don't do."""
    return F.expr(f"1 + cast({n} + {SMOOTHING} as decimal(20,0)) * {SCALE} div cast(greatest({total} + {SMOOTHING} * terms, 1) as decimal(20,0))")


def _distances(per_tile: int):
    """For each pair of sources, their distance over the terms of a tile; rows with place -1 hold a
    source's share for all terms that it lacks."""

    def apart(tile: pa.Table) -> pa.Table:
        number, place, share = (tile[c].to_numpy() for c in ("number", "place", "share"))
        low, high, terms = (tile[c][0].as_py() for c in ("low", "high", "in_tile"))
        lacking = place < 0
        order = np.argsort(number[lacking])
        sources = number[lacking][order]
        shares = np.repeat(share[lacking][order][:, None], terms, axis=1)
        shares[np.searchsorted(sources, number[~lacking]), place[~lacking]] = share[~lacking]
        found = [(sources[:0],) * 3]
        for k in np.flatnonzero(sources // per_tile == low):
            others = np.flatnonzero((sources // per_tile == high) & (sources > sources[k]))
            found.append((np.full(len(others), sources[k]), sources[others], np.abs(shares[others] - shares[k]).sum(1)))
        a, b, value = (np.concatenate(c) for c in zip(*found))
        return pa.table({"lang": pa.array([tile["lang"][0].as_py()] * len(a), pa.string()), "a": a, "b": b, "value": value})

    return apart


def _pair_distances(shares: DataFrame, sources: DataFrame, tile: tuple[int, int]) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, over all its kept terms.

    Terms and sources meet in tiles of bounded size, whose distances are added up."""
    per_tile, terms = tile
    tiles = lambda df: df.withColumn("other", F.explode(F.expr(f"sequence(0, (sources - 1) div {per_tile})"))).withColumn("own", F.expr(f"number div {per_tile}"))
    filled = shares.selectExpr("lang", "number", "sources", "terms", f"place div {terms} part", f"place % {terms} place", "share")
    lacking = sources.withColumn("part", F.explode(F.expr(f"sequence(0L, greatest(terms - 1, 0) div {terms})"))).select(
        "lang", "number", "sources", "terms", "part", F.lit(-1).cast("bigint").alias("place"), _share("0", "total").alias("share"))
    dealt = tiles(filled.union(lacking)).selectExpr("lang", "least(own, other) low", "greatest(own, other) high", "part", "number", "place", "share", f"least(terms - part * {terms}, {terms}) in_tile")
    parts = dealt.groupBy("lang", "low", "high", "part").applyInArrow(_distances(per_tile), "lang string, a bigint, b bigint, value bigint")
    both = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", F.explode(F.expr("array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a))")).alias("pair"), "value")
    name = lambda number, source: sources.select("lang", F.col("number").alias(number), F.col("source").alias(source))
    return both.select("lang", "pair.*", "value").join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"]).select("lang", "source", "item", "value")


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50, block_terms: int = 200_000, tile: tuple[int, int] = (256, 4096),
                      lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per language and source, how its word use differs: lang, source, part, item, value and rank.

    A term is kept where at least ``least_docs`` documents of the language hold it.  A source's share
    of a kept term is 1 + floor(10^9 * (count + 5) / (total + 5 * kept terms)), and the language's is
    made alike from its own counts.  Part ``pair`` has every other source of the language with the
    sum of all differences of the shares.  Part ``term`` has the ``most_terms`` terms that the source
    uses most beyond the language's share.  Ranks go by value, greatest first, then by item in byte order.
    ``block_terms`` bounds a transducer, and ``tile`` the sources and terms that are compared at once.

    Null languages, sources and texts count as empty ones.  A source without kept terms has shares
    too; a language without any gives distances of 0.  Repeated rows all count, an empty table gives
    no rows, and other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).cast("binary").alias("text"))
    seen = rows.mapInArrow(_document_counts, "lang string, term binary, n bigint")
    kept = written(seen.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs).select("lang", "term"), "vocabulary")
    blocks = _vocabulary(kept, block_terms)
    counts = written(rows.mapInArrow(_recount(blocks), "lang string, source string, place bigint, n bigint").groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0)
    by_lang = Window.partitionBy("lang")
    sources = written(groups.select("*", (F.row_number().over(by_lang.orderBy("source")) - 1).cast("bigint").alias("number"), F.count("*").over(by_lang).alias("sources"), F.sum("total").over(by_lang).alias("lang_total")), "sources")
    shares = written(counts.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total")), "shares")

    whole = counts.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"))
    beyond = shares.join(whole, ["lang", "place"]).withColumn("value", F.col("share") - _share("lang_n", "lang_total")).where("value > 0")
    of_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    telling = beyond.select("lang", "source", "place", "value", F.row_number().over(of_source).alias("rank")).where(F.col("rank") <= most_terms)
    terms = telling.mapInArrow(_spelt(blocks), "lang string, source string, item binary, value bigint, rank int")
    pairs = _pair_distances(shares, sources, tile).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    part = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), F.col("item").cast("string").alias("item"), "value", "rank")
    return part(pairs, "pair").union(part(terms, "term"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every source of the documents differs from the others of its language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
