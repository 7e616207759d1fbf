"""Find passages of benchmark items in training texts with a generalised suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault.llm.work import block, block_files, computed

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; capitals count as
# small letters.  In UTF-8 that is a matter of single bytes.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


class ItemAutomaton:
    """A suffix automaton over the words of several items.

    A state stands for all word runs that end at the same places of the items; ``suffix`` leads to
    the longest shorter run with more such places.  A run's items are those of its state and of all
    states whose suffix links lead there.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.suffix, self.longest = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        own: list[set] = [set()]
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # items below the window: whole, at their end
        self.least = window
        for item_id, words in items:
            if not words:
                continue
            self.least = min(self.least, len(words))
            last = 0
            for word in words:
                last = self._append(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                own += [set() for _ in range(len(self.next) - len(own))]
                own[last].add(item_id)
            if len(words) < window:
                self.short.setdefault(last, []).append((len(words), item_id))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            own[self.suffix[state]] |= own[state] if self.longest[self.suffix[state]] >= window else set()
        self.items = own

    def _append(self, last: int, word: int) -> int:
        """Add a word after the run of state ``last``; return the state of the longer run."""
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.longest[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.suffix[last]
        if last >= 0:
            known = self.next[last][word]
            self.suffix[new] = known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], longest: int) -> int:
        self.next.append(following)
        self.suffix.append(0)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """The runs of ``known`` up to this length end at more places: give them their own state."""
        part = self._state(dict(self.next[known]), self.longest[last] + 1)
        self.suffix[part], self.suffix[known] = self.suffix[known], part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.suffix[last]
        return part

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans (first, end) that occurring windows cover, and the items these belong to."""
        ids = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        found: set = set()
        for first, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= self.least].tolist():
            self._follow(ids[first:end].tolist(), first, spans, found)
        return spans, found

    def _follow(self, ids: list[int], at: int, spans: list[tuple[int, int]], found: set) -> None:
        state = length = 0
        for at, word in enumerate(ids, at + 1):
            while state and word not in self.next[state]:
                state = self.suffix[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            longest = length if length >= self.window else 0
            if longest:  # every window in the match ends here or ended before
                whole = state
                while self.longest[self.suffix[whole]] >= self.window:
                    whole = self.suffix[whole]
                found |= self.items[whole]
            if self.short:
                part = state
                while part > 0:
                    for size, item_id in self.short.get(part, ()):
                        if size <= length:
                            found.add(item_id)
                            longest = max(longest, size)
                    part = self.suffix[part]
            if longest:
                first = at - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))


def _blocks(most: int):
    """Rows (item_id, text) in blocks of up to ``most`` words; a longer item is a block of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str | None, str | None]] = []
        size = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([list(c)], pa.list_(pa.string())) for c in zip(*held)], ["ids", "texts"])

        for b in batches:
            for item_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = len(words_of(text))
                if held and size + words > most:
                    yield block()
                    held, size = [], 0
                held.append((item_id, text))
                size += words
        if held:
            yield block()

    return cut


def item_blocks(items: DataFrame, block_words: int = 100_000, item_col: str = "item_id", text_col: str = "text") -> list[str]:
    """Write the items to the shared work folder in blocks small enough for one automaton each;
    return the blocks' files."""
    rows = items.select(F.col(item_col).cast("string"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * block_words)  # about six bytes a word
    return block_files(rows.repartition(parts).mapInArrow(_blocks(block_words), "ids array<string>, texts array<string>"), "benchmark")


@lru_cache(maxsize=1)
def _automaton(path: str, window: int) -> ItemAutomaton:
    row = block(path)
    return ItemAutomaton(((i, words_of(t)) for i, t in zip(row["ids"].as_py(), row["texts"].as_py())) if row else (), window)


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` less these word spans; what is left on both sides is joined by a line break."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(raw)]
    cuts = [0, *chain.from_iterable((places[a][0], places[b - 1][1]) for a, b in spans), len(raw)]
    kept = (raw[a:b].strip() for a, b in zip(cuts[::2], cuts[1::2]))
    return b"\n".join(k for k in kept if k).decode("utf-8", "surrogatepass")


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
_HELD_BYTES = 32_000_000  # texts that pass one automaton after another together


def _held(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[pa.RecordBatch]]:
    held: list[pa.RecordBatch] = []
    for b in batches:
        held.append(b)
        if sum(x.nbytes for x in held) >= most:
            yield held
            held = []
    if held:
        yield held


def _scanner(files: list[str], window: int, clean: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held(batches, _HELD_BYTES if len(files) > 1 else 1):
            spans: list[list[list]] = [[[] for _ in range(b.num_rows)] for b in held]
            items: list[list[set]] = [[set() for _ in range(b.num_rows)] for b in held]
            counts = [[0] * b.num_rows for b in held]
            for file in files:
                automaton = _automaton(file, window)
                for k, b in enumerate(held):
                    for i, text in enumerate(b.column(0)):
                        words = words_of(text.as_py())
                        found, new = automaton.scan(words)
                        counts[k][i] = len(words)
                        spans[k][i] = _merged(spans[k][i] + found) if spans[k][i] else found
                        items[k][i] |= new
            for b, n, own_spans, own_items in zip(held, counts, spans, items):
                found = {
                    "n_words": pa.array(n, pa.int64()),
                    "spans": pa.array([[{"first": a, "end": e} for a, e in s] for s in own_spans], _SPANS),
                    "items": pa.array([sorted(i, key=lambda x: (x is None, x)) for i in own_items], pa.list_(pa.string())),
                }
                if clean:
                    found["text"] = pa.array([_without(t.as_py(), s) if s else t.as_py() for t, s in zip(b.column(0), own_spans)], pa.string())
                yield pa.RecordBatch.from_pydict(found)
        _automaton.cache_clear()  # the process goes on to other tasks

    return scan


def contamination(text: Column, files: list[str], window: int = 10, clean: bool = False) -> Column:
    """A struct for each text: n_words, spans (word ranges that lie in an occurring window), items
    (ids whose windows occur, sorted) and, with ``clean``, text without those words.  ``files`` are
    the blocks of ``item_blocks``; a task loads one at a time."""
    fields = "n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>" + (",text:string" if clean else "")
    return computed(text, _scanner(files, window, clean), fields)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, clean: bool = False, block_words: int = 100_000,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id and the fields of ``contamination``.

    A window is ``window`` words in a row of an item; an item with fewer words is one window, one
    without words none.  Spark writes the items to the work folder in blocks of ``block_words`` words,
    and the texts pass the automaton of one block after another, so the item table may be of any size.
    Null texts have no words, null item ids count as an item whose id is null, items may repeat, and
    either table may be empty or have further columns, which are ignored.
    """
    found = contamination(F.col(text_col), item_blocks(items, block_words, item_col, item_text_col), window, clean)
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.*")


def hit_words(spans: str = "spans"):
    """How many words the spans hold."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, and from which."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    known = F.filter("items", lambda i: i.isNotNull())
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(known, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
