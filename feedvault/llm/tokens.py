"""Exact token ids from a tokenizer file, with each distinct word of a batch encoded once.

Both kinds of byte-level BPE file read here never merge across a space, so the ids of a text are
those of its space-separated pieces in order.  Arrow splits the texts and numbers the distinct
pieces; only those go through ``tokenizers``, which is slow on words it has not met lately.  A text
where the rule does not hold (a space before other white space) is encoded whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{-~"  # ASCII punctuation, but for the apostrophe
# A piece that falls apart into words, runs of punctuation and single line breaks.
_PLAIN = re.compile(rf" ?[{_LETTERS}]+[{_MARKS}]*(?:\n[{_LETTERS}]+[{_MARKS}]*)*")
_PARTS = re.compile(rf" ?[{_LETTERS}]+|[{_MARKS}]+|\n")
_ODD_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
_SLICE_BYTES = 12_000_000


class WordTokenizer:
    """Encodes texts exactly as the tokenizer file does; ``remember`` bounds the words kept."""

    def __init__(self, path: str, remember: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.by_piece = "ByteLevel" in json.dumps(rules["pre_tokenizer"])
        self.lower = "Lowercase" in json.dumps(rules["normalizer"])
        self.space = "" if self._whole(" a") == self._whole("a") else " "
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in " \n" + "".join(map(chr, range(0xC0, 0x100)))}
        self.model = self.tokenizer.model
        self.remember = remember
        self.words: dict[str, bytes] = {} if self.space else {"\n": b""}

    def encode(self, texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers; a null text has none.  About
        ``slice_bytes`` of texts are encoded at once."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, "right")))
            yield from self._encode(texts.slice(start, stop - start))
            start = stop

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        whole = pa.array([not self.by_piece] * len(texts))
        if self.by_piece and self.space:
            whole = pc.match_substring_regex(texts, _ODD_SPACE)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        pieces = split.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy().copy()
        known = pieces.dictionary.to_pylist()
        # the piece that starts a text has no space before it: one entry a text
        heads = [self._whole(t.as_py()) if w else self._piece(known[c]) for t, w, c in zip(texts, whole.to_pylist(), codes[first])]
        codes[first] = np.arange(len(known), len(known) + len(heads))
        entries = [self._piece(self.space + p) if p else b"" for p in known] + heads
        lengths = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        ids = np.frombuffer(b"".join(entries), "<u4")
        sizes = lengths[codes]
        ends = np.cumsum(sizes)
        at = np.repeat((np.cumsum(lengths) - lengths)[codes] - ends + sizes, sizes)
        at += np.arange(len(at))
        out = ids[at]
        return iter(np.split(out, (ends - sizes)[first[1:]]))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, text: str) -> bytes:
        ids = self.words.get(text)
        if ids is not None:
            return ids
        if not _PLAIN.fullmatch(text):
            return self._whole(text) if text else b""
        find = self.words.get
        return b"".join([self._word(p) if (ids := find(p)) is None else ids for p in _PARTS.findall(text)])

    def _word(self, word: str) -> bytes:
        """Ids of one word, run of punctuation or line break, by the file's own merges."""
        if len(self.words) > self.remember:
            self.words = {} if self.space else {"\n": b""}
        if word == "\n" and not self.space:
            return b""
        spelt = (word.lower() if self.lower else word).translate(self.spelling)
        self.words[word] = ids = array("I", [t.id for t in self.model.tokenize(spelt)]).tobytes()
        return ids


_LOADED: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process for a file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
