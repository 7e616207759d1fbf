"""The word-wise tokenizer, token files and packing against the tokenizers library."""

import os
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedvault.llm.packing import pack
from feedvault.llm.token_counts import UnigramCounter
from feedvault.llm.token_files import file_starts, read_documents, write_tokens
from feedvault.llm.tokens import WordTokenizer
from feedvault.session import work_dir

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    """Made up: every mix of spaces, marks, accents and special strings that may part a word."""
    rng = random.Random(1)
    parts = [" ", "\n", ".", ",", "a", "B", "é", "'s", "1", "\t", " ", "ß", "-", "日", "\x1c", "%%", "the", "́", "\x00"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    return ["", " ", "a  b", "<|endoftext|> hi<|endoftext|>", "İ Σ ΑΣ.", "word " * 3000, "x" * 5000, *mixed]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library(name):
    library = Tokenizer.from_file(path(name))
    library.encode_special_tokens = True
    given = texts()
    want = [e.ids for e in library.encode_batch(given, add_special_tokens=False)]
    got = [ids.tolist() for ids in WordTokenizer(path(name), remember=500).encode(pa.array([None, *given]))]
    assert got == [[], *want]


def documents(spark):
    given = [(k if k else None, t, "x") for k, t in enumerate([None, None, "", "a b c", "a b c", "long text " * 4000, *texts()[3:200]])]
    library = Tokenizer.from_file(path(FILES[1]))
    library.encode_special_tokens = True
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in given}
    return spark.createDataFrame(given, "doc_id long, text string, ids string").repartition(3), ids


def test_files_hold_every_document_in_order(spark):
    docs, ids = documents(spark)
    folder = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    write_tokens(docs, folder, path(FILES[1]), end_id=1, size=64, file_tokens=3000)
    rows = read_documents(spark, folder).join(file_starts(spark, folder), ["part", "number"]).collect()
    rows.sort(key=lambda r: r.file_start + r.before)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: i or 0)
    at = 0
    for r in rows:
        assert (r.file_start + r.before, np.frombuffer(r.ids, "<u4").tolist()) == (at, ids[r.doc_id])
        at += r.n_tokens


def test_packing_keeps_every_id_once_without_padding(spark):
    docs, ids = documents(spark)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack(docs, path(FILES[1]), end_id=1, size=256).collect():
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id][r.start] = sequences[r.sequence_id][r.offset] = np.frombuffer(r.ids, "<u4").tolist()
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in pieces.items()} == ids
    for s in sequences.values():
        length = sum(map(len, s.values()))
        assert length <= 256 and length & (length - 1) == 0
        assert sorted(s) == [0, *np.cumsum([len(s[k]) for k in sorted(s)])[:-1]]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack(none, path(FILES[1]), end_id=1).collect() == []


def test_unigram_counts_by_hand():
    scores = {"▁": -5.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -3.0, "▁ab": -5.0, "bb": -1.0}
    count = UnigramCounter(scores).text
    assert [count(t) for t in (None, "", "a", "ab", "abb", "a  b", "é")] == [0, 0, 1, 1, 2, 4, 3]
