"""Passages, personal data, languages and fingerprints against plain versions, on made-up texts."""

import random
import re

import pytest

from corpus_pipeline import known_language
from feedvault.llm.contamination import find_contamination
from feedvault.llm.fingerprints import containment, fingerprints
from feedvault.llm.language import fit_languages, identify_languages
from feedvault.llm.personal_data import KINDS, find_personal_data, redact

DOCS = "doc_id long, text string, spans string"


def plain_hits(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            part = w[k : k + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item_id)
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_words", [5, 1000])
def test_passages_equal_a_plain_search(spark, block_words):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(str(k), text(rng.randint(0, 9))) for k in range(12)] + [("none", None)]
    docs = [(k, text(rng.randint(0, 40)), "x") for k in range(40)] + [(None, None, None)]
    got = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"), window=4, block_words=block_words).collect()
    by_id = {r.doc_id: (r.n_words, [k for s in r.spans for k in range(s["first"], s["end"])], list(r["items"])) for r in got}
    assert by_id == {i: plain_hits(t, items, 4) for i, t, _ in docs}


def test_passages_are_cut_out_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, "Before. One two, THREE four! After", ""), (2, "one  two", "")], DOCS)
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    got = {r.doc_id: r.text for r in find_contamination(docs, items, window=3, clean=True).collect()}
    assert got == {1: "Before.\n! After", 2: "one  two"}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_real(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = (int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["1", "23", "456", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "_", "é", "4111111111111111", "\U0001F600"]  # made up, no real data
    texts = [None, "", "a@b.c_d@e.f x", "1.2.3.4.5.6.7.8 999.1.1.1", "7 " * 5000, "a@b" + ".c" * 5000, "1.2.3.4 " * 40]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(3, 40))) for _ in range(2000)]
    rows = find_personal_data(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)).collect()
    for r in rows:
        want = [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], r.row.text or "") if is_real(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.strict] == want


def test_local_numbers_and_written_out_addresses_are_found(spark):
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    # All numbers and addresses are made up for the test.
    texts = [f"order {digits(10)} of {digits(4)}, {digits(2)}-{digits(2)}-{digits(2)}, by +1 ({digits(3)}) {digits(3)}-{digits(4)} or joe{k}@mail.example" for k in range(300)]
    local = ["reach me on 743-555-3824 today", "reach me on 743 555 3824 today"] * 100
    docs = [(k, t, "x") for k, t in enumerate(texts + local + ["ask jane.doe (at) mail (dot) example today"] * 50)]
    got = {r.row.text: [(s.kind, r.row.text[s.start : s.end]) for s in r.spans] for r in find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert got[local[0]] == [("phone", "743-555-3824")] and got[local[1]] == [("phone", "743 555 3824")]
    assert got[docs[-1][1]] == [("email", "jane.doe (at) mail (dot) example")]
    assert all([kind for kind, _ in got[t]] == ["email", "phone"] for t in texts)


def test_redaction_keeps_the_other_columns(spark):
    docs = spark.createDataFrame([(1, "x a@1.2.3.4 y +1 (743) 555-3824.", "k"), (2, None, "k")], DOCS)  # made up
    assert sorted(map(tuple, redact(docs).collect())) == [(1, "x <email> y <phone>.", "k"), (2, None, "k")]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    net = fit_languages(docs, docs.doc_id % 4 != 2)
    tested = docs.where("doc_id % 4 = 2 and lang is not null")
    got = identify_languages(tested, net).join(tested.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 0.97 * len(got) > 0
    odd = identify_languages(spark.createDataFrame([(1, None, ""), (2, "12 !", "")], DOCS), net).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert fit_languages(docs.limit(0)) is None


def test_texts_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "Ωμέγα", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 2]


def test_fingerprints_survive_an_insertion(spark):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    rows = [(1, text, text), (2, text, "new " + text), (3, text, text[::-1]), (4, None, ""), (5, "", "x")]
    made = fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), ["a", "b"])
    near = {r.doc_id: r.near for r in made.select("doc_id", containment("a", "b").alias("near")).collect()}
    assert near[1] == near[4] == 1 and 0.95 < near[2] < 1 and near[3] < 0.05 and near[5] == 0


def test_short_texts_with_half_replaced_stay_alike(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrst ") for _ in range(n))
    rows = [(k, half + text(len(half)), half + text(len(half)), text(2 * len(half))) for k, half in enumerate(text(rng.randint(50, 120)) for _ in range(200))]
    made = fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string, c string"), ["a", "b", "c"])
    near = made.select(containment("a", "b").alias("edited"), containment("a", "c").alias("other")).collect()
    assert sum(r.edited > 0.2 for r in near) >= 190 and max(r.other for r in near) < 0.2


def test_small_corpora_keys_and_national_numbers(spark):
    rng = random.Random(16)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    # All numbers, addresses and keys are made up for the test.
    known = [f"write to joe{k}@mail.example or +1 ({digits(3)}) {digits(3)}-{digits(4)}, order {digits(10)}" for k in range(30)]
    cases = {"call 743-555-3824 now": "call <phone> now", "tel 01 99 00 12 34.": "tel <phone>.", "Telefon 030/12345678": "Telefon <phone>", "ask jane [at] mail [dot] example": "ask <email>",
             'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and': 'token = "<key>" and', "API_KEY: abcdefgh12345678": "API_KEY: <key>",
             "key: averyverylongwordwithoutdigits": None, "order 1234567890": None, "in 1999 2001 1998": None, "version 1.2.3-4567": None}
    docs = [(k, t, "x") for k, t in enumerate([*known, *cases])]
    got = {r.doc_id: r.text for r in redact(spark.createDataFrame(docs, DOCS)).collect()}
    assert [got[30 + k] for k in range(len(cases))] == [want or text for text, want in cases.items()]
