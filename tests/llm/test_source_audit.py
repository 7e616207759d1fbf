"""Sources held against a plain version, and the transducer against a sorted list; all texts are made up."""

import random
import re
from collections import Counter

import pytest

from feedvault.llm.source_audit import source_divergence
from feedvault.llm.transducer import transducer

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def plain_divergence(rows, least, most):
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(lang or "", source or "", words(text)) for _, text, lang, source, _ in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(w for own, _, text in docs if own == lang for w in set(text))
        kept = sorted((w for w, n in held.items() if n >= least), key=str.encode)
        uses = {s: Counter() for own, s, _ in docs if own == lang}
        for own, s, text in docs:
            if own == lang:
                uses[s].update(w for w in text if held[w] >= least)
        whole = sum(uses.values(), Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept))
        for s, c in uses.items():
            pairs = sorted((-sum(abs(share(c, w) - share(d, w)) for w in kept), o.encode()) for o, d in uses.items() if o != s)
            terms = sorted((share(whole, w) - share(c, w), w.encode()) for w in kept if c[w] and share(c, w) > share(whole, w))[:most]
            out += [(lang, s, part, i.decode(), -v, k) for part, found in (("pair", pairs), ("term", terms)) for k, (v, i) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(12)
    words = ["".join(rng.choice(["a", "B", "é", "z", "ß"]) for _ in range(rng.randint(1, 4))) for _ in range(60)]
    rows = []
    for k in range(300):
        source = rng.choice(["s1", "S2", "é3", None, ""] + ["s0"] * 5)
        favourite = words[sum(map(ord, source or "-")) % 50 :]
        text = "".join(rng.choice(favourite[:8] + words) + rng.choice([" ", "1", ", ", "\n\t"]) for _ in range(rng.randint(0, 20)))
        rows.append((k, text, rng.choice(["en", "en", "de", None]), source, "x"))
    return rows + [(None, None, "en", "silent", None), (None, None, "xx", "a", None), (1, "one two", "xx", "b", None), (1, "one two", "xx", "b", None)]


@pytest.mark.parametrize(("block_terms", "tile"), [(200_000, (256, 4096)), (7, (2, 5))])
def test_divergence_equals_a_plain_version(spark, block_terms, tile):
    rows = made_up_rows()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=12, most_terms=9, block_terms=block_terms, tile=tile)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 12, 9)


def test_no_rows_and_no_terms(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "a", "en", "x", ""), (2, None, "en", "y", "")]
    assert sorted(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == [("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]


def test_transducer_equals_a_sorted_list():
    rng = random.Random(1)
    terms = sorted({bytes(rng.choice(b"abc\xc3") for _ in range(rng.randint(1, 7))) for _ in range(3000)})
    made = transducer(terms)
    assert made.places([*terms, b"zz", b"", b"a" * 100]).tolist() == [*range(len(terms)), -1, -1, -1]
    assert [made.term(k) for k in range(len(terms))] == terms
    assert len(made.keys) < sum(map(len, terms)) / 4
    assert transducer([]).places([b"a", b""]).tolist() == [-1, -1]
