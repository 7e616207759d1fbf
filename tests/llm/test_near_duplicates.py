"""Near-duplicate groups against a comparison of every pair, on texts made up for the test."""

import random
import re
from itertools import combinations

import numpy as np

from feedvault.llm import near_duplicates as near_module
from feedvault.llm.groups import groups
from feedvault.llm.near_duplicates import near_duplicates
from feedvault.llm.shingles import super_min_hash


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def assert_groups_of_all_pairs(spark, texts):
    rows = [(k + 10, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    base = [word() for _ in range(150)]
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", " ".join(base), " ".join(base).upper()]
    for _ in range(150):  # copies of one text with up to five changed words, some of them shared
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = rng.choice(["same", word()])
        texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(60)) for _ in range(60)]
    assert_groups_of_all_pairs(spark, texts)


def test_groups_within_a_bucket_that_its_central_text_is_not_part_of(spark):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choice("abcdef") for _ in range(5)) for _ in range(n)]
    common, texts = words(200), []
    for _ in range(12):  # versions with a passage of their own, each in copies of several lengths
        version = common + words(rng.choice([30, 50]))
        for _ in range(10):
            copy = version[: len(version) - rng.randint(0, 25)]
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    assert_groups_of_all_pairs(spark, rng.sample(texts, len(texts)))


def test_no_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    got = near_duplicates(spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (1, 1, True), (1, 1, True)]


def test_long_chains_are_one_group(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(100, 101), (7, 200)]
    got = {r.node: r.root for r in groups(spark.createDataFrame(chain, "a long, b long").repartition(7)).collect()}
    assert got == {**{k: 0 for k in range(1, 61)}, 101: 100, 200: 0}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    draw = lambda n: rng.integers(1, 1 << 63, n, np.uint64)
    same = []
    for _ in range(200):
        common = draw(30)
        a, b = (super_min_hash(np.concatenate([common, draw(10)]), 80) for _ in range(2))
        same.append((a == b).mean())
    assert abs(np.mean(same) - 0.6) < 0.02


def test_comparisons_grow_with_the_copies_of_a_shortened_text_not_their_square(spark, monkeypatch):
    compared = []
    keep = near_module.written
    monkeypatch.setattr(near_module, "written", lambda df, name: keep(df, name) if name != "compared" else compared.append(keep(df, name)) or compared[-1])
    rng = random.Random(7)
    base = ["".join(rng.choice("abcdef") for _ in range(5)) for _ in range(200)]
    pairs = {}
    for n in (60, 120):
        texts = []
        for k in range(2 * n):  # copies of a text and of its first three quarters, each with a word of its own
            copy = base[: 200 if k % 2 else 150]
            copy[rng.randrange(len(copy))] = f"own{k}"
            texts.append(" ".join(copy))
        compared.clear()
        assert_groups_of_all_pairs(spark, texts)
        pairs[n] = sum(c.count() for c in compared)
    assert pairs[120] < 2.5 * pairs[60] and pairs[120] < 10 * 240
