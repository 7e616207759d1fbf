"""SimHash groups against a comparison of every pair, on fingerprints and texts made up for the test."""

import random
import re

import pytest
import xxhash

from feedvault.llm.groups import groups
from feedvault.llm.simhash import near_fingerprints, simhash_groups
from tests.llm.test_near_duplicates import smallest_reachable


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def close_pairs(prints):
    return [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("leaves", [50_000, 40, 3])
def test_groups_equal_those_of_all_pairs_however_tries_are_split(spark, leaves):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)}
    dense = rng.getrandbits(64)
    for _ in range(300):  # a crowd around one fingerprint, and chains that drift away from others
        prints.add(dense ^ sum(1 << rng.randrange(14) for _ in range(3)))
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << k for k in rng.sample(range(64), rng.randint(3, 6))))
    by_id = dict(enumerate(sorted(prints)))
    nodes = spark.createDataFrame([(k, signed(p)) for k, p in by_id.items()], "node long, bits long")
    label = smallest_reachable(by_id, close_pairs(by_id))
    got = {r.node: r.root for r in groups(near_fingerprints(nodes, leaves=leaves)).collect()}
    assert got == {k: r for k, r in label.items() if r != k}


def test_texts_and_their_groups(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    base = [word() for _ in range(400)]
    texts = [None, "", " \t\n", "one", "One two  THREE", "x " * 5000, " ".join(base), " ".join(base)]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(400)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(60)]
    docs = spark.createDataFrame([(k + 7, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, bits string")
    prints = {k + 7: plain_simhash(t) for k, t in enumerate(texts)}
    label = smallest_reachable(prints, close_pairs(prints))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {k: (f"{p:016x}", label[k]) for k, p in prints.items()}
    assert len(set(label.values())) < len(texts) - 40


def test_no_rows_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).collect() == []
    got = simhash_groups(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "other words")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, None), (0, None), (3, 3), (3, 3)]
