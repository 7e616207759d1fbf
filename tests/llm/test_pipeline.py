"""The whole pipeline on a small corpus that is made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_come_through_clean(spark, tmp_path):
    rng = random.Random(3)
    words = {"en": "the house and they were with this from water under".split(), "de": "der und nicht eine durch straße wir über haus mit".split()}
    prose = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(n))
    rows = [[k, prose(lang, 80), lang, "s", 1] for k, lang in enumerate(["en", "de"] * 30)]
    item = "which planet of our system has the shortest year of all planets then"
    rows[4][1] = rows[2][1] + " again"
    rows[6][1] += f" {item}. The end."
    rows[8][1] = item
    rows[10][1] += " Mail joe@mail.example today."
    rows += [[90, None, "en", "s", None], [91, "12 34", None, None, 5], [92, "", "de", "s", 0]]
    spark.createDataFrame([tuple(r) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces: dict[int, list] = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decode = lambda raw: tokenizer.decode([int.from_bytes(raw[k : k + 4], "little") for k in range(0, len(raw) - 4, 4)], skip_special_tokens=False)
    got = {i: decode(b"".join(ids for _, ids in sorted(own))) for i, own in pieces.items()}
    want = {i: text for i, text, *_ in rows if i not in (4, 8, 90, 91, 92)}
    want[6] = want[6].replace(f" {item}.", "\n.")
    want[10] = want[10].replace("joe@mail.example", "<email>")
    assert got == want
