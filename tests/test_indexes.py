"""Lookups by indexed columns, word search and salvaged deliveries, against plain Python."""

import html
import os
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedvault import catalog, jobs
from feedvault.plans import indexes, search
from feedvault.plans import refresh as rf
from feedvault.plans import store as st
from tests.brute_replay import COLUMNS, replay
from tests.compare import norm


def collected(df):
    return sorted(map(norm, (tuple(r) for r in df.collect())), key=repr)


def keywords(spark, rows, path):
    """A made-up keyword table of six files, as a store of its own."""
    schema = catalog.spec("datasheets_keywords").schema
    df = spark.createDataFrame([(d, k, None, False, None) for d, k in rows], schema)
    df.repartitionByRange(6, "datasheet_id").write.parquet(f"{path}/datasheets_keywords")
    return st.Store(spark, {"datasheets_keywords": f"{path}/datasheets_keywords"})


def test_lookup_opens_only_files_with_the_value(spark, tmp_path):
    rows = [(f"D{i:02}", k) for i in range(30) for k in ("Common", f"Own {i % 7}", "")] + [("D03", "common"), ("D04", "Common ")]
    store = keywords(spark, rows, tmp_path / "a")
    indexes.write_indexes(store, st.Store(spark, {}))
    for column, place, values in (("keyword", 1, ("Common", "common", "Common ", "Own 3", "", "absent")), ("datasheet_id", 0, ("D03", "D29", "d03"))):
        for value in values:
            found = indexes.lookup(store, "datasheets_keywords", column, value)
            want = [r for r in rows if r[place] == value]
            assert sorted((r.datasheet_id, r.keyword) for r in found.collect()) == sorted(want)
            holding = {r.f for r in store.table("datasheets_keywords").where(F.col(column) == value).select(F.input_file_name().alias("f")).distinct().collect()}
            assert {os.path.basename(f) for f in found.inputFiles()} == {os.path.basename(f) for f in holding}
    with pytest.raises(KeyError):
        indexes.lookup(store, "datasheets_keywords", "model", "x")


def test_new_table_versions_have_indexes_of_their_own(spark, tmp_path):
    old = keywords(spark, [("D1", "Old"), ("D2", "Kept")], tmp_path / "a")
    indexes.write_indexes(old, st.Store(spark, {}))
    new = keywords(spark, [("D2", "Kept"), ("D3", "New")], tmp_path / "b")
    unindexed = indexes.lookup(new, "datasheets_keywords", "keyword", "New")
    assert [r.datasheet_id for r in unindexed.collect()] == ["D3"]
    indexes.write_indexes(new, old)
    ids = lambda store, value: [r.datasheet_id for r in indexes.lookup(store, "datasheets_keywords", "keyword", value).collect()]
    assert (ids(new, "Old"), ids(new, "Kept"), ids(new, "New"), ids(old, "Old")) == ([], ["D2"], ["D3"], ["D1"])


def test_every_index_of_the_store(spark, data_root):
    _, store = replay(f"{data_root}/sf0.001", full=True)
    assert sum(map(len, indexes.INDEXED.values())) == 24
    want = [(t, c, str(row[c]), tuple(map(str, key))) for t, columns in indexes.INDEXED.items() for c in columns
            for key, row in store[t].items() if row[c] is not None]
    assert collected(jobs.lookup_indexes(spark, f"{data_root}/sf0.001")) == sorted(want, key=repr)


def test_lookups_after_a_further_refresh(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", f"{tmp_path}/store"
    for stop in (1, 2):
        rf.refresh(spark, folder, root, stop_after=stop, full=True, indexed=True)
        store = st.open_store(spark, root)
        sheets = store.table("datasheets")
        faction = sheets.groupBy("faction_id").count().orderBy(F.desc("count"), "faction_id").first()[0]
        assert collected(indexes.lookup(store, "datasheets", "faction_id", faction)) == collected(sheets.where(F.col("faction_id") == faction))


def plain_words(text):
    """The words of an HTML text, character by character."""
    text = re.sub(r"<[A-Za-z/!][^>]*>", " ", text)
    text = re.sub(r"&#?[0-9A-Za-z]+;", lambda m: html.unescape(m[0]), text)
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text).lower().split()


def test_words_of_html(spark):
    texts = ["<b>Re-roll</b> a Hit<br>roll", "caf&eacute; CAFÉ café", "a < b, 5<6 &lt;i&gt; x&#39;s &#x41;&unknown; &amp", "3½ ٥ <!-- no --> <open", "", None]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(search.words_of(F.col("t"))).collect()]
    assert got[0] == ["re", "roll", "a", "hit", "roll"]
    assert got[1] == ["café", "café", "café"]
    assert got[2] == ["a", "b", "5", "6", "i", "x", "s", "a", "unknown", "amp"]
    assert got[3] == ["3", "٥", "open"] and got[4:] == [[], []]
    assert [plain_words(t or "") for t in texts] == got


def test_each_text_is_searched_once(spark, tmp_path):
    rows = spark.createDataFrame([("F1", "Iron <b>Guard</b> iron", None, None), ("F2", "<i>", None, None)], catalog.spec("factions").schema)
    words = search.found_words(st.Store(spark, {"factions": st.write_table(rows, "factions", str(tmp_path))}))
    assert sorted(map(tuple, words.collect())) == [("guard", "factions", ["F1"]), ("iron", "factions", ["F1"]), ("iron", "factions", ["F1"])]
    assert words._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_search_index(spark, data_root):
    _, store = replay(f"{data_root}/sf0.001", full=True)
    want = []
    for t, rows in store.items():
        searched = search.searched_columns(catalog.spec(t))
        for key, row in rows.items():
            words = Counter(w for c in searched for w in plain_words(row[c] or ""))
            want += [(w, t, tuple(map(str, key)), n) for w, n in words.items()]
    index = jobs.search_index(spark, f"{data_root}/sf0.001")
    assert collected(index) == sorted(want, key=repr) != []
    first, second = sorted({w for w, t, key, n in want if (t, key) == want[0][1:3]})[:2]
    held = {}
    for w, t, key, n in want:
        if w in (first, second):
            held.setdefault((t, key), []).append(n)
    both = [(*row, sum(n)) for row, n in held.items() if len(n) == 2]
    assert collected(search.search(index, f"<i>{first.upper()}</i>, {second}")) == sorted(both, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_salvaged_deliveries(spark, data_root, scale):
    aside = []
    report, store = replay(f"{data_root}/{scale}", full=True, salvaged=aside)
    want = [(k, catalog.spec(t).file_name, row_no, reason) for k, t, row_no, reason in aside]
    assert collected(jobs.salvage_feed(spark, f"{data_root}/{scale}")) == sorted(want, key=repr) != []
    salvaged = jobs.replay(spark, f"{data_root}/{scale}", full=True, salvage=True)
    assert collected(rf.report(spark, salvaged.root)) == sorted(map(norm, report), key=repr)
    for t, columns in COLUMNS.items():
        rows = [norm(tuple(row[c] for c in [*columns, "date_imported"])) for row in store[t].values()]
        assert collected(salvaged.store.table(t)) == sorted(rows, key=repr), t


def test_ranges_follow_the_size_of_the_rows_not_the_shuffle_partitions(spark, tmp_path):
    costs = spark.range(4000).select(F.col("id").cast("string").alias("datasheet_id"), F.lit(1).alias("line"), F.lit("").alias("description"),
                                     F.lit("90").alias("cost"), F.lit(None).cast("timestamp_ntz").alias("date_imported"))
    first = st.Store(spark, {"datasheets_models_cost": st.write_table(costs, "datasheets_models_cost", f"{tmp_path}/first")})
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        ranges = st.key_ranges(spark, list(first.paths.values()))
        path = st.write_table(costs, "datasheets_models_cost", f"{tmp_path}/sorted", ranges)
        indexes.write_indexes(st.Store(spark, {"datasheets_models_cost": path}), st.Store(spark, {}))
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(list((tmp_path / "sorted/datasheets_models_cost").glob("*.parquet"))) == 8
    assert len(list((tmp_path / "sorted/indexes").rglob("*.parquet"))) == 8
