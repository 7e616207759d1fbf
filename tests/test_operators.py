"""Keep-last, ranks, merges and deletes on small tables with odd rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.functions.casts import int_value
from feedvault.operators.dedup import keep_last
from feedvault.operators.integrity import foreign_key_violations, has_problem, row_problems
from feedvault.operators.merge import delete_by_keys, replace_children, upsert, with_key
from feedvault.operators.ranking import position_within, rank_by_value
from feedvault.plans.loaders import DeliveryLoad, TableLoad, keep_last_row, missing_parents


def test_keep_last_whole_row_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a", "x1"), (2, "a", None), (3, None, "n1"), (4, None, "n2"), (5, "b", "y")],
        "ord long, k string, v string")
    got = {(r.k, r.ord, r.v) for r in keep_last(df, ["k"], "ord").collect()}
    assert got == {("a", 2, None), (None, 4, "n2"), ("b", 5, "y")}


def test_position_within_a_hot_group(spark):
    rows = [("hot", i // 3, i % 3) for i in range(3000)] + [("cold", 1, 1), ("cold", 0, 5)]
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(7)
    got = position_within(df, ["g"], ["a", "b"], "pos").collect()
    hot = sorted((r.a, r.b, r.pos) for r in got if r.g == "hot")
    assert [p for _, _, p in hot] == list(range(1, 3001))
    assert sorted((r.a, r.pos) for r in got if r.g == "cold") == [(0, 1), (1, 2)]


def test_rank_by_value_shares_ties(spark):
    df = spark.createDataFrame([("f", "b"), ("f", "a"), ("f", "b"), ("f", "c"), ("g", "z")], "grp string, name string")
    got = sorted((r.grp, r.name, r.rank) for r in rank_by_value(df, ["grp"], "name", "rank").collect())
    assert got == [("f", "a", 1), ("f", "b", 2), ("f", "b", 2), ("f", "c", 4), ("g", "z", 1)]


def test_upsert_overwrites_with_null_and_keeps_first_stamp(spark):
    stored = spark.createDataFrame([("1", "old", "2025-01-01 00:00:00"), ("2", "keep", "2025-01-01 00:00:00")],
                                   "id string, v string, d string").withColumn("date_imported", F.col("d").cast("timestamp_ntz")).drop("d")
    new = spark.createDataFrame([("1", None), ("3", "new")], "id string, v string")
    got = {(r.id, r.v, str(r.date_imported)) for r in
           upsert(stored, new, ["id"], ["id", "v"], F.lit("2025-02-01 00:00:00").cast("timestamp_ntz")).collect()}
    assert got == {("1", None, "2025-01-01 00:00:00"), ("2", "keep", "2025-01-01 00:00:00"), ("3", "new", "2025-02-01 00:00:00")}


@pytest.fixture
def large_tables(spark):
    """Makes Spark join tables of a few thousand rows as it does large ones."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_superseded_rows_are_tagged_without_shuffling_whole_rows(spark, large_tables):
    keys = F.when(F.col("id") < 4, F.lit("twice")).when(F.col("id") < 6, F.lit(None)).otherwise(F.col("id").cast("string"))
    rows = spark.range(5000).select(F.lit(1).alias("snap_id"), F.col("id").alias("row_no"), keys.alias("key"), F.repeat(F.lit("x"), 50).alias("text"),
                                    F.when(F.col("id") == 3, "orphan").alias("reason"))
    tagged = keep_last_row(rows, ("key",), F.col("reason").isNull())
    assert {r.row_no: r.reason for r in tagged.where("reason is not null").collect()} == {0: "superseded", 1: "superseded", 3: "orphan", 4: "superseded"}
    assert tagged.count() == 5000 and tagged.columns == rows.columns
    assert "Exchange hashpartitioning" not in plan_of(tagged)


def test_superseded_only_by_a_row_with_the_same_key(spark):
    rows = spark.createDataFrame([(1, 1, "a", None), (1, 1, "b", None), (1, 2, "a", None), (1, 2, "a", None)], "snap_id long, row_no long, key string, reason string")
    got = sorted((r.row_no, r.key, r.reason or "") for r in keep_last_row(rows, ("key",), F.lit(True)).collect())
    assert got == [(1, "a", "superseded"), (1, "b", ""), (2, "a", ""), (2, "a", "")]


def test_upsert_does_not_shuffle_replaced_rows(spark, large_tables):
    stamp = lambda day: F.lit(f"2025-01-0{day} 00:00:00").cast("timestamp_ntz")
    stored = spark.range(5000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("v"), stamp(1).alias("date_imported"))
    new = spark.range(3, 5002).select(F.col("id").cast("string").alias("id"), F.lit("new").alias("v"))
    after = upsert(stored, new, ["id"], ["id", "v"], stamp(2))
    counts = {(r.v, r.date_imported.day): r["count"] for r in after.groupBy("v", "date_imported").count().collect()}
    assert counts == {("old", 1): 3, ("new", 1): 4997, ("new", 2): 2}
    plan = plan_of(after)
    assert "FullOuter" not in plan and "BroadcastHashJoin" in plan


def test_upsert_shuffles_keys_only(spark, large_tables):
    stamp = lambda day: F.lit(f"2025-01-0{day} 00:00:00").cast("timestamp_ntz")
    stored = spark.range(5000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("v"), stamp(1).alias("date_imported"))
    new = spark.range(3, 5002).select(F.col("id").cast("string").alias("id"), F.lit("new").alias("v"))
    plan = plan_of(upsert(stored, new, ["id"], ["id", "v"], stamp(2)))
    assert "Exchange hashpartitioning" not in plan and "[0, string" not in plan


def test_replace_children_shuffles_keys_only(spark, large_tables):
    stored = spark.range(5000).select(F.when(F.col("id") > 0, (F.col("id") % 1000).cast("string")).alias("datasheet_id"), F.col("id").alias("line"))
    scope = spark.range(3, 1000).select(F.col("id").cast("string").alias("datasheet_id"))
    after = replace_children(stored, scope, stored.limit(0))
    assert sorted(r.line for r in after.where("line < 1003").collect()) == [0, 1, 2, 1000, 1001, 1002]
    plan = plan_of(after.where("line < 1003"))
    assert "Exchange hashpartitioning" not in plan and "[0, string" not in plan


def test_missing_parents_are_found_from_the_references(spark):
    stored = SimpleNamespace(table=lambda name: spark.createDataFrame([("D1",), ("D2",)], "id string"))
    links = spark.createDataFrame([("D1", "D2"), ("D3", "D1"), ("D2", None), ("D3", "D4")], "datasheet_id string, attached_datasheet_id string")
    absent = missing_parents({"datasheets_leader": links}, DeliveryLoad(1, None, stored))
    tagged = with_key(with_key(links, ["datasheet_id"], absent, "a"), ["attached_datasheet_id"], absent, "b")
    got = {(r.datasheet_id, r.attached_datasheet_id): (r.a is not None, r.b is not None) for r in tagged.collect()}
    assert got == {("D1", "D2"): (False, False), ("D3", "D1"): (True, False), ("D2", None): (False, True), ("D3", "D4"): (True, True)}


def test_broken_references_take_one_grouping(spark):
    stored = SimpleNamespace(spark=spark, table=lambda name: spark.createDataFrame([("S1",), ("D1",)], "id string"))
    links = spark.createDataFrame([("D1", "S1", None), ("D1", "S9", None), ("D2", "S9", None), ("D2", None, None), ("D2", "S8", "orphan datasheet")],
                                  "datasheet_id string, stratagem_id string, reason string")
    load = DeliveryLoad(7, None, stored, {"datasheets_stratagems": TableLoad(catalog.spec("datasheets_stratagems"), links)})
    found = foreign_key_violations(load)
    assert [tuple(r) for r in found.collect()] == [(7, "datasheets_stratagems", "stratagem_id", "stratagems", "S9", 2)]
    assert {tuple(r)[2:] for r in foreign_key_violations(load, include_filtered=True).collect()} == {("stratagem_id", "stratagems", "S9", 2), ("datasheet_id", "datasheets", "D2", 2)}
    assert "Join" not in plan_of(found)


def test_replace_children_empties_scope(spark):
    stored = spark.createDataFrame([("D1", 1), ("D1", 2), ("D2", 1), ("D3", 1)], "datasheet_id string, line int")
    scope = spark.createDataFrame([("D1",), ("D2",)], "datasheet_id string")
    new = spark.createDataFrame([("D1", 7)], "datasheet_id string, line int")
    got = sorted(tuple(r) for r in replace_children(stored, scope, new).collect())
    assert got == [("D1", 7), ("D3", 1)]


def test_delete_by_keys_ignores_null(spark):
    stored = spark.createDataFrame([("D1", 1), (None, 2), ("D2", 3)], "datasheet_id string, line int")
    keys = spark.createDataFrame([("D1",), (None,), ("D9",)], "k string")
    kept, deleted = delete_by_keys(stored, "datasheet_id", keys)
    assert sorted(r.line for r in kept.collect()) == [2, 3]
    assert [r.line for r in deleted.collect()] == [1]


def test_rank_by_value_in_a_hot_group(spark):
    rows = [("hot", f"n{i % 997:04d}") for i in range(5000)] + [("cold", "a")]
    df = spark.createDataFrame(rows, "grp string, name string").repartition(5)
    got = {(r.grp, r.name): r.rank for r in rank_by_value(df, ["grp"], "name", "rank").collect()}
    names = sorted({n for g, n in rows if g == "hot"})
    per = {n: sum(1 for g, m in rows if g == "hot" and m == n) for n in names}
    expected, seen = {}, 0
    for n in names:
        expected[("hot", n)] = seen + 1
        seen += per[n]
    expected[("cold", "a")] = 1
    assert got == expected


def test_a_row_has_a_problem_where_its_problems_are_listed(spark):
    s = catalog.spec("datasheets_models_cost")
    rows = [("000000001", "1", "90"), ("000000001", "2147483648", "90"), ("000000001", "99999999999999999999", "90"), (None, "2", "90"),
            ("000000001", None, "90"), ("000000001", "two", "90"), ("000000001", "-2_147_483_648", "90" + " " * 60), ("000000001", "3", "9" * 51)]
    df = spark.createDataFrame(rows, "datasheet_id string, _raw_line string, cost string").select(
        "datasheet_id", F.col("_raw_line"), int_value(F.col("_raw_line")).alias("line"),
        *[F.lit("").alias(c.name) if c.name != "cost" else F.col("cost") for c in s.columns if c.name not in ("datasheet_id", "line")])
    got = df.select("datasheet_id", "_raw_line", has_problem(s.name).alias("has"), row_problems(s.name)["problem"].alias("listed")).collect()
    assert [r.has for r in got] == [bool(r.listed) for r in got]
    assert [r.listed for r in got] == [[], ["beyond 32 bits"], ["beyond 32 bits"], ["null"], ["null"], ["null"], [], ["too long"]]
