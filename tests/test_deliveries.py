"""Deliveries that land later, files beyond the core eleven, and ranks beside further columns."""

import random
import threading

import pytest
from pyspark.sql import functions as F

from feedvault import jobs
from feedvault.functions import casts
from feedvault.operators.ranking import position_within
from feedvault.plans import refresh as rf
from feedvault.plans import store as st
from feedvault.plans.changes import change_feed
from feedvault.sources.headers import conform_schema


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def deliver(spark, folder, k, enhancement):
    """One small made-up delivery: a marker, a faction and an enhancement."""
    files = {"Last_update.csv": "last_update", "Factions.csv": "id|name|link", "Enhancements.csv": "id|faction_id|name|legend|description|cost|detachment"}
    land(spark, folder, "feed_versions", [(k, 1, f"2025-01-0{k} 00:00:00")], "snap_id long, row_no long, last_update string")
    land(spark, folder, "factions", [(k, 1, "UN", "Unaligned", "")], "snap_id long, row_no long, id string, name string, link string")
    columns = "snap_id long, row_no long, id string, faction_id string, name string, legend string, description string, cost string, detachment string"
    land(spark, folder, "enhancements", [(k, 1, enhancement, "", "Banner", "", "", "15", "Guard")], columns)
    land(spark, folder, "feed_files", [(k, f, 200, h) for f, h in files.items()], "snap_id long, file_name string, http_status int, header string")


def test_later_deliveries_and_further_files_are_loaded(spark, tmp_path):
    folder = str(tmp_path)
    deliver(spark, folder, 1, "000000001")
    assert [r.outcome for r in jobs.refresh_feed(spark, folder).collect()] == ["applied"]
    deliver(spark, folder, 2, "000000002")
    assert [(r.snap_id, r.outcome) for r in jobs.refresh_feed(spark, folder).orderBy("snap_id").collect()] == [(1, "applied"), (2, "applied")]
    assert jobs.latest_version(spark, folder).first()[0].day == 2
    assert sorted((r.id, r.faction_id) for r in jobs.replay(spark, folder).store.table("enhancements").collect()) == [("000000001", "UN"), ("000000002", "UN")]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_with_further_columns_and_a_hot_group(spark, reuse):
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randrange(500)}", k, rng.random()) for k in range(60_000)]
    df = spark.createDataFrame(rows, "g string, k int, extra double").repartition(5)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {(r.g, r.k): r.place for r in position_within(df, ["g"], ["k"], "place").collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    seen, want = {}, {}
    for g, k, _ in rows:
        want[g, k] = seen[g] = seen.get(g, 0) + 1
    assert got == want


def test_a_line_break_behind_a_value_is_no_part_of_it(spark):
    df = spark.createDataFrame([("2025-03-01 10:00:00\n", "9\n.7.2025", "7\u0085")], "v string, d string, i string")
    assert tuple(df.select(casts.to_version(F.col("v")), casts.to_date_dmy(F.col("d")), casts.int_text(F.col("i"))).first()) == (None, None, False)


def test_a_header_without_names_is_bound(spark):
    files = spark.createDataFrame([(1, "Factions.csv", 200, "|"), (1, "Source.csv", 404, None)], "snap_id long, file_name string, http_status int, header string")
    row, = conform_schema(files).collect()
    assert (row.unknown, row.absent, row.accepted) == ([], ["id", "link", "name"], True)


def test_the_next_delivery_is_checked_while_the_changes_of_one_are_written(spark, tmp_path, monkeypatch):
    folder, checked, seen = f"{tmp_path}/feed", threading.Event(), []
    for k in (1, 2, 3):
        deliver(spark, folder, k, f"00000000{k}")
    validate, write_changes = rf._validate, rf.write_changes
    monkeypatch.setattr(rf, "_validate", lambda load, plan, k, stage: (validate(load, plan, k, stage), k == 2 and checked.set())[0])
    monkeypatch.setattr(rf, "write_changes", lambda before, after, k, root: (seen.append(checked.wait(60)), write_changes(before, after, k, root))[1])
    assert [r.outcome for r in rf.refresh(spark, folder, f"{tmp_path}/store", log_changes=True).collect()] == ["applied"] * 3
    assert seen == [True] * 3
    changes = change_feed(spark, f"{tmp_path}/store").where("table_name = 'enhancements'").collect()
    assert sorted((r.snap_id, r.key_values[0], r.change) for r in changes) == [(k, f"00000000{k}", "inserted") for k in (1, 2, 3)]


def test_no_delivery_is_published_after_one_that_could_not_be(spark, tmp_path, monkeypatch):
    folder, root = f"{tmp_path}/feed", f"{tmp_path}/store"
    for k in (1, 2, 3):
        deliver(spark, folder, k, f"00000000{k}")

    def full_disk(before, after, k, root):
        if k == 2:
            raise OSError("no space left")

    with monkeypatch.context() as m:
        m.setattr(rf, "write_changes", full_disk)
        with pytest.raises(OSError):
            rf.refresh(spark, folder, root, log_changes=True)
    assert [e.snap_id for e in st.log_entries(spark, root)] == [0, 1]
    assert [r.outcome for r in rf.refresh(spark, folder, root).collect()] == ["applied"] * 3
