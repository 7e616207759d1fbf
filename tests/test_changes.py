"""The change log and the feed scan on small made-up tables."""

from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.plans import changes
from feedvault.plans import store as st
from feedvault.plans.refresh import scan_feed
from feedvault.sources.feed import Feed


def stored(spark, folder, rows, day):
    df = spark.createDataFrame(rows, "id string, name string, link string").withColumn("date_imported", F.lit(f"2025-01-0{day}").cast("timestamp_ntz"))
    return st.Store(spark, {"factions": st.write_table(df, "factions", f"{folder}/{day}")})


def test_only_changed_rows_are_compared_whole(spark, tmp_path):
    same = [(str(i), "n", None) for i in range(50)]
    before = stored(spark, tmp_path, [*same, ("gone", "n", "l"), ("moved", "x", None), ("linked", "n", "l")], 1)
    after = stored(spark, tmp_path, [*same, ("added", "n", None), ("moved", None, "x"), ("linked", "n", "m")], 2)
    assert changes._changed_keys(before, after, ["factions"]).count() == 4
    path = changes.write_changes(before, after, 7, str(tmp_path))
    got = {r.key_values[0]: (r.change, [tuple(d) for d in r.differences]) for r in spark.read.schema(changes.CHANGES).parquet(path).collect()}
    assert got == {
        "gone": ("deleted", [("id", "gone", None), ("name", "n", None), ("link", "l", None)]),
        "added": ("inserted", [("id", None, "added"), ("name", None, "n")]),
        "moved": ("updated", [("name", "x", None), ("link", None, "x")]),
        "linked": ("updated", [("link", "l", "m")]),
    }


def test_feed_scan_sends_no_table_to_the_driver(spark):
    files = spark.createDataFrame([(1, "Factions.csv", 200, "id|"), (1, "Source.csv", 404, "")], catalog.FEED_FILES_SCHEMA)
    factions = spark.createDataFrame([(1, 1, "A")], "snap_id long, row_no long, id string")
    scan = scan_feed(Feed(spark, "", False, {"feed_files": files, **{s.landed: factions if s.name == "factions" else None for s in catalog.SPECS}}))
    assert sorted((r.file_name, r.state, r.rows) for r in scan.collect()) == [("Factions.csv", "read", 1), ("Source.csv", "unavailable", 0)]
    assert "BroadcastExchange" not in scan._jdf.queryExecution().executedPlan().toString()
