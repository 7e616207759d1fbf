"""The Spark replay leaves the same store and report as the plain-Python replay."""

import pytest

from feedvault import jobs
from tests.brute_replay import COLUMNS, replay
from tests.compare import norm

LOADS = {
    "last_update": jobs.load_last_update, "factions": jobs.load_factions, "source": jobs.load_rulebooks,
    "stratagems": jobs.load_stratagems, "abilities": jobs.load_abilities, "datasheets": jobs.load_datasheets,
    "datasheets_abilities": jobs.load_datasheet_abilities, "datasheets_keywords": jobs.load_datasheet_keywords,
    "datasheets_wargear": jobs.load_datasheet_wargear, "datasheets_stratagems": jobs.load_datasheet_stratagems,
    "datasheets_leader": jobs.load_datasheet_leaders,
}
_CACHE = {}


def expected(folder):
    if folder not in _CACHE:
        _CACHE[folder] = replay(folder)
    return _CACHE[folder]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_report(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    report, _ = expected(folder)
    got = sorted(norm(tuple(r)) for r in jobs.refresh_feed(spark, folder).collect())
    assert got == sorted(norm(r) for r in report)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("table", sorted(LOADS))
def test_stored_table(spark, data_root, scale, table):
    folder = f"{data_root}/{scale}"
    _, store = expected(folder)
    cols = COLUMNS[table] + ["date_imported"]
    df = LOADS[table](spark, folder)
    assert df.columns == cols
    got = sorted(norm(tuple(r)) for r in df.collect())
    want = sorted(norm(tuple(row[c] for c in cols)) for row in store[table].values())
    assert got == want


def test_results_do_not_depend_on_partition_count(spark, data_root):
    import tempfile

    from feedvault.plans import refresh as rf
    from feedvault.plans import store as st

    folder = f"{data_root}/sf0.001"
    report, store = expected(folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        root = tempfile.mkdtemp(prefix="replay-3-partitions-")
        got_report = sorted(norm(tuple(r)) for r in rf.refresh(spark, folder, root).collect())
        replayed = st.open_store(spark, root)
        tables = {t: sorted(norm(tuple(r)) for r in replayed.table(t).collect()) for t in COLUMNS}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got_report == sorted(norm(r) for r in report)
    for t, rows in tables.items():
        cols = COLUMNS[t] + ["date_imported"]
        assert rows == sorted(norm(tuple(row[c] for c in cols)) for row in store[t].values()), t
