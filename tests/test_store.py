"""Creating a store, describing it, and deleting by keys."""

import tempfile

import pytest

from feedvault import catalog
from feedvault.plans import history
from feedvault.plans import store as st


def test_create_and_describe(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    created = st.create_store(spark, root)
    assert set(created.paths) == set(catalog.CORE_TABLES)
    rows = st.describe_store(spark, created).collect()
    assert len(rows) == sum(len(catalog.spec(t).columns) + 1 for t in catalog.CORE_TABLES)
    wargear = [(r.column_name, r.data_type, r.max_length, r.required, r.key_position)
               for r in sorted((r for r in rows if r.table_name == "datasheets_wargear"), key=lambda r: r.position)]
    assert wargear[:4] == [("datasheet_id", "string", 100, True, 1), ("line", "int", None, True, 2),
                           ("line_in_wargear", "int", None, True, 3), ("dice", "string", 50, False, None)]
    assert ("description", "string", None, False, None) in wargear
    assert wargear[-1] == ("date_imported", "timestamp_ntz", None, False, None)
    marker = [(r.column_name, r.data_type, r.key_position) for r in rows if r.table_name == "last_update"]
    assert marker == [("last_update", "timestamp_ntz", 1), ("date_imported", "timestamp_ntz", None)]
    assert st.open_store(spark, root).paths == created.paths
    assert all(created.table(t).count() == 0 for t in catalog.CORE_TABLES)


def test_delete_by_keys_counts_and_refuses_unknown_tables(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    created = st.create_store(spark, root)
    keys = spark.createDataFrame([("D1",)], "id string")
    got = {r.table_name: (r.deleted, r.remaining) for r in history.delete_by_keys(created, root, keys).collect()}
    assert got == {t: (0, 0) for t in catalog.CHILD_TABLES}
    with pytest.raises(KeyError):
        history.delete_by_keys(created, root, keys, tables=("datasheets_models",))


def test_published_store_satisfies_its_constraints(spark, data_root):
    from pyspark.sql import functions as F

    from feedvault import jobs

    store = jobs.replay(spark, f"{data_root}/sf0.01").store
    for t in catalog.CORE_TABLES:
        s = catalog.spec(t)
        df = store.table(t)
        assert df.groupBy(*s.key).count().where("count > 1").count() == 0, t
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in s.required_columns]).first()
        assert all(v == 0 for v in nulls), t
        for fk in s.foreign_keys:
            parent = store.table(fk.parent).select(F.col(fk.parent_column).alias("_p"))
            refs = df.where(F.col(fk.column).isNotNull())
            assert refs.join(parent, F.col(fk.column) == F.col("_p"), "left_anti").count() == 0, (t, fk.column)
