"""Loads that set faulty rows aside instead of refusing the whole delivery.

Of the rows that a load would write, each that breaks a constraint gets the first reason that applies:

``missing value``      NULL in a required column
``outside domain``     a string over its limit, an integer beyond 32 bits or an impossible date
``unknown reference``  a reference whose parent is not stored by then
``repeated key``       a later row without a fault has the same primary key

Parents are checked before the rows that refer to them are loaded.  Version markers are left as they
are: a delivery whose version does not parse fails as a whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.operators.integrity import row_problems
from feedvault.plans.loaders import DeliveryLoad, TableLoad, keep_last_row, load_delivery, load_parents, stage_frames
from feedvault.plans.store import Store
from feedvault.sources.feed import Feed

FAULTS = ("missing value", "outside domain", "unknown reference", "repeated key")
MISSING, OUTSIDE, UNKNOWN, REPEATED = FAULTS


def _with_faults(t: TableLoad, load: DeliveryLoad) -> DataFrame:
    """The tagged rows, with a reason on those that break a constraint."""
    s, rows = t.spec, t.tagged
    if s.kind == "marker":
        return rows
    breaks = lambda check: F.exists(row_problems(s.name), lambda p: p["check"] == check)
    fault = F.when(breaks("not null"), MISSING).when(breaks("domain"), OUTSIDE)
    for i, fk in enumerate(fk for fk in s.foreign_keys if not fk.filtered):
        ids = load.parent_ids(fk.parent).select(F.col("id").alias(f"_parent{i}"))
        rows = rows.join(ids, F.col(fk.column) == F.col(f"_parent{i}"), "left")
        fault = fault.when(F.col(fk.column).isNotNull() & F.col(f"_parent{i}").isNull(), UNKNOWN)
    rows = rows.withColumn("reason", F.coalesce("reason", fault))
    return keep_last_row(rows, s.key, F.col("reason").isNull(), REPEATED).select(*t.tagged.columns)


def _checked(tables: dict[str, TableLoad], load: DeliveryLoad, stage: str) -> dict[str, TableLoad]:
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        staged = stage_frames(dict(zip(tables, pool.map(lambda t: _with_faults(t, load), tables.values()))), stage)
    for name, t in tables.items():
        t.tagged = staged[name]
        if t.scope is not None:
            t.scope = t.tagged.where("_in_scope").select("datasheet_id").distinct()
    return tables


def salvage_delivery(feed: Feed, snap_id: int, before: Store, run_ts: datetime | None, delivered: set[str], stage: str) -> DeliveryLoad:
    """The load of one delivery without its faulty rows; all tagged rows are written to ``stage``."""
    load = DeliveryLoad(snap_id, run_ts, before)
    for refers in (False, True):  # factions and rulebooks first, then the tables that refer to them
        names = tuple(s.name for s in catalog.SPECS if s.kind != "child" and bool(s.foreign_keys) == refers)
        load.tables.update(_checked(load_parents(feed, snap_id, set(before.paths), delivered, names), load, stage))
    tables = load_delivery(feed, snap_id, before, run_ts, delivered, parents=load.tables).tables
    load.tables.update(_checked({name: t for name, t in tables.items() if t.spec.kind == "child"}, load, stage))
    return load
