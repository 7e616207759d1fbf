"""Version-gated refresh: replay feed deliveries into the store, one at a time.

For each delivery not yet handled, in arrival order:

1. gate: its version is its first marker row; run if nothing is stored, the
   version does not parse, or it is strictly later than the newest stored one;
2. load: stage every delivered file's tagged rows, parents before children, the
   children filtered against the store after the parents (see ``loaders``); the
   parents do not depend on the store and are staged while the previous delivery
   is still being validated and published;
3. validate: keys, required columns, references and domains of the rows to
   write (one Spark job);
4. publish: write the changed tables to a fresh folder, parents first and the version marker
   last, and append the delivery's log record naming it.  The next delivery is loaded and
   validated meanwhile, as it needs the parents only.  A failed delivery publishes nothing;
   its log record keeps the previous store.

The loop runs over deliveries, a short list known from the feed's manifest;
all row work is Spark jobs.  Only the gate's scalars reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.functions import casts
from feedvault.operators import integrity
from feedvault.plans import store as st
from feedvault.plans.changes import write_changes
from feedvault.plans.indexes import write_indexes
from feedvault.plans.loaders import DeliveryLoad, load_delivery, load_parents
from feedvault.plans.salvage import FAULTS, salvage_delivery
from feedvault.sources.feed import Feed, path_exists, read_feed

REPORT_SCHEMA = "snap_id bigint, version timestamp_ntz, decision string, outcome string"


def file_rows(feed: Feed) -> DataFrame:
    """Data rows per delivery and feed file, over every landed table in one aggregation."""
    parts = []
    for i, s in enumerate(catalog.SPECS):  # Spark groups by numbers much faster than by texts
        df = feed.landed(s.landed)
        if df is not None:
            parts.append(df.select("snap_id", F.lit(i).alias("file")))
    if not parts:
        return feed.spark.createDataFrame([], "snap_id bigint, file_name string, rows bigint")
    counted = reduce(DataFrame.unionAll, parts).groupBy("snap_id", "file").agg(F.count(F.lit(1)).alias("rows"))
    names = F.array(*[F.lit(s.file_name) for s in catalog.SPECS])
    return counted.select("snap_id", names[F.col("file")].alias("file_name"), "rows")


def scan_feed(feed: Feed) -> DataFrame:
    """One row per feed_files row: state 'unavailable', 'no rows' or 'read', and rows read."""
    counts = file_rows(feed)
    j = feed.feed_files.join(counts.hint("merge"), ["snap_id", "file_name"], "left")
    state = (
        F.when(F.col("http_status") != 200, F.lit("unavailable"))
        .when((F.col("header") == "") | (F.coalesce(F.col("rows"), F.lit(0)) == 0), F.lit("no rows"))
        .otherwise(F.lit("read"))
    )
    rows = F.when(state == "read", F.col("rows")).otherwise(F.lit(0)).cast("bigint")
    return j.select("snap_id", "file_name", state.alias("state"), rows.alias("rows"))


def marker_summary(feed: Feed) -> DataFrame:
    """Per delivery with marker rows: raw and parsed first row, and the newest parsed row."""
    m = feed.landed("feed_versions")
    if m is None:
        return feed.spark.createDataFrame([], "snap_id bigint, raw string, version timestamp_ntz, newest timestamp_ntz")
    parsed = m.select("snap_id", "row_no", "last_update", casts.to_version(F.col("last_update")).alias("v"))
    return parsed.groupBy("snap_id").agg(
        F.min_by("last_update", "row_no").alias("raw"),
        F.min_by("v", "row_no").alias("version"),
        F.max("v").alias("newest"),
    )


@dataclass
class Plan:
    """Small per-delivery facts the gate and the loop need, read once."""

    deliveries: list[int]
    delivered: dict[int, set[str]]  # file names read per delivery
    first_raw: dict[int, str | None]
    version: dict[int, datetime | None]
    newest: dict[int, datetime | None]

    def has_marker(self, k: int) -> bool:
        return k in self.first_raw


def make_plan(feed: Feed) -> Plan:
    """Read the per-delivery facts (files read, marker versions, the manifest); one row per
    delivery and file at most, with the three small jobs run side by side."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        scanned = pool.submit(lambda: scan_feed(feed).where("state = 'read'").select("snap_id", "file_name").collect())
        markers = pool.submit(lambda: marker_summary(feed).collect())
        manifest = pool.submit(feed.manifest)
        scan, ms, files = scanned.result(), markers.result(), manifest.result()
    delivered: dict[int, set[str]] = {}
    for r in scan:
        delivered.setdefault(r.snap_id, set()).add(r.file_name)
    snaps = {r.snap_id for r in files} | {r.snap_id for r in ms}
    return Plan(
        sorted(snaps),
        delivered,
        {r.snap_id: r.raw for r in ms},
        {r.snap_id: r.version for r in ms},
        {r.snap_id: r.newest for r in ms},
    )


def gate(version: datetime | None, stored_max: datetime | None) -> str:
    if stored_max is None or version is None or version > stored_max:
        return "run"
    return "skip"


def version_gate(feed: Feed) -> DataFrame:
    """Plan the decisions of a refresh that stores every delivery it runs, from the markers and
    the manifest alone."""
    markers = {r.snap_id: r for r in marker_summary(feed).collect()}
    rows, stored_max = [], None
    for k in sorted({r.snap_id for r in feed.manifest()} | set(markers)):
        marker = markers.get(k)
        if marker is None:
            rows.append((k, None, stored_max, "error"))
            continue
        d = gate(marker.version, stored_max)
        rows.append((k, marker.version, stored_max, d))
        if d == "run" and marker.newest is not None:
            stored_max = max(stored_max, marker.newest) if stored_max else marker.newest
    return feed.spark.createDataFrame(
        rows, "snap_id bigint, version timestamp_ntz, stored_max timestamp_ntz, decision string"
    )


def stored_max_version(store: st.Store) -> datetime | None:
    return store.table("last_update").agg(F.max("last_update")).collect()[0][0]


QUARANTINE_SCHEMA = "table_name string, snap_id bigint, row_no bigint, reason string"


def rejected(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Input rows of the staged deliveries that their loaders drop, with the reason."""
    frames = []
    for name in catalog.BY_NAME:
        tagged = staged_union(spark, folders, name, "snap_id bigint, row_no bigint, reason string")
        frames.append(tagged.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "snap_id", "row_no", "reason"
        ))
    return reduce(DataFrame.unionByName, frames)


def write_quarantine(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Write the rejected rows of the staged deliveries as a quarantine table; read it back."""
    path = f"{root}/quarantine/{uuid.uuid4().hex}"
    rejected(spark, folders).write.mode("errorifexists").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def write_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows that a salvaging refresh set aside from its applied deliveries as a quarantine
    table; read it back: snap_id, file_name, row_no and reason."""
    path = f"{root}/quarantine/{uuid.uuid4().hex}"
    folders = [e.staged for e in st.log_entries(spark, root) if e.outcome == "applied"]
    files = F.create_map(*[F.lit(v) for s in catalog.SPECS for v in (s.name, s.file_name)])
    rows = rejected(spark, folders).where(F.col("reason").isin(*FAULTS))
    rows.select("snap_id", files[F.col("table_name")].alias("file_name"), "row_no", "reason").write.parquet(path)
    return spark.read.schema("snap_id bigint, file_name string, row_no bigint, reason string").parquet(path)


def _write_tables(load: DeliveryLoad, tables: list[str], folder: str, indexed: bool = False) -> dict[str, str]:
    """Write these tables as they are after the delivery, side by side; their paths."""
    def ranges(t: str) -> int | None:
        return st.key_ranges(load.before.spark, [p for p in (load.before.paths.get(t), load.tables[t].path) if p]) if indexed else None

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {t: pool.submit(st.write_table, load.after(t), t, folder, ranges(t)) for t in tables}
        return {t: f.result() for t, f in futures.items()}


def write_parents(load: DeliveryLoad, root: str) -> tuple[str, dict[str, str]]:
    """Write the parent tables the delivery changed to a fresh folder: the folder and their paths."""
    folder = st.new_attempt(root)
    return folder, _write_tables(load, [t for t, l in load.tables.items() if l.spec.kind == "parent"], folder)


def publish(load: DeliveryLoad, root: str, indexed: bool = False, parents: tuple[str, dict[str, str]] | None = None) -> st.Store:
    """Write every table the delivery changed to a fresh folder, the marker last; ``parents`` are those
    already written there.  With ``indexed``, child tables are laid out in order of their key, and the
    written tables get their indexes."""
    folder, written = parents if parents is not None else write_parents(load, root)
    paths = written | _write_tables(load, [t for t, l in load.tables.items() if l.spec.kind == "child"], folder, indexed)
    if "last_update" in load.tables:
        paths["last_update"] = st.write_table(load.after("last_update"), "last_update", folder)
    after = load.before.with_paths(paths)
    if indexed:
        write_indexes(after, load.before)
    return after


def refresh(spark: SparkSession, feed_dir: str, root: str, stop_after: int | None = None, full: bool = False,
            log_changes: bool = False, indexed: bool = False, salvage: bool = False) -> DataFrame:
    """Replay every delivery of the feed at ``feed_dir`` not yet handled by the store at ``root``.

    Returns one row per handled delivery: snap_id, version, decision, outcome.  ``stop_after``
    stops the loop after that many deliveries, as a stopped job would.  While one delivery
    is validated, the next one's parent rows are already being staged, and while its child tables,
    indexes and changes are written, the next one is loaded and validated.  With
    ``full`` the files that ``further_files`` lists are loaded and validated too.  With
    ``log_changes`` every changed row is logged with its delivery (see ``changes``), with
    ``indexed`` the tables can be searched by their indexes (see ``indexes``), and with ``salvage``
    faulty rows are set aside instead of failing their delivery (see ``salvage``).
    """
    feed = read_feed(spark, feed_dir, full)
    store = st.create_store(spark, root)
    done = {e.snap_id for e in st.log_entries(spark, root)}
    last_done = max(done)
    plan = make_plan(feed)
    stored_max = stored_max_version(store)
    todo = [k for k in plan.deliveries if k > last_done]
    if stop_after is not None:
        todo = todo[:stop_after]
    stored = set(store.paths)
    with ThreadPoolExecutor(max_workers=1) as ahead, ThreadPoolExecutor(max_workers=1) as behind:
        staged, finished = {}, behind.submit(lambda whole=store: whole)
        for i, k in enumerate(todo):
            if finished.done():
                finished.result()  # stop where an earlier delivery could not be published
            if i + 1 < len(todo) and not salvage:
                staged[todo[i + 1]] = ahead.submit(stage_parents, feed, plan, todo[i + 1], stored, root)
            first = staged.pop(k, None)
            store, stored_max, finish = begin_delivery(feed, plan, k, store, stored_max, root, first, log_changes, indexed, salvage)
            finished = behind.submit(lambda before=finished, finish=finish: finish(before.result()))
        finished.result()
    return report(spark, root)


def stage_parents(feed: Feed, plan: Plan, k: int, stored: set[str], root: str):
    """Stage one delivery's parent loads in a fresh folder: (folder, loads)."""
    folder = stage_folder(root, k)
    return folder, load_parents(feed, k, stored, plan.delivered.get(k, set()), stage=folder)


def stage_folder(root: str, snap_id: int) -> str:
    return f"{root}/staged/{snap_id}-{uuid.uuid4().hex}"


def stage_delivery(feed: Feed, plan: Plan, k: int, store: st.Store, root: str, run_ts=None) -> tuple[DeliveryLoad, str, bool]:
    """Stage one delivery's load against ``store``: tagged rows per table, the rejected rows
    and every constraint violation.  Returns the load, its folder and whether it passes.

    The run's time (and so ``date_imported``) is the delivery's version unless ``run_ts``
    is given."""
    spark = feed.spark
    folder = stage_folder(root, k)
    ts = run_ts if run_ts is not None else plan.version.get(k)
    load = load_delivery(feed, k, store, ts, plan.delivered.get(k, set()), stage=folder)
    return load, folder, _validate(load, plan, k, folder)


def _validate(load: DeliveryLoad, plan: Plan, k: int, folder: str) -> bool:
    """Write the delivery's violations; true when there are none and it has a marker."""
    found = Observation(f"violations_{k}_{uuid.uuid4().hex}")
    integrity.violations(load).observe(found, F.count(F.lit(1)).alias("n")).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/_violations")
    return plan.has_marker(k) and found.get["n"] == 0


def stage_valid(feed: Feed, plan: Plan, k: int, store: st.Store, root: str, parents=None, salvage: bool = False) -> tuple[str, DeliveryLoad | None]:
    """Stage one delivery and validate it: its folder and its load, or None where a check fails."""
    version, delivered = plan.version.get(k), plan.delivered.get(k, set())
    if salvage:
        folder = stage_folder(root, k)
        load = salvage_delivery(feed, k, store, version, delivered, folder)
    else:
        folder, staged = parents if parents is not None else stage_parents(feed, plan, k, set(store.paths), root)
        load = load_delivery(feed, k, store, version, delivered, stage=folder, parents=staged)
    return folder, load if _validate(load, plan, k, folder) else None


def stage_and_publish(feed: Feed, plan: Plan, k: int, store: st.Store, root: str):
    """Stage one delivery, validate it, and only then write its next tables.  Returns the staged
    folder and the next store, or None where a check fails."""
    folder, load = stage_valid(feed, plan, k, store, root)
    return folder, None if load is None else publish(load, root)


def begin_delivery(feed: Feed, plan: Plan, k: int, store: st.Store, stored_max, root: str, parents=None, log_changes: bool = False,
                   indexed: bool = False, salvage: bool = False) -> tuple[st.Store, datetime | None, Callable[[st.Store], st.Store]]:
    """Gate, load and validate one delivery and write its parent tables: all that the next one is checked against.

    Returns the store with these parents, the newest version after the delivery, and the step that is
    left: given the whole store before the delivery, it writes the other tables, publishes the delivery
    by its log record and returns the whole store after it.  ``store`` needs to have current parent tables
    only, and ``parents`` is a future of the delivery's parent loads staged ahead (see ``refresh``)."""
    version = plan.version.get(k)

    def log(after: st.Store, decision: str, outcome: str, staged: str | None, changes: str | None = None) -> st.Store:
        st.append_log(feed.spark, root, [(k, version, decision, outcome, after.paths, staged)], changes)
        return after

    if gate(version, stored_max) == "skip":
        return store, stored_max, lambda before: log(before, "skip", "skipped", None)
    folder, load = stage_valid(feed, plan, k, store, root, parents.result() if parents else None, salvage)
    if load is None:
        return store, stored_max, lambda before: log(before, "run", "failed", folder)
    written = write_parents(load, root)

    def finish(before: st.Store) -> st.Store:
        load.before = before
        after = publish(load, root, indexed, written)
        return log(after, "run", "applied", folder, write_changes(before, after, k, root) if log_changes else None)

    newest = plan.newest.get(k)
    if newest is not None:
        stored_max = max(stored_max, newest) if stored_max else newest
    return store.with_paths(written[1]), stored_max, finish


def apply_delivery(feed: Feed, plan: Plan, k: int, store: st.Store, stored_max, root: str):
    """Gate, load, validate and publish one delivery; return the store and newest version after it."""
    _, stored_max, finish = begin_delivery(feed, plan, k, store, stored_max, root)
    return finish(store), stored_max


def report(spark: SparkSession, root: str) -> DataFrame:
    rows = [(e.snap_id, e.version, e.decision, e.outcome) for e in st.log_entries(spark, root) if e.snap_id > 0]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def table_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per handled delivery and table of the catalog: the delivery's outcome and the
    table's stored rows after it, 0 while it has none."""
    entries = [e for e in st.log_entries(spark, root) if e.snap_id > 0]
    states = spark.createDataFrame(
        [(e.snap_id, t, e.outcome, e.tables[t].rstrip("/").split("/")[-2] if t in e.tables else None) for e in entries for t in catalog.BY_NAME],
        "snap_id bigint, table_name string, outcome string, attempt string")
    versions = {t: sorted({e.tables[t] for e in entries if t in e.tables}) for t in catalog.BY_NAME}
    attempt = F.element_at(F.split(F.input_file_name(), "/"), -3)
    counts = [spark.read.schema(catalog.spec(t).schema).parquet(*p).select(F.lit(t).alias("table_name"), attempt.alias("attempt")) for t, p in versions.items() if p]
    if not counts:
        return states.select("snap_id", "table_name", "outcome", F.lit(0).cast("bigint").alias("rows"))
    counted = reduce(DataFrame.unionAll, counts).groupBy("table_name", "attempt").agg(F.count(F.lit(1)).alias("rows"))
    return states.join(counted, ["table_name", "attempt"], "left").select("snap_id", "table_name", "outcome", F.coalesce("rows", F.lit(0)).alias("rows"))


def store_before_each(spark: SparkSession, root: str) -> dict[int, st.Store]:
    """The store as the replay held it just before each handled delivery."""
    entries = st.log_entries(spark, root)
    out, prev = {}, None
    for e in entries:
        if prev is not None:
            out[e.snap_id] = st.Store(spark, dict(prev.tables))
        prev = e
    return out


_STAGED_CACHE: dict[tuple[str, int], str] = {}


def staged_folders(spark: SparkSession, feed_dir: str, root: str, only_run: bool = False) -> list[tuple]:
    """(log entry, staged folder) per handled delivery.

    A delivery the refresh ran was staged by it.  With ``only_run`` false, each skipped
    delivery is staged here too, against the store just before it (the gate ignored), once
    per store; skipped deliveries are independent of each other and staged concurrently.
    """
    entries = [e for e in st.log_entries(spark, root) if e.snap_id != 0]
    missing = [e for e in entries if not e.staged and not only_run and (root, e.snap_id) not in _STAGED_CACHE]
    if missing:
        feed = read_feed(spark, feed_dir)
        plan = make_plan(feed)
        befores = store_before_each(spark, root)

        def stage(e):
            return e.snap_id, stage_delivery(feed, plan, e.snap_id, befores[e.snap_id], root)[1]

        with ThreadPoolExecutor(max_workers=min(4, len(missing))) as pool:
            for k, folder in pool.map(stage, missing):
                _STAGED_CACHE[(root, k)] = folder
    out = []
    for e in entries:
        if e.staged:
            out.append((e, e.staged))
        elif not only_run:
            out.append((e, _STAGED_CACHE[(root, e.snap_id)]))
    return out


def staged_union(spark: SparkSession, folders: list[str], part: str, schema: str) -> DataFrame:
    """One staged part (a table name, '_rejected' or '_violations') over several deliveries."""
    paths = [f"{f}/{part}" for f in folders if path_exists(spark, f"{f}/{part}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)



# How each child loader counts its skipped rows: the reasons that count.
SKIPPED_REASONS = {
    "datasheets_abilities": ("orphan datasheet", "unknown ability"),
    "datasheets_keywords": ("orphan datasheet",),
    "datasheets_wargear": ("orphan datasheet", "null line"),
    "datasheets_stratagems": ("orphan datasheet",),
    "datasheets_leader": None,  # every row not written
}


def load_counts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Input rows, rows written and rows skipped per staged delivery and child table."""
    parts = []
    for name, reasons in SKIPPED_REASONS.items():
        tagged = staged_union(spark, folders, name, "snap_id bigint, row_no bigint, reason string")
        skipped = F.col("reason").isNotNull() if reasons is None else F.col("reason").isin(*reasons)
        parts.append(tagged.groupBy("snap_id").agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("reason").isNull()).alias("written"),
            F.count_if(skipped).alias("skipped"),
        ).select("snap_id", F.lit(name).alias("table_name"), "input_rows", "written", "skipped"))
    return reduce(DataFrame.unionByName, parts).select(
        "snap_id", "table_name", *[F.col(c).cast("bigint") for c in ("input_rows", "written", "skipped")]
    )
