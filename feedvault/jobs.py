"""Runnable jobs: each takes a session and the folder of a landed feed.

The folder holds one Parquet table per landed feed file (``feed_versions``,
``feed_files``, ``factions``, ``rulebooks``, ``datasheets`` and the child
tables).  Jobs that answer questions about "the store" first replay the whole
feed into a store under the session's shared work folder; the replay is
resumable and runs once per feed folder, so later jobs reuse it.
"""

from __future__ import annotations

import threading
import uuid
from pathlib import Path
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedvault import catalog
from feedvault.operators import integrity
from feedvault.operators.dedup import keep_last
from feedvault.plans import audit, changes, history, indexes, lookups, search, upkeep
from feedvault.plans import refresh as rf
from feedvault.plans import store as st
from feedvault.session import store_root_for
from feedvault.sources import headers
from feedvault.sources.feed import Feed, read_feed


@dataclass(frozen=True)
class Replay:
    feed: Feed
    root: str
    store: st.Store
    deliveries: frozenset[int]


_REPLAYED: dict[str, Replay] = {}
_REPLAY_LOCK = threading.Lock()


def replay(spark: SparkSession, feed_dir: str, full: bool = False, salvage: bool = False) -> Replay:
    """The store the refresh leaves after replaying every delivery of the feed.  One writer
    per store: jobs started from several threads wait for the same replay.  Deliveries that
    landed since the last call are applied on top of it.  With ``salvage`` it is a store of its own,
    whose deliveries were applied without their faulty rows."""
    root = store_root_for(spark, feed_dir) + ("-full" if full else "") + ("-salvaged" if salvage else "")
    with _REPLAY_LOCK:
        feed = read_feed(spark, feed_dir, full)
        landed = frozenset(r.snap_id for r in feed.manifest())
        if root not in _REPLAYED or not landed <= _REPLAYED[root].deliveries:
            rf.refresh(spark, feed_dir, root, full=full, log_changes=full and not salvage, indexed=full and not salvage, salvage=salvage)
            _REPLAYED[root] = Replay(feed, root, st.open_store(spark, root), landed)
        return _REPLAYED[root]


def refresh_full_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay every delivery of all nineteen files, validated as a whole; each stored table's rows
    after each delivery."""
    return rf.table_report(spark, replay(spark, feed_dir, full=True).root)


def refresh_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay every delivery (gate, load, validate, publish); one row per delivery with its
    version, decision and outcome."""
    r = replay(spark, feed_dir)
    return rf.report(spark, r.root)


def version_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which deliveries a refresh would run: each delivery's first marker version against
    the newest version run before it."""
    return rf.version_gate(read_feed(spark, feed_dir))


def stored_table(name: str):
    """The eight tables beyond the core come from the replay of all files."""

    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        return replay(spark, feed_dir, full=name not in catalog.CORE_TABLES).store.table(name)

    job.__name__ = f"stored_{name}"
    job.__doc__ = f"The stored {name} table after the replay (empty when the feed never delivers its file)."
    return job


def _over_store(fn):
    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        return fn(replay(spark, feed_dir).store)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


datasheets_by_faction = _over_store(lookups.datasheets_by_faction)
stratagems_for_datasheet = _over_store(lookups.stratagems_for_datasheet)
leader_attachments = _over_store(lookups.leader_attachments)
wargear_profile = _over_store(lookups.wargear_profile)
datasheets_by_keyword = _over_store(lookups.datasheets_by_keyword)
faction_summary = _over_store(lookups.faction_summary)
table_counts = _over_store(lookups.table_counts)
latest_version = _over_store(lookups.latest_version)
newest_marker = _over_store(lookups.newest_marker)
import_summary = _over_store(lookups.import_summary)
datasheet_cards = _over_store(lookups.datasheet_cards)
keyword_variants = _over_store(lookups.keyword_variants)


def _over_feed(fn):
    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        return fn(read_feed(spark, feed_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _over_feed_files(fn):
    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        return fn(read_feed(spark, feed_dir).feed_files)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


scan_feed = _over_feed(rf.scan_feed)
check_feed = _over_feed(audit.check_feed)
audit_verdict = _over_feed(audit.audit_verdict)
profile_files = _over_feed(audit.profile_files)
preview_rows = _over_feed(audit.preview_rows)
snapshot_quality = _over_feed(audit.snapshot_quality)
orphan_keys_not_in = _over_feed(audit.orphan_keys_not_in)
orphan_count_not_exists = _over_feed(audit.orphan_count_not_exists)
cast_boolean_columns = _over_feed(audit.cast_boolean_columns)
cast_int_columns = _over_feed(audit.cast_int_columns)
cast_date_columns = _over_feed(audit.cast_date_columns)
cast_version_timestamp = _over_feed(audit.cast_version_timestamp)
dedup_keep_last = _over_feed(audit.dedup_keep_last)
dedup_keep_last_composite = _over_feed(audit.dedup_keep_last_composite)
upsert_rows = _over_feed(audit.upsert_rows)
normalize_headers = _over_feed_files(headers.normalize_headers)
audit_headers = _over_feed_files(headers.audit_headers)
conform_schema = _over_feed_files(headers.conform_schema)


def keep_last_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole last event (greatest event_id) of each user from the ``events`` table."""
    events = spark.read.parquet(f"{data_dir.rstrip('/')}/events.parquet")
    return keep_last(events, ["user_id"], "event_id").select(events.columns)


def _violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    r = replay(spark, feed_dir)
    folders = [f for _, f in rf.staged_folders(spark, feed_dir, r.root)]
    return rf.staged_union(spark, folders, "_violations", integrity.VIOLATION_SCHEMA)


def check_primary_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Repeated primary keys among each delivery's candidate rows (gate ignored)."""
    return integrity.check_primary_key(_violations(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULLs in required columns among each delivery's candidate rows (gate ignored)."""
    return integrity.check_not_null(_violations(spark, feed_dir))


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """References without a parent among each delivery's candidate rows (gate ignored)."""
    return integrity.check_foreign_keys(_violations(spark, feed_dir))


def check_domains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values outside their domain among each delivery's candidate rows (gate ignored)."""
    return integrity.check_domains(_violations(spark, feed_dir))


def rejected_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every input row a run delivery's loaders drop, with the first reason that applies."""
    r = replay(spark, feed_dir)
    folders = [f for _, f in rf.staged_folders(spark, feed_dir, r.root, only_run=True)]
    return rf.write_quarantine(spark, r.root, folders)


def load_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per run delivery and child table with rows: input rows, rows written, rows skipped."""
    r = replay(spark, feed_dir)
    staged = rf.staged_folders(spark, feed_dir, r.root, only_run=True)
    return rf.load_counts(spark, [f for _, f in staged])


def datasheet_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stored datasheet's distinct versions over the applied deliveries, with validity."""
    return history.datasheet_history(spark, replay(spark, feed_dir).root)


def changed_datasheets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per applied delivery, each stored datasheet's change and changed columns."""
    return history.changed_datasheets(spark, replay(spark, feed_dir).root)


def change_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per applied delivery, counts of inserted, updated, unchanged and absent datasheets,
    and how often each column changed."""
    return history.change_summary(spark, replay(spark, feed_dir).root)


def stale_child_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored child rows kept only because their datasheet was absent from the newest run."""
    r = replay(spark, feed_dir)
    return history.stale_child_rows(r.feed, r.store, r.root)


def delete_by_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delete the child rows of the stale datasheets from every child table; count the result."""
    r = replay(spark, feed_dir)
    keys = history.stale_ids(r.feed, r.store, r.root)
    return history.delete_by_keys(r.store, r.root, keys)


def prune_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Remove the datasheets that the feed no longer delivers, with everything that refers to them,
    from a copy of the store of all files; count what went from each table."""
    r = replay(spark, feed_dir, full=True)
    return upkeep.prune_store(r.feed, r.root, f"{r.root}/pruned/{uuid.uuid4().hex}")


def undo_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Take back the newest applied delivery in a copy of the store of all files, and compare."""
    root = replay(spark, feed_dir, full=True).root
    return upkeep.undo_refresh(spark, root, f"{root}/undone/{uuid.uuid4().hex}")


def change_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every row of all stored tables that each applied delivery inserted, updated or deleted."""
    return changes.change_feed(spark, replay(spark, feed_dir, full=True).root)


def points_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which units' points costs each applied delivery changed, added or removed."""
    return changes.points_changes(spark, replay(spark, feed_dir, full=True).root)


def lookup_indexes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The indexes of the store of all files: each stored row's key under its value in every indexed column."""
    return indexes.indexed_values(replay(spark, feed_dir, full=True).store)


def search_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which words the stored rules text holds, in which rows and how often."""
    r = replay(spark, feed_dir, full=True)
    return search.write_search_index(r.store, r.root)


def salvage_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay every delivery of all nineteen files without their faulty rows; the rows set aside, with the reason."""
    return rf.write_set_aside(spark, replay(spark, feed_dir, full=True, salvage=True).root)


def detachment_cards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One nested card per faction and detachment: its abilities, enhancements and stratagems."""
    return lookups.detachment_cards(replay(spark, feed_dir, full=True).store)


def clustered_write(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored wargear rewritten clustered by datasheet, read back from the written copy."""
    r = replay(spark, feed_dir)
    return history.clustered_write(r.store, r.root)


# Run time of the forced rerun: later than every feed version.
FORCED_RUN_TS = datetime(2099, 1, 1, 0, 0, 0)


def forced_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Empty the marker and rerun the newest applied delivery ungated; compare every table."""
    r = replay(spark, feed_dir)
    return history.forced_refresh(r.feed, r.store, r.root, FORCED_RUN_TS)


def create_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Create the eleven empty typed tables of a new store, register them as views, and
    describe their columns from the written tables' schemas and the catalog."""
    root = f"{store_root_for(spark, feed_dir)}/fresh/{uuid.uuid4().hex}"
    created = st.create_store(spark, root)
    st.register_views(created)
    return st.describe_store(spark, created)


load_last_update = stored_table("last_update")
load_factions = stored_table("factions")
load_rulebooks = stored_table("source")
load_stratagems = stored_table("stratagems")
load_abilities = stored_table("abilities")
load_enhancements = stored_table("enhancements")
load_detachment_abilities = stored_table("detachment_abilities")
load_datasheets = stored_table("datasheets")
load_datasheet_abilities = stored_table("datasheets_abilities")
load_datasheet_keywords = stored_table("datasheets_keywords")
load_datasheet_models = stored_table("datasheets_models")
load_datasheet_options = stored_table("datasheets_options")
load_datasheet_wargear = stored_table("datasheets_wargear")
load_datasheet_unit_composition = stored_table("datasheets_unit_composition")
load_datasheet_models_cost = stored_table("datasheets_models_cost")
load_datasheet_stratagems = stored_table("datasheets_stratagems")
load_datasheet_enhancements = stored_table("datasheets_enhancements")
load_datasheet_detachment_abilities = stored_table("datasheets_detachment_abilities")
load_datasheet_leaders = stored_table("datasheets_leader")


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) for the jobs whose result SQL can state, keyed by job
    name; the landed tables are expected as views under their table names."""
    folder = Path(__file__).parent / "plans" / "sql"
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
