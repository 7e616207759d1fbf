"""The store of all nineteen files against the plain-Python replay, and what is built on it: the change
log, points, cards, pruning, taking back a delivery, and the listings that summarize it."""

import pytest

from feedvault import catalog, jobs
from feedvault.plans import refresh as rf
from feedvault.plans import store as st
from feedvault.plans import upkeep
from tests.brute_replay import COLUMNS, KEYS, int_of, replay
from tests.compare import norm

SCALES = ["sf0.001", "odd"]
_CACHE = {}


def expected(folder):
    """(report, store, [(snap_id, outcome, store after)]) of the plain replay of all files."""
    if folder not in _CACHE:
        history = []
        report, store = replay(folder, history, full=True)
        _CACHE[folder] = report, store, [(h[0], h[2], h[4]) for h in history]
    return _CACHE[folder]


def text(v):
    return None if v is None else str(v).lower() if isinstance(v, bool) else str(v)


def collected(df):
    return sorted(map(norm, (tuple(r) for r in df.collect())), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_every_stored_table(spark, data_root, scale):
    _, store, _ = expected(f"{data_root}/{scale}")
    replayed = jobs.replay(spark, f"{data_root}/{scale}", full=True).store
    for t, columns in COLUMNS.items():
        want = [norm(tuple(row[c] for c in [*columns, "date_imported"])) for row in store[t].values()]
        assert collected(replayed.table(t)) == sorted(want, key=repr), t


@pytest.mark.parametrize("scale", SCALES)
def test_table_report(spark, data_root, scale):
    report, _, history = expected(f"{data_root}/{scale}")
    after, want = {t: {} for t in COLUMNS}, []
    stores = {k: s for k, outcome, s in history if outcome == "applied"}
    for k, _, _, outcome in report:
        after = stores.get(k, after)
        want += [(k, t, outcome, len(after[t])) for t in COLUMNS]
    assert collected(jobs.refresh_full_feed(spark, f"{data_root}/{scale}")) == sorted(want, key=repr)


def test_changes_applied_in_order_give_every_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, _, history = expected(folder)
    changes = sorted(jobs.change_feed(spark, folder).collect(), key=lambda r: r.snap_id)
    state = {t: {} for t in COLUMNS}
    for k, outcome, after in history:
        for r in (c for c in changes if c.snap_id == k):
            key = tuple(r.key_values)
            row = state[r.table_name].get(key, dict.fromkeys(COLUMNS[r.table_name]))
            assert (r.change == "inserted") == (key not in state[r.table_name]) and r.differences
            for d in r.differences:
                assert row[d.column_name] == d.old_value != d.new_value
            state[r.table_name][key] = row | {d.column_name: d.new_value for d in r.differences}
            if r.change == "deleted":
                assert set(state[r.table_name].pop(key).values()) == {None}
        if outcome == "applied":
            assert state == {t: {tuple(map(text, key)): {c: text(row[c]) for c in COLUMNS[t]} for key, row in rows.items()} for t, rows in after.items()}


def test_points_changes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want, before = [], {}
    for k, outcome, after in expected(folder)[2]:
        if outcome == "applied":
            now = after["datasheets_models_cost"]
            for key in before.keys() | now.keys():
                old, new = ((int_of(rows[key]["cost"]) if key in rows else None) for rows in (before, now))
                if old != new:
                    want.append((k, *key, after["datasheets"][key[:1]]["name"], (now.get(key) or before[key])["description"], old, new))
            before = now
    assert collected(jobs.points_changes(spark, folder)) == sorted(want, key=repr) != []


def test_detachment_cards(spark, data_root):
    folder = f"{data_root}/sf0.001"
    store = expected(folder)[1]
    fields = {"detachment_abilities": ("id", "name", "description"), "enhancements": ("id", "name", "cost", "description"), "stratagems": ("id", "name", "type", "cp_cost", "phase")}
    cards = {(r["faction_id"], r["detachment"]) for t in fields for r in store[t].values() if r["detachment"]}
    lists = lambda card: [tuple(sorted(tuple(r[c] for c in own) for r in store[t].values() if (r["faction_id"], r["detachment"]) == card)) for t, own in fields.items()]
    want = [(*card, store["factions"][card[:1]]["name"], *lists(card)) for card in cards]
    assert collected(jobs.detachment_cards(spark, folder)) == sorted(want, key=repr) != []


def test_pruned_store_has_no_retired_datasheet_and_no_broken_reference(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    r, store = jobs.replay(spark, folder, full=True), expected(folder)[1]
    newest = max(k for k, outcome, _ in expected(folder)[2] if outcome == "applied")
    delivered = {x.id for x in r.feed.landed("datasheets").where(f"snap_id = {newest}").collect()}
    retired = {key[0] for key in store["datasheets"]} - delivered
    ends = ("datasheet_id", "attached_datasheet_id")
    gone = lambda t, row: (row["id"] if t == "datasheets" else None) in retired or t.startswith("datasheets_") and any(row.get(c) in retired for c in ends)
    counts = {t: sum(gone(t, row) for row in rows.values()) for t, rows in store.items()}
    assert retired and counts["datasheets_wargear"]
    got = upkeep.prune_store(r.feed, r.root, f"{tmp_path}/pruned")
    assert collected(got) == sorted(((t, n, len(store[t]) - n) for t, n in counts.items()), key=repr)
    pruned = st.open_store(spark, f"{tmp_path}/pruned")
    assert {x.id for x in pruned.table("datasheets").collect()} == {key[0] for key in store["datasheets"]} - retired
    assert upkeep.broken_references(pruned, list(catalog.BY_NAME)).isEmpty()
    assert collected(r.store.table("datasheets")) == collected(st.open_store(spark, r.root).table("datasheets"))


def test_undone_delivery_is_applied_again(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    r = jobs.replay(spark, folder, full=True)
    applied = [after for _, outcome, after in expected(folder)[2] if outcome == "applied"]
    got = {x.table_name: x for x in upkeep.undo_refresh(spark, r.root, f"{tmp_path}/undone").collect()}
    for t in COLUMNS:
        rows = [{tuple(row.values()) for row in after[t].values()} for after in applied[-2:]]
        assert tuple(got[t])[1:] == (len(rows[1]), len(rows[0]), len(rows[1] - rows[0]), len(rows[0] - rows[1])), t
    rf.refresh(spark, folder, f"{tmp_path}/undone", full=True)
    again = st.open_store(spark, f"{tmp_path}/undone")
    for t in COLUMNS:
        assert collected(again.table(t)) == collected(r.store.table(t)), t


@pytest.mark.parametrize("scale", SCALES)
def test_summaries_of_the_core_store(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    _, store = replay(folder)
    newest = max((key[0] for key in store["last_update"]), default=None)
    counts = tuple(len(store[t]) for t in ("factions", "datasheets", "stratagems", "abilities"))
    assert collected(jobs.import_summary(spark, folder)) == [(*counts, norm(newest))]
    assert [r.last_update for r in jobs.newest_marker(spark, folder).collect()] == ([newest] if newest else [])
