"""Jobs derived from the replay agree with the plain-Python replay's history."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedvault import jobs
from feedvault.catalog import CORE_TABLES
from feedvault.plans.history import clustered_write
from tests.brute_replay import COLUMNS, Feed, replay
from tests.compare import norm

SKIPPED = {
    "datasheets_abilities": ("orphan datasheet", "unknown ability"),
    "datasheets_keywords": ("orphan datasheet",),
    "datasheets_wargear": ("orphan datasheet", "null line"),
    "datasheets_stratagems": ("orphan datasheet",),
}
CHILDREN = ("datasheets_abilities", "datasheets_keywords", "datasheets_wargear", "datasheets_stratagems", "datasheets_leader")
_CACHE = {}


def history(folder):
    if folder not in _CACHE:
        h = []
        _, store = replay(folder, h)
        _CACHE[folder] = (h, store)
    return _CACHE[folder]


def got(df):
    return sorted(norm(tuple(r)) for r in df.collect())


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_load_counts(spark, folder):
    h, _ = history(folder)
    want = []
    for k, _, _, tags, _, _ in h:
        for t in CHILDREN:
            if t not in tags:
                continue
            reasons = list(tags[t].values())
            written = sum(r is None for r in reasons)
            skipped = len(reasons) - written if t == "datasheets_leader" else sum(r in SKIPPED[t] for r in reasons)
            want.append((k, t, len(reasons), written, skipped))
    assert got(jobs.load_counts(spark, folder)) == sorted(norm(w) for w in want)


def test_rejected_rows(spark, folder):
    h, _ = history(folder)
    want = [(t, k, no, why) for k, _, _, tags, _, _ in h for t, rows in tags.items() for no, why in rows.items() if why]
    assert got(jobs.rejected_rows(spark, folder)) == sorted(norm(w) for w in want)


def _tracked(row):
    return tuple(row[c] for c in COLUMNS["datasheets"][1:])


def test_changed_datasheets(spark, folder):
    h, _ = history(folder)
    want, before = [], {}
    for k, _, outcome, _, after, out in h:
        if outcome != "applied":
            continue
        delivered = {r["id"] for r in out.get("datasheets", [])}
        for (i,), row in after["datasheets"].items():
            if (i,) not in before:
                want.append((k, i, "inserted", ()))
                continue
            diff = tuple(c for c in COLUMNS["datasheets"][1:] if row[c] != before[(i,)][c])
            if diff:
                want.append((k, i, "updated", diff))
            else:
                want.append((k, i, "unchanged" if i in delivered else "absent", ()))
        before = after["datasheets"]
    assert got(jobs.changed_datasheets(spark, folder)) == sorted(norm(w) for w in want)


def test_datasheet_history(spark, folder):
    h, _ = history(folder)
    versions = {}
    for _, version, outcome, _, after, _ in h:
        if outcome != "applied":
            continue
        for (i,), row in after["datasheets"].items():
            runs = versions.setdefault(i, [])
            if not runs or runs[-1][1] != _tracked(row):
                if runs:
                    runs[-1][2] = version
                runs.append([version, _tracked(row), None])
    want = [(i, start, end, *vals) for i, runs in versions.items() for start, vals, end in runs]
    assert got(jobs.datasheet_history(spark, folder)) == sorted(norm(w) for w in want)


def test_stale_child_rows(spark, folder):
    h, store = history(folder)
    applied = [x for x in h if x[2] == "applied"]
    delivered = {r["id"] for r in Feed(folder).rows("datasheets", applied[-1][0])} if applied else set()
    stale = {i for (i,) in store["datasheets"] if i not in delivered}
    want = {}
    for t in CHILDREN:
        for row in store[t].values():
            if row["datasheet_id"] in stale:
                n, last = want.get((t, row["datasheet_id"]), (0, None))
                want[(t, row["datasheet_id"])] = (n + 1, max(last, row["date_imported"]) if last else row["date_imported"])
    expected = sorted(norm((t, i, n, last)) for (t, i), (n, last) in want.items())
    assert got(jobs.stale_child_rows(spark, folder)) == expected
    deleted = {t: sum(1 for r in store[t].values() if r["datasheet_id"] in stale) for t in CHILDREN}
    assert got(jobs.delete_by_keys(spark, folder)) == sorted(
        norm((t, deleted[t], len(store[t]) - deleted[t])) for t in CHILDREN)


def test_lookups(spark, folder):
    _, store = history(folder)
    ds = {i: r for (i,), r in store["datasheets"].items()}
    factions = {i: r["name"] for (i,), r in store["factions"].items()}
    listed = [(factions[r["faction_id"]], i, r["name"], r["role"]) for i, r in ds.items() if r["faction_id"] in factions]
    ranked = [(*x, 1 + sum(1 for y in listed if y[0] == x[0] and y[2].encode() < x[2].encode())) for x in listed]
    assert got(jobs.datasheets_by_faction(spark, folder)) == sorted(norm(r) for r in ranked)
    wargear = sorted(store["datasheets_wargear"].values(), key=lambda r: (r["datasheet_id"], r["line"], r["line_in_wargear"]))
    pos, prev, want = 0, None, []
    for r in wargear:
        pos = pos + 1 if r["datasheet_id"] == prev else 1
        prev = r["datasheet_id"]
        want.append((r["datasheet_id"], r["line"], r["line_in_wargear"], r["name"], r["range"], r["type"],
                     r["a"], r["bs_ws"], r["s"], r["ap"], r["d"], pos))
    assert got(jobs.wargear_profile(spark, folder)) == sorted(norm(w) for w in want)
    counts = [(t, len(store[t])) for t in CORE_TABLES]
    assert got(jobs.table_counts(spark, folder)) == sorted(norm(c) for c in counts)


def test_clustered_write_layout(spark, data_root):
    from pyspark.sql import functions as F

    folder = f"{data_root}/sf0.01"
    df = jobs.clustered_write(spark, folder)
    stored = jobs.load_datasheet_wargear(spark, folder)
    assert got(df) == got(stored)
    keyed = df.select(F.input_file_name().alias("f"), "datasheet_id", "line", "line_in_wargear").collect()
    files = {}
    for r in keyed:
        files.setdefault(r.f, []).append((r.datasheet_id, r.line, r.line_in_wargear))
    spans = sorted((min(v), max(v), v) for v in files.values())
    for (lo, hi, keys), nxt in zip(spans, spans[1:] + [None]):
        assert keys == sorted(keys)
        if nxt is not None:
            assert hi < nxt[0]


def test_more_lookups(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, store = history(folder)
    ds = {i: r for (i,), r in store["datasheets"].items()}
    strat = {i: r for (i,), r in store["stratagems"].items()}
    abil = {i: r for (i,), r in store["abilities"].items()}
    fac = {i: r["name"] for (i,), r in store["factions"].items()}
    links = store["datasheets_stratagems"].values()
    want = [(r["datasheet_id"], r["stratagem_id"], strat[r["stratagem_id"]]["name"], strat[r["stratagem_id"]]["type"],
             strat[r["stratagem_id"]]["cp_cost"], strat[r["stratagem_id"]]["phase"]) for r in links if r["stratagem_id"] in strat]
    assert got(jobs.stratagems_for_datasheet(spark, folder)) == sorted(norm(w) for w in want)
    want = [(r["datasheet_id"], r["attached_datasheet_id"], ds[r["datasheet_id"]]["name"], ds[r["attached_datasheet_id"]]["name"])
            for r in store["datasheets_leader"].values() if r["datasheet_id"] in ds and r["attached_datasheet_id"] in ds]
    assert got(jobs.leader_attachments(spark, folder)) == sorted(norm(w) for w in want)
    want = [(r["keyword"], r["datasheet_id"], ds[r["datasheet_id"]]["name"], r["is_faction_keyword"])
            for r in store["datasheets_keywords"].values() if r["datasheet_id"] in ds]
    assert got(jobs.datasheets_by_keyword(spark, folder)) == sorted(norm(w) for w in want)
    summary = []
    for f, name in fac.items():
        mine = {i for i, r in ds.items() if r["faction_id"] == f}
        summary.append((f, name, len(mine), sum(r["faction_id"] == f for r in strat.values()),
                        sum(r["faction_id"] == f for r in abil.values()),
                        sum(r["datasheet_id"] in mine for r in store["datasheets_wargear"].values())))
    assert got(jobs.faction_summary(spark, folder)) == sorted(norm(s) for s in summary)
    cards = []
    for i, r in ds.items():
        kw = sorted(((k["keyword"], k["is_faction_keyword"]) for k in store["datasheets_keywords"].values()
                     if k["datasheet_id"] == i), key=lambda x: x[0].encode())
        wg = sorted(((w["line"], w["line_in_wargear"], w["name"], w["range"], w["type"], w["a"], w["bs_ws"], w["s"],
                      w["ap"], w["d"]) for w in store["datasheets_wargear"].values() if w["datasheet_id"] == i),
                    key=lambda x: (x[0], x[1]))
        ab = sorted(((a["line"], a["ability_id"],
                      abil[a["ability_id"]]["name"] if a["ability_id"] is not None else a["name"],
                      abil[a["ability_id"]]["description"] if a["ability_id"] is not None else a["description"])
                     for a in store["datasheets_abilities"].values() if a["datasheet_id"] == i), key=lambda x: x[0])
        st_ids = sorted((s["stratagem_id"] for s in links if s["datasheet_id"] == i), key=str.encode)
        leads = sorted((x["attached_datasheet_id"] for x in store["datasheets_leader"].values() if x["datasheet_id"] == i),
                       key=str.encode)
        cards.append((i, r["name"], fac.get(r["faction_id"]), kw, wg, ab, st_ids, leads))
    assert got(jobs.datasheet_cards(spark, folder)) == sorted(norm(c) for c in cards)


def test_forced_refresh(spark, data_root):
    folder = f"{data_root}/sf0.001"
    h, store = history(folder)
    applied = [x for x in h if x[2] == "applied"]
    newest_markers = {x["last_update"] for x in Feed(folder).rows("feed_versions", applied[-1][0])}
    rows = {r.table_name: r for r in jobs.forced_refresh(spark, folder).collect()}
    assert set(rows) == set(CORE_TABLES)
    for t, r in rows.items():
        assert r.rows_changed == 0
        assert r.rows_before == len(store[t])
        if t != "last_update":
            assert r.rows_after == r.rows_before
    assert rows["last_update"].rows_after == len(newest_markers)


def test_keyword_variants(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, store = history(folder)
    groups = {}
    for r in store["datasheets_keywords"].values():
        groups.setdefault((r["datasheet_id"], r["keyword"].strip(" ").lower()), set()).add(r["keyword"])
    want = [(d, f, sorted(v, key=str.encode)) for (d, f), v in groups.items() if len(v) > 1]
    assert got(jobs.keyword_variants(spark, folder)) == sorted(norm(w) for w in want)


def test_change_summary(spark, folder):
    detail = jobs.changed_datasheets(spark, folder).collect()
    want = {}
    for r in detail:
        counts, cols = want.setdefault(r.snap_id, ({k: 0 for k in ("inserted", "updated", "unchanged", "absent")}, {}))
        counts[r.change] += 1
        for c in r.changed_columns:
            cols[c] = cols.get(c, 0) + 1
    got_rows = {r.snap_id: r for r in jobs.change_summary(spark, folder).collect()}
    assert set(got_rows) == set(want)
    for k, (counts, cols) in want.items():
        r = got_rows[k]
        assert (r.inserted, r.updated, r.unchanged, r.absent) == tuple(counts.values())
        assert dict(r.column_changes) == cols


@pytest.mark.parametrize("rows_a_file", [7, 40, 10_000])
def test_clustered_files_share_no_datasheet(spark, data_root, tmp_path, rows_a_file):
    store = jobs.replay(spark, f"{data_root}/sf0.01").store
    df = clustered_write(store, str(tmp_path), rows_a_file=rows_a_file)
    rows = df.select("*", F.input_file_name().alias("file")).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == sorted(map(tuple, store.table("datasheets_wargear").collect()))
    files, sizes = {}, Counter(r.datasheet_id for r in rows)
    for r in rows:
        files.setdefault(r.file, []).append((r.datasheet_id, r.line, r.line_in_wargear))
    assert all(own == sorted(own) for own in files.values())
    ordered = sorted(files.values())
    for a, b in zip(ordered, ordered[1:]):
        assert a[-1] < b[0] and (a[-1][0] < b[0][0] or sizes[a[-1][0]] > rows_a_file)
    assert all(len({i for i, *_ in own}) == 1 for own in ordered if sizes[own[0][0]] > rows_a_file)
    assert (len(ordered) == 1) == (rows_a_file == 10_000)
