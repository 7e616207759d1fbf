"""A plain-Python replay of the feed, written row by row from the loading rules, used to
check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

from feedvault import catalog

BLANK = " \t\n\x0b\x0c\r"
INT_TEXT = re.compile(r"[+-]?[0-9]+(_[0-9]+)*")
VERSION_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

# (stored table, landed table, file) in load order
PARENTS = [
    ("last_update", "feed_versions", "Last_update.csv"),
    ("factions", "factions", "Factions.csv"),
    ("source", "rulebooks", "Source.csv"),
    ("stratagems", "stratagems", "Stratagems.csv"),
    ("abilities", "abilities", "Abilities.csv"),
    ("datasheets", "datasheets", "Datasheets.csv"),
]
CHILDREN = [
    ("datasheets_abilities", "datasheet_abilities", "Datasheets_abilities.csv"),
    ("datasheets_keywords", "datasheet_keywords", "Datasheets_keywords.csv"),
    ("datasheets_wargear", "datasheet_wargear", "Datasheets_wargear.csv"),
    ("datasheets_stratagems", "datasheet_stratagems", "Datasheets_stratagems.csv"),
    ("datasheets_leader", "datasheet_leaders", "Datasheets_leader.csv"),
]
COLUMNS = {
    "last_update": ["last_update"],
    "factions": ["id", "name", "link"],
    "source": ["id", "name", "type", "edition", "version", "errata_date", "errata_link"],
    "stratagems": ["id", "faction_id", "name", "type", "cp_cost", "legend", "turn", "phase", "description", "detachment"],
    "abilities": ["id", "name", "legend", "faction_id", "description"],
    "datasheets": ["id", "name", "faction_id", "source_id", "legend", "role", "loadout", "transport", "virtual",
                   "leader_head", "leader_footer", "damaged_w", "damaged_description", "link"],
    "datasheets_abilities": ["datasheet_id", "line", "ability_id", "model", "name", "description", "type", "parameter"],
    "datasheets_keywords": ["datasheet_id", "keyword", "model", "is_faction_keyword"],
    "datasheets_wargear": ["datasheet_id", "line", "line_in_wargear", "dice", "name", "description", "range", "type",
                           "a", "bs_ws", "s", "ap", "d"],
    "datasheets_stratagems": ["datasheet_id", "stratagem_id"],
    "datasheets_leader": ["datasheet_id", "attached_datasheet_id"],
}
KEYS = {
    "last_update": ["last_update"], "factions": ["id"], "source": ["id"], "stratagems": ["id"], "abilities": ["id"],
    "datasheets": ["id"], "datasheets_abilities": ["datasheet_id", "line"],
    "datasheets_keywords": ["datasheet_id", "keyword"],
    "datasheets_wargear": ["datasheet_id", "line", "line_in_wargear"],
    "datasheets_stratagems": ["datasheet_id", "stratagem_id"],
    "datasheets_leader": ["datasheet_id", "attached_datasheet_id"],
}
REQUIRED = {
    "last_update": ["last_update"], "factions": ["id", "name"], "source": ["id", "name"],
    "stratagems": ["id", "faction_id", "name"], "abilities": ["id", "name", "faction_id"],
    "datasheets": ["id", "name", "faction_id", "source_id"],
    "datasheets_abilities": ["datasheet_id", "line"], "datasheets_keywords": ["datasheet_id", "keyword"],
    "datasheets_wargear": ["datasheet_id", "line", "line_in_wargear"],
    "datasheets_stratagems": ["datasheet_id", "stratagem_id"],
    "datasheets_leader": ["datasheet_id", "attached_datasheet_id"],
}
LIMITS = {
    "factions": {"id": 100, "name": 255, "link": 500},
    "source": {"id": 100, "name": 255, "type": 100, "edition": 50, "version": 50, "errata_link": 500},
    "stratagems": {"id": 100, "faction_id": 100, "name": 255, "type": 255, "cp_cost": 50, "turn": 100, "phase": 100,
                   "detachment": 255},
    "abilities": {"id": 100, "name": 255, "faction_id": 100},
    "datasheets": {"id": 100, "name": 255, "faction_id": 100, "source_id": 100, "role": 100, "damaged_w": 50, "link": 500},
    "datasheets_abilities": {"datasheet_id": 100, "ability_id": 100, "model": 255, "name": 255, "type": 100, "parameter": 255},
    "datasheets_keywords": {"datasheet_id": 100, "keyword": 100, "model": 255},
    "datasheets_wargear": {"datasheet_id": 100, "dice": 50, "name": 255, "range": 50, "type": 50, "a": 50, "bs_ws": 50,
                           "s": 50, "ap": 50, "d": 50},
    "datasheets_stratagems": {"datasheet_id": 100, "stratagem_id": 100},
    "datasheets_leader": {"datasheet_id": 100, "attached_datasheet_id": 100},
}
FKS = [("stratagems", "faction_id", "factions"), ("abilities", "faction_id", "factions"),
       ("datasheets", "faction_id", "factions"), ("datasheets", "source_id", "source"),
       ("datasheets_stratagems", "stratagem_id", "stratagems")]

# The eight further files, which share landed tables; their names, keys and limits are the catalog's.
FURTHER_PARENTS = ["enhancements", "detachment_abilities"]
FURTHER_CHILDREN = ["datasheets_models", "datasheets_options", "datasheets_unit_composition", "datasheets_models_cost",
                    "datasheets_enhancements", "datasheets_detachment_abilities"]
for _t in FURTHER_PARENTS + FURTHER_CHILDREN:
    _s = catalog.spec(_t)
    COLUMNS[_t], KEYS[_t], REQUIRED[_t] = _s.column_names, list(_s.key), _s.required_columns
    LIMITS[_t] = {c.name: c.max_length for c in _s.columns if c.max_length}
FKS += [("enhancements", "faction_id", "factions"), ("detachment_abilities", "faction_id", "factions"),
        ("datasheets_enhancements", "enhancement_id", "enhancements"),
        ("datasheets_detachment_abilities", "detachment_ability_id", "detachment_abilities")]
BY_FACTION = ("stratagems", "abilities", "datasheets", "enhancements", "detachment_abilities")


def to_bool(v):
    if v is None or v == "":
        return None
    return v.lower() == "true"


def int_of(v):
    if v is None:
        return None
    t = v.strip(BLANK)
    if not INT_TEXT.fullmatch(t):
        return None
    return int(t.replace("_", ""))


def date_of(v):
    """(date or None, impossible)"""
    if v is None:
        return None, False
    p = v.split(" ")[0].split(".")
    if len(p) != 3:
        return None, False
    d, m, y = p
    if not (re.fullmatch("[0-9]+", d) and re.fullmatch("[0-9]+", m) and re.fullmatch("[0-9]{4}", y)):
        return None, True
    try:
        return dt.date(int(y), int(m), int(d)), False
    except ValueError:
        return None, True


def version_of(v):
    if v is None or not VERSION_TEXT.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def clean_header(header):
    names = header.split("|")
    if names and names[0].startswith("﻿"):
        names[0] = names[0][1:]
    return {n.strip() for n in names if n.strip()}


class Feed:
    def __init__(self, folder, full=False):
        self.t, self.parents, self.children = {}, list(PARENTS), list(CHILDREN)
        for _, landed, _ in PARENTS + CHILDREN:
            self.t[landed] = pq.read_table(f"{folder}/{landed}.parquet").to_pylist()
        self.files = pq.read_table(f"{folder}/feed_files.parquet").to_pylist()
        if not full:
            return
        self.files += pq.read_table(f"{folder}/further_files.parquet").to_pylist()
        shared = [r for t in ("detachment_rules", "datasheet_lines", "datasheet_links") for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist()]
        for names, tables in ((FURTHER_PARENTS, self.parents), (FURTHER_CHILDREN, self.children)):
            for t in names:
                file = catalog.spec(t).file_name
                self.t[t] = [r for r in shared if r["file_name"] == file]
                tables.append((t, t, file))

    def rows(self, landed, k):
        return sorted((r for r in self.t[landed] if r["snap_id"] == k), key=lambda r: r["row_no"])

    def header(self, k, file):
        for f in self.files:
            if f["snap_id"] == k and f["file_name"] == file and f["http_status"] == 200 and f["header"]:
                return clean_header(f["header"])
        return set()

    def read(self, k, file, landed):
        ok = any(f["snap_id"] == k and f["file_name"] == file and f["http_status"] == 200 and f["header"] != ""
                 for f in self.files)
        return ok and bool(self.rows(landed, k))

    def deliveries(self):
        return sorted({f["snap_id"] for f in self.files} | {r["snap_id"] for r in self.t["feed_versions"]})


def keep_last(rows, key):
    last = {}
    for r in rows:
        last[tuple(r[k] for k in key)] = r["row_no"]
    return [r for r in rows if last[tuple(r[k] for k in key)] == r["row_no"]]


def without_faults(table, rows, out, store, aside):
    """The rows that break no constraint; the others go to ``aside`` as (table, row_no, reason)."""
    if table == "last_update":
        return rows
    sound = []
    for r in rows:
        long = any(r[c] is not None and len(r[c].rstrip(" ")) > n for c, n in LIMITS.get(table, {}).items())
        big = any(c in COLUMNS[table] and r[c] is not None and not -2**31 <= r[c] < 2**31 for c in ("line", "line_in_wargear"))
        orphan = any(r[c] is not None and (r[c],) not in set(store[p]) | {(q["id"],) for q in out.get(p, [])} for t, c, p in FKS if t == table)
        if any(r[c] is None for c in REQUIRED[table]):
            aside.append((table, r["row_no"], "missing value"))
        elif long or big or r.get("_impossible"):
            aside.append((table, r["row_no"], "outside domain"))
        elif orphan:
            aside.append((table, r["row_no"], "unknown reference"))
        else:
            sound.append(r)
    kept = keep_last(sound, KEYS[table])
    aside += [(table, r["row_no"], "repeated key") for r in sound if r not in kept]
    return kept


def candidates(feed, k, store, tags=None, aside=None):
    """(rows to write per table, scope per child table); ``tags`` collects each input row's
    drop reason per table as {row_no: reason or None}.  With ``aside`` faulty rows are set aside there."""
    out, scope = {}, {}
    tags = {} if tags is None else tags
    for table, landed, file in feed.parents:
        if not feed.read(k, file, landed):
            continue
        header = feed.header(k, file)
        rows = []
        for r in feed.rows(landed, k):
            c = dict(r)
            if table == "last_update":
                c = {"row_no": r["row_no"], "_raw": r["last_update"], "last_update": version_of(r["last_update"])}
            if table == "source":
                c["_raw"] = r["errata_date"]
                c["errata_date"], c["_impossible"] = date_of(r["errata_date"])
            if table in BY_FACTION and c.get("faction_id") == "":
                c["faction_id"] = "UN"
            if table == "datasheets":
                if c["source_id"] == "":
                    c["source_id"] = "000000012"
                c["virtual"] = to_bool(c["virtual"])
            if "detachment_id" in header:
                c["detachment"] = r["detachment_id"]
            rows.append(c)
        tags[table] = {r["row_no"]: None for r in rows}
        if table in BY_FACTION:
            kept = keep_last(rows, ["id"])
            kept_nos = {r["row_no"] for r in kept}
            for r in rows:
                if r["row_no"] not in kept_nos:
                    tags[table][r["row_no"]] = "superseded"
            rows = kept
        out[table] = rows if aside is None else without_faults(table, rows, out, store, aside)
    ds_ids = set(store["datasheets"]) | {(r["id"],) for r in out.get("datasheets", [])}
    ab_ids = set(store["abilities"]) | {(r["id"],) for r in out.get("abilities", [])}
    for table, landed, file in feed.children:
        if not feed.read(k, file, landed):
            continue
        header = feed.header(k, file)
        rows = []
        for r in feed.rows(landed, k):
            c = dict(r)
            if table == "datasheets_leader" and "leader_id" in header:
                c["datasheet_id"] = r["leader_id"]
            if table == "datasheets_leader" and "attached_id" in header:
                c["attached_datasheet_id"] = r["attached_id"]
            if table == "datasheets_wargear":
                for a, b in (("A", "a"), ("BS_WS", "bs_ws"), ("S", "s"), ("AP", "ap"), ("D", "d")):
                    c[b] = r[a]
            if table == "datasheets_models":
                c |= {a.lower(): r[a] for a in ("M", "T", "Sv", "W", "Ld", "OC")}
            rows.append(c)
        scope[table] = {r["datasheet_id"] for r in rows if (r["datasheet_id"],) in ds_ids}
        kept = []
        tag = tags.setdefault(table, {})
        for c in rows:
            tag[c["row_no"]] = None
            if (c["datasheet_id"],) not in ds_ids:
                tag[c["row_no"]] = "orphan datasheet"
                continue
            if "line" in COLUMNS[table]:
                c["_raw_line"] = c["line"]
                c["line"] = int_of(c["line"])
            if table == "datasheets_wargear":
                c["_raw_line_in_wargear"] = c["line_in_wargear"]
                c["line_in_wargear"] = int_of(c["line_in_wargear"])
                if c["line"] is None or c["line_in_wargear"] is None:
                    tag[c["row_no"]] = "null line"
                    continue
            if table == "datasheets_abilities":
                if c["ability_id"] == "":
                    c["ability_id"] = None
                if c["ability_id"] is not None and (c["ability_id"],) not in ab_ids:
                    tag[c["row_no"]] = "unknown ability"
                    continue
            if table == "datasheets_keywords":
                c["is_faction_keyword"] = to_bool(c["is_faction_keyword"])
            if table == "datasheets_leader" and (c["attached_datasheet_id"],) not in ds_ids:
                tag[c["row_no"]] = "unknown attached"
                continue
            kept.append(c)
        if table in ("datasheets_keywords", "datasheets_leader"):
            last = keep_last(kept, KEYS[table])
            last_nos = {r["row_no"] for r in last}
            for r in kept:
                if r["row_no"] not in last_nos:
                    tag[r["row_no"]] = "superseded"
            kept = last
        out[table] = kept if aside is None else without_faults(table, kept, out, store, aside)
    return out, scope


def violations(out, store):
    bad = []
    for table, rows in out.items():
        if table != "last_update":
            seen = {}
            for r in rows:
                key = tuple(r[c] for c in KEYS[table])
                if None not in key:
                    seen[key] = seen.get(key, 0) + 1
            bad += [("pk", table, key) for key, n in seen.items() if n > 1]
        for r in rows:
            bad += [("nn", table, c) for c in REQUIRED[table] if r[c] is None]
            for c, n in LIMITS.get(table, {}).items():
                if r[c] is not None and len(r[c].rstrip(" ")) > n:
                    bad.append(("long", table, c))
            for c in ("line", "line_in_wargear"):
                if c in COLUMNS[table] and r[c] is not None and not (-2**31 <= r[c] < 2**31):
                    bad.append(("int", table, c))
            if r.get("_impossible"):
                bad.append(("date", table))
            if table == "last_update" and r["last_update"] is None:
                bad.append(("version", table))
    for table, col, parent in FKS:
        ids = set(store[parent]) | {(r["id"],) for r in out.get(parent, [])}
        bad += [("fk", table, col) for r in out.get(table, []) if r[col] is not None and (r[col],) not in ids]
    return bad


def replay(folder, history=None, full=False, salvaged=None):
    """(report rows, store) where store maps table -> {key: row dict with date_imported}.

    ``history``, when given, collects (snap_id, version, outcome, tags, store after) per run
    delivery; with ``full`` all nineteen files are replayed.  With ``salvaged`` faulty rows are set aside
    there as (snap_id, table, row_no, reason) instead of failing their delivery."""
    feed = Feed(folder, full)
    store = {t: {} for t in COLUMNS}
    report = []
    for k in feed.deliveries():
        markers = feed.rows("feed_versions", k)
        version = version_of(markers[0]["last_update"]) if markers else None
        stored_max = max(store["last_update"], default=None)
        stored_max = stored_max[0] if stored_max else None
        if not (stored_max is None or version is None or version > stored_max):
            report.append((k, version, "skip", "skipped"))
            continue
        tags = {}
        aside = None if salvaged is None else []
        out, scope = candidates(feed, k, store, tags, aside)
        if not markers or violations(out, store):
            report.append((k, version, "run", "failed"))
            if history is not None:
                history.append((k, version, "failed", tags, None, out))
            continue
        store = {t: dict(v) for t, v in store.items()}
        for table, rows in out.items():
            cols = COLUMNS[table]
            if table in scope:
                s = scope[table]
                store[table] = {key: v for key, v in store[table].items() if v["datasheet_id"] not in s}
                for r in rows:
                    store[table][tuple(r[c] for c in KEYS[table])] = {**{c: r[c] for c in cols}, "date_imported": version}
            else:
                for r in rows:
                    key = tuple(r[c] for c in KEYS[table])
                    first = store[table].get(key, {}).get("date_imported", version)
                    store[table][key] = {**{c: r[c] for c in cols}, "date_imported": first}
        report.append((k, version, "run", "applied"))
        if salvaged is not None:
            salvaged += [(k, *row) for row in aside]
        if history is not None:
            history.append((k, version, "applied", tags, store, out))
    return report, store


def detailed_violations(k, out, store):
    """Violation rows in the shapes the check jobs return."""
    pk, nn, fk, dom = {}, {}, {}, {}
    for table, rows in out.items():
        for r in rows:
            key = tuple(r[c] for c in KEYS[table])
            if table != "last_update" and None not in key:
                pk.setdefault((k, table, tuple(str(x) for x in key)), 0)
                pk[(k, table, tuple(str(x) for x in key))] += 1
            for c in REQUIRED[table]:
                if r[c] is None:
                    nn[(k, table, c)] = nn.get((k, table, c), 0) + 1
            for c, n in LIMITS.get(table, {}).items():
                if r[c] is not None and len(r[c].rstrip(" ")) > n:
                    dom[(k, table, c, r[c], "too long")] = dom.get((k, table, c, r[c], "too long"), 0) + 1
            for c in ("line", "line_in_wargear"):
                if c in COLUMNS[table] and r[c] is not None and not (-2**31 <= r[c] < 2**31):
                    key2 = (k, table, c, r[f"_raw_{c}"], "beyond 32 bits")
                    dom[key2] = dom.get(key2, 0) + 1
            if r.get("_impossible"):
                key2 = (k, table, "errata_date", r["_raw"], "impossible date")
                dom[key2] = dom.get(key2, 0) + 1
            if table == "last_update" and r["last_update"] is None:
                key2 = (k, table, "last_update", r["_raw"], "bad version")
                dom[key2] = dom.get(key2, 0) + 1
    for table, col, parent in FKS:
        ids = set(store[parent]) | {(r["id"],) for r in out.get(parent, [])}
        for r in out.get(table, []):
            if r[col] is not None and (r[col],) not in ids:
                key2 = (k, table, col, parent, r[col])
                fk[key2] = fk.get(key2, 0) + 1
    return (
        [(*key, n) for key, n in pk.items() if n > 1],
        [(*key, n) for key, n in nn.items()],
        [(*key, n) for key, n in fk.items()],
        [(*key, n) for key, n in dom.items()],
    )


def checks_per_delivery(folder):
    """Violations of every delivery's candidate rows against the store just before it
    (gate ignored), as (primary key, not null, foreign key, domain) lists."""
    feed = Feed(folder)
    store = {t: {} for t in COLUMNS}
    found = ([], [], [], [])
    for k in feed.deliveries():
        out, scope = candidates(feed, k, store)
        for acc, part in zip(found, detailed_violations(k, out, store)):
            acc.extend(part)
        markers = feed.rows("feed_versions", k)
        version = version_of(markers[0]["last_update"]) if markers else None
        stored_max = max(store["last_update"], default=None)
        stored_max = stored_max[0] if stored_max else None
        if not (stored_max is None or version is None or version > stored_max):
            continue
        if not markers or violations(out, store):
            continue
        for table, rows in out.items():
            cols = COLUMNS[table]
            if table in scope:
                s = scope[table]
                store[table] = {key: v for key, v in store[table].items() if v["datasheet_id"] not in s}
                for r in rows:
                    store[table][tuple(r[c] for c in KEYS[table])] = {**{c: r[c] for c in cols}, "date_imported": version}
            else:
                for r in rows:
                    key = tuple(r[c] for c in KEYS[table])
                    first = store[table].get(key, {}).get("date_imported", version)
                    store[table][key] = {**{c: r[c] for c in cols}, "date_imported": first}
    return found
