"""Header cleaning, auditing and binding."""

from feedvault.catalog import FEED_FILES_SCHEMA
from feedvault.sources import headers

# Raw header lines as a feed might deliver them (made up for the test).
ROWS = [
    (1, "Factions.csv", 200, "﻿ id | name |link|"),
    (1, "Stratagems.csv", 200, "id|faction_id|name|type|cp_cost|legend|turn|phase|description|detachment|detachment_id"),
    (1, "Datasheets_leader.csv", 200, "leader_id|attached_id"),
    (1, "Datasheets_wargear.csv", 200, "datasheet_id|line|line_in_wargear|dice|name|description|range|type|A|BS_WS|S|AP|D|bogus"),
    (1, "Abilities.csv", 404, None),
    (1, "Source.csv", 200, ""),
    (2, "Factions.csv", 200, "id|name|name|link"),
]


def feed_files(spark):
    return spark.createDataFrame(ROWS, FEED_FILES_SCHEMA)


def test_clean_header_names():
    assert headers.clean_header_names("﻿ id | name |link|") == ["id", "name", "link"]
    assert headers.clean_header_names("a|b|a") == ["b", "a"]


def test_normalize_headers(spark):
    got = {(r.snap_id, r.file_name, r.position, r.column_name, r.raw_name)
           for r in headers.normalize_headers(feed_files(spark)).collect()}
    assert (1, "Factions.csv", 1, "id", "﻿ id ") in got
    assert (1, "Factions.csv", 2, "name", " name ") in got
    assert not any(r[1] == "Factions.csv" and r[0] == 1 and r[2] == 4 for r in got)
    assert {r[2] for r in got if r[0] == 2} == {1, 3, 4}
    assert not any(r[1] in ("Abilities.csv", "Source.csv") for r in got)


def test_audit_headers(spark):
    got = {(r.snap_id, r.file_name): r for r in headers.audit_headers(feed_files(spark)).collect()}
    f = got[(1, "Factions.csv")]
    assert f.missing == ["id", "name"] and f.extra == ["", " id ", " name "] and not f.matches
    s = got[(1, "Stratagems.csv")]
    assert s.missing == [] and s.extra == ["detachment_id"]
    assert got[(2, "Factions.csv")].matches
    assert (1, "Abilities.csv") not in got and (1, "Source.csv") not in got


def test_conform_schema(spark):
    got = {(r.snap_id, r.file_name): r for r in headers.conform_schema(feed_files(spark)).collect()}
    assert got[(1, "Datasheets_leader.csv")].accepted and got[(1, "Datasheets_leader.csv")].absent == []
    w = got[(1, "Datasheets_wargear.csv")]
    assert w.unknown == ["bogus"] and not w.accepted
    assert got[(1, "Stratagems.csv")].accepted
