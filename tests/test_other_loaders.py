"""Loaders for feed files the landed test feed does not carry, on rows built here."""

import datetime as dt
import tempfile

from feedvault.plans.listing import load_frames

RUN = dt.datetime(2025, 1, 1, 0, 0, 0)


def frame(spark, cols, rows):
    return spark.createDataFrame(rows, ", ".join(["row_no long"] + [f"{c} string" for c in cols]))


def test_other_loaders(spark):
    frames = {
        "factions": frame(spark, ["id", "name", "link"], [(1, "UN", "Unaligned", ""), (2, "F1", "One", "")]),
        "source": frame(spark, ["id", "name", "type", "edition", "version", "errata_date", "errata_link"],
                        [(1, "000000012", "Core", "", "", "", "", "")]),
        "datasheets": frame(spark, ["id", "name", "faction_id", "source_id", "legend", "role", "loadout", "transport",
                                    "virtual", "leader_head", "leader_footer", "damaged_w", "damaged_description", "link"],
                            [(1, "D1", "Unit", "F1", "", "", "", "", "", "TRUE", "", "", "", "", "")]),
        # A made-up enhancement file whose header uses the detachment_id alias; one empty faction.
        "enhancements": frame(spark, ["id", "faction_id", "name", "legend", "description", "cost", "detachment", "detachment_id"],
                              [(1, "E1", "", "Old", "", "", "10", "Name", "7"), (2, "E1", "F1", "New", "", "", "15", "Name", "8"),
                               (3, "E2", "F1", "Other", "", "", "5", "", "9")]),
        "detachment_abilities": frame(spark, ["id", "faction_id", "name", "legend", "description", "detachment"],
                                      [(1, "A1", "", "Aura", "", "", "Host")]),
        "datasheets_models": frame(spark, ["datasheet_id", "line", "name", "M", "T", "Sv", "inv_sv", "inv_sv_descr", "W",
                                           "Ld", "OC", "base_size", "base_size_descr"],
                                   [(1, "D1", " 1", "Trooper", '6"', "4", "3+", "", "", "2", "6+", "2", "32mm", ""),
                                    (2, "D9", "1", "Orphan", "", "", "", "", "", "", "", "", "", "")]),
        "datasheets_options": frame(spark, ["datasheet_id", "line", "button", "description"], [(1, "D1", "+2", "*", "Swap")]),
        "datasheets_unit_composition": frame(spark, ["datasheet_id", "line", "description"], [(1, "D1", "1", "5 troopers")]),
        "datasheets_models_cost": frame(spark, ["datasheet_id", "line", "description", "cost"], [(1, "D1", "01", "5 models", "90")]),
        "datasheets_enhancements": frame(spark, ["datasheet_id", "enhancement_id"], [(1, "D1", "E1"), (2, "D9", "E1")]),
        "datasheets_detachment_abilities": frame(spark, ["datasheet_id", "detachment_ability_id"], [(1, "D1", "A1")]),
    }
    headers = {"enhancements": "id|faction_id|name|legend|description|cost|detachment|detachment_id"}
    store = load_frames(spark, frames, tempfile.mkdtemp(prefix="other-loaders-"), headers, RUN)

    def rows(t):
        return sorted(tuple(r) for r in store.table(t).drop("date_imported").collect())

    assert rows("enhancements") == [("E1", "F1", "New", "", "", "15", "8"), ("E2", "F1", "Other", "", "", "5", "9")]
    assert rows("detachment_abilities") == [("A1", "UN", "Aura", "", "", "Host")]
    assert rows("datasheets_models") == [("D1", 1, "Trooper", '6"', "4", "3+", "", "", "2", "6+", "2", "32mm", "")]
    assert store.table("datasheets_models").columns[3:6] == ["m", "t", "sv"]
    assert rows("datasheets_options") == [("D1", 2, "*", "Swap")]
    assert rows("datasheets_unit_composition") == [("D1", 1, "5 troopers")]
    assert rows("datasheets_models_cost") == [("D1", 1, "5 models", "90")]
    assert rows("datasheets_enhancements") == [("D1", "E1")]
    assert rows("datasheets_detachment_abilities") == [("D1", "A1")]
    assert {r.date_imported for r in store.table("datasheets_models").collect()} == {RUN}
