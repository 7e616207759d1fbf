"""Queries over a published store: listings, lookups, summaries and exports.

Each takes a ``Store`` and returns a DataFrame.  The "batch form" of a lookup
answers every key at once (one row per match); a single lookup is a filter on
its key column, which Parquet pushes down to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.operators.ranking import position_within, rank_by_value
from feedvault.plans.store import Store
from feedvault.sources.feed import path_bytes


def datasheets_by_faction(store: Store, faction: str | None = None) -> DataFrame:
    """Datasheets with their faction's name, ranked by name within the faction name."""
    f = store.table("factions").select(F.col("id").alias("_fid"), F.col("name").alias("faction"))
    ds = store.table("datasheets").select("id", "name", "role", "faction_id")
    j = ds.join(f, F.col("faction_id") == F.col("_fid"), "inner").select("faction", "id", "name", "role")
    if faction is not None:
        j = j.where(F.col("faction") == F.lit(faction))
    return rank_by_value(j, ["faction"], "name", "name_rank")


def stratagems_for_datasheet(store: Store, datasheet_id: str | None = None) -> DataFrame:
    """Each datasheet's linked stratagems with name, type, cost and phase."""
    links = store.table("datasheets_stratagems").select("datasheet_id", "stratagem_id")
    if datasheet_id is not None:
        links = links.where(F.col("datasheet_id") == F.lit(datasheet_id))
    s = store.table("stratagems").select(F.col("id").alias("_sid"), "name", "type", "cp_cost", "phase")
    return links.join(s, F.col("stratagem_id") == F.col("_sid"), "inner").drop("_sid")


def leader_attachments(store: Store, leader: str | None = None) -> DataFrame:
    """Both ends of every leader link resolved to datasheet names (one hop)."""
    links = store.table("datasheets_leader").select("datasheet_id", "attached_datasheet_id")
    ds = store.table("datasheets")
    lead = ds.select(F.col("id").alias("_lid"), F.col("name").alias("leader"))
    att = ds.select(F.col("id").alias("_aid"), F.col("name").alias("can_attach_to"))
    j = (
        links.join(lead, F.col("datasheet_id") == F.col("_lid"), "inner")
        .join(att, F.col("attached_datasheet_id") == F.col("_aid"), "inner")
        .select("datasheet_id", "attached_datasheet_id", "leader", "can_attach_to")
    )
    if leader is not None:
        j = j.where(F.col("leader") == F.lit(leader))
    return j


WEAPON_COLUMNS = ["name", "range", "type", "a", "bs_ws", "s", "ap", "d"]


def wargear_profile(store: Store, datasheet_id: str | None = None) -> DataFrame:
    """Weapon profiles with their 1-based position in (line, line_in_wargear) order."""
    w = store.table("datasheets_wargear").select("datasheet_id", "line", "line_in_wargear", *WEAPON_COLUMNS)
    if datasheet_id is not None:
        w = w.where(F.col("datasheet_id") == F.lit(datasheet_id))
    size = path_bytes(store.spark, store.paths["datasheets_wargear"])
    return position_within(w, ["datasheet_id"], ["line", "line_in_wargear"], "profile_rank", size)


def datasheets_by_keyword(store: Store, keyword: str | None = None) -> DataFrame:
    """Datasheets carrying each keyword, with the faction-keyword flag (exact match)."""
    k = store.table("datasheets_keywords").select("keyword", "datasheet_id", "is_faction_keyword")
    if keyword is not None:
        k = k.where(F.col("keyword") == F.lit(keyword))
    ds = store.table("datasheets").select(F.col("id").alias("_did"), "name")
    return k.join(ds, F.col("datasheet_id") == F.col("_did"), "inner").select(
        "keyword", "datasheet_id", "name", "is_faction_keyword"
    )


def faction_summary(store: Store) -> DataFrame:
    """Per stored faction: its datasheets, stratagems, abilities and weapon profiles.

    Wargear rows are counted per datasheet first (combined map-side), so the join to
    datasheets and the sum per faction see one row per datasheet.
    """
    ds = store.table("datasheets").select("id", "faction_id")
    per_ds = store.table("datasheets_wargear").groupBy("datasheet_id").agg(F.count(F.lit(1)).alias("_w"))
    weapons = per_ds.join(ds, F.col("datasheet_id") == F.col("id"), "inner").select("faction_id", F.col("_w").alias("n"))

    def tally(df: DataFrame, metric: str) -> DataFrame:
        return df.select("faction_id", F.lit(metric).alias("metric"), F.lit(1).cast("bigint").alias("n"))

    parts = [
        tally(ds, "datasheets"),
        tally(store.table("stratagems"), "stratagems"),
        tally(store.table("abilities"), "abilities"),
        weapons.select("faction_id", F.lit("weapon_profiles").alias("metric"), F.col("n").cast("bigint")),
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("faction_id").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("n")).otherwise(0)).alias(m)
          for m in ("datasheets", "stratagems", "abilities", "weapon_profiles")]
    )
    f = store.table("factions").select(F.col("id").alias("faction_id"), "name")
    out = f.join(counts, "faction_id", "left")
    return out.select(
        "faction_id", "name",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ("datasheets", "stratagems", "abilities", "weapon_profiles")],
    )


def table_counts(store: Store, tables: tuple[str, ...] = catalog.CORE_TABLES) -> DataFrame:
    """Exact row count of every stored table, one labelled row each, in one aggregation."""
    tagged = reduce(DataFrame.unionAll, [store.table(t).select(F.lit(t).alias("table_name")) for t in tables])
    counts = tagged.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = store.spark.createDataFrame([(t,) for t in tables], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def latest_version(store: Store) -> DataFrame:
    """The newest stored version as one row; NULL when the marker is empty."""
    return store.table("last_update").agg(F.max("last_update").alias("latest_data_version"))


def newest_marker(store: Store) -> DataFrame:
    """The marker row with the greatest version; no row when the marker is empty."""
    return store.table("last_update").orderBy(F.col("last_update").desc()).limit(1).select("last_update")


def import_summary(store: Store) -> DataFrame:
    """Exact counts of factions, datasheets, stratagems and abilities, and the newest version,
    as one row from one aggregation over the tagged tables."""
    names = ("factions", "datasheets", "stratagems", "abilities")
    parts = [store.table(t).select(F.lit(t).alias("t"), F.lit(None).cast("timestamp_ntz").alias("v")) for t in names]
    parts.append(store.table("last_update").select(F.lit("last_update").alias("t"), F.col("last_update").alias("v")))
    u = reduce(DataFrame.unionAll, parts)
    return u.agg(
        *[F.count_if(F.col("t") == t).cast("bigint").alias(t) for t in names],
        F.max("v").alias("latest_version"),
    )


def datasheet_cards(store: Store) -> DataFrame:
    """One nested card per stored datasheet: faction name, keywords, weapons, abilities,
    stratagem ids and led units.  Each list is built by its own grouped aggregation, then
    joined to the datasheets on id; lists are empty when nothing is stored."""
    ds = store.table("datasheets").select("id", "name", "faction_id")
    f = store.table("factions").select(F.col("id").alias("_fid"), F.col("name").alias("faction"))

    kw = store.table("datasheets_keywords").groupBy(F.col("datasheet_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("keyword", "is_faction_keyword"))).alias("keywords")
    )
    weapons = store.table("datasheets_wargear").groupBy(F.col("datasheet_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("line", "line_in_wargear", *WEAPON_COLUMNS))).alias("weapons")
    )
    ab = store.table("abilities").select(F.col("id").alias("_abid"), F.col("name").alias("_abn"), F.col("description").alias("_abd"))
    da = store.table("datasheets_abilities").join(ab, F.col("ability_id") == F.col("_abid"), "left")
    linked = F.col("ability_id").isNotNull()
    abilities = da.groupBy(F.col("datasheet_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(
            "line", "ability_id",
            F.when(linked, F.col("_abn")).otherwise(F.col("name")).alias("name"),
            F.when(linked, F.col("_abd")).otherwise(F.col("description")).alias("description"),
        ))).alias("abilities")
    )
    strat = store.table("datasheets_stratagems").groupBy(F.col("datasheet_id").alias("id")).agg(
        F.array_sort(F.collect_list("stratagem_id")).alias("stratagem_ids")
    )
    leads = store.table("datasheets_leader").groupBy(F.col("datasheet_id").alias("id")).agg(
        F.array_sort(F.collect_list("attached_datasheet_id")).alias("leads")
    )
    out = ds.join(f, F.col("faction_id") == F.col("_fid"), "left")
    for part in (kw, weapons, abilities, strat, leads):
        out = out.join(part, "id", "left")

    def empty(c: str, t: str):
        return F.coalesce(F.col(c), F.array().cast(t)).alias(c)

    return out.select(
        "id", "name", "faction",
        empty("keywords", "array<struct<keyword:string,is_faction_keyword:boolean>>"),
        empty("weapons", "array<struct<line:int,line_in_wargear:int,name:string,range:string,type:string,"
                         "a:string,bs_ws:string,s:string,ap:string,d:string>>"),
        empty("abilities", "array<struct<line:int,ability_id:string,name:string,description:string>>"),
        empty("stratagem_ids", "array<string>"),
        empty("leads", "array<string>"),
    )


def keyword_variants(store: Store) -> DataFrame:
    """Stored keywords of one datasheet that differ only by letter case or surrounding
    blanks: one row per datasheet and folded keyword with two or more spellings, listing
    the spellings in code-point order."""
    k = store.table("datasheets_keywords").select(
        "datasheet_id", "keyword", F.lower(F.trim(F.col("keyword"))).alias("folded")
    )
    return k.groupBy("datasheet_id", "folded").agg(
        F.array_sort(F.collect_set("keyword")).alias("spellings")
    ).where(F.size("spellings") > 1)


CARD_LISTS = {
    "detachment_abilities": ("abilities", ("id", "name", "description")),
    "enhancements": ("enhancements", ("id", "name", "cost", "description")),
    "stratagems": ("stratagems", ("id", "name", "type", "cp_cost", "phase")),
}


def detachment_cards(store: Store) -> DataFrame:
    """One card per faction and detachment: its abilities, enhancements and stratagems, each in
    order of id.  The three tables are tagged, united and grouped once."""
    parts = []
    for table, (own, fields) in CARD_LISTS.items():
        rows = store.table(table).where("detachment <> ''")
        lists = [(F.struct(*f) if name == own else F.lit(None).cast("struct<" + ",".join(f"{c}:string" for c in f) + ">")).alias(name) for name, f in CARD_LISTS.values()]
        parts.append(rows.select("faction_id", "detachment", *lists))
    names = [name for name, _ in CARD_LISTS.values()]
    cards = reduce(DataFrame.union, parts).groupBy("faction_id", "detachment").agg(*[F.array_sort(F.collect_list(n)).alias(n) for n in names])
    factions = store.table("factions").select(F.col("id").alias("faction_id"), F.col("name").alias("faction"))
    return cards.join(factions, "faction_id", "left").select("faction_id", "detachment", "faction", *names)
