"""Feed audits: what each delivery's files hold, before anything is loaded.

All of these read the landed feed (``feed_files`` plus one table per file) and
aggregate per delivery and file.  Wide per-table aggregations produce small
per-column statistics, which are then stacked and joined to the header names;
no job materializes rows times columns across a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.functions import casts
from feedvault.operators.dedup import keep_last
from feedvault.plans.refresh import file_rows
from feedvault.sources import headers
from feedvault.sources.feed import Feed

SHORTEN_AT = 50  # values longer than this many characters are previewed shortened
SHORT_KEEP = 47  # characters kept before the ellipsis
ELLIPSIS = "..."
PREVIEW_ROWS = 3


def _file_rows_joined(feed: Feed) -> DataFrame:
    return feed.feed_files.join(file_rows(feed), ["snap_id", "file_name"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    )


def check_feed(feed: Feed) -> DataFrame:
    """One report row per delivery and file: availability, raw header names against the
    expected columns, data rows and header width."""
    ff = _file_rows_joined(feed)
    report = headers.header_report(feed.feed_files).select("snap_id", "file_name", "names", "missing", "extra")
    j = ff.join(report, ["snap_id", "file_name"], "left")
    failed = (F.col("http_status") != 200) | F.coalesce(F.col("header") == "", F.lit(False))
    empty = F.array().cast("array<string>")
    missing = F.when(failed, empty).otherwise(F.coalesce("missing", empty))
    extra = F.when(failed, empty).otherwise(F.coalesce("extra", empty))
    state = (
        F.when(failed, F.lit("fail"))
        .when((F.col("rows") == 0) | (F.size(missing) > 0) | (F.size(extra) > 0), F.lit("warning"))
        .otherwise(F.lit("pass"))
    )
    error = F.when(F.col("http_status") != 200, F.lit("unavailable")).when(failed, F.lit("empty file"))
    return j.select(
        "snap_id", "file_name", state.alias("state"), "rows",
        F.when(failed, F.lit(None)).otherwise(F.size("names")).cast("int").alias("columns"),
        missing.alias("missing"), extra.alias("extra"), error.alias("error"),
    )


def audit_verdict(feed: Feed, checked: DataFrame | None = None) -> DataFrame:
    """Per delivery: files tested, passed, failed and warned, rows of passing files, the raw
    version and a verdict ('fail', 'pass with warnings' or 'pass')."""
    checked = checked if checked is not None else check_feed(feed)
    agg = checked.groupBy("snap_id").agg(
        F.count(F.lit(1)).cast("int").alias("files_tested"),
        F.count_if(F.col("state") != "fail").cast("int").alias("passed"),
        F.count_if(F.col("state") == "fail").cast("int").alias("failed"),
        F.count_if(F.col("state") == "warning").cast("int").alias("warned"),
        F.sum(F.when(F.col("state") != "fail", F.col("rows")).otherwise(0)).cast("bigint").alias("rows_passed"),
    )
    m = feed.landed("feed_versions")
    first = m.groupBy("snap_id").agg(F.min_by("last_update", "row_no").alias("version"))
    verdict = (
        F.when(F.col("failed") > 0, F.lit("fail"))
        .when(F.col("warned") > 0, F.lit("pass with warnings"))
        .otherwise(F.lit("pass"))
    )
    return agg.join(first, "snap_id", "left").select(
        "snap_id", "files_tested", "passed", "failed", "warned", "rows_passed", "version", verdict.alias("verdict")
    )


def _landed_columns(s: catalog.TableSpec) -> list[str]:
    return [f.name for f in catalog.landed_schema(s).fields if f.name not in ("snap_id", "row_no")]


def _column_stats(feed: Feed) -> DataFrame:
    """Per delivery, file and landed column: '' fields, NULL fields and the longest value."""
    parts = []
    for s in catalog.SPECS:
        df = feed.landed(s.landed)
        if df is None:
            continue
        cols = _landed_columns(s)
        aggs = []
        for c in cols:
            aggs += [
                F.count_if(F.col(c) == "").alias(f"e_{c}"),
                F.count_if(F.col(c).isNull()).alias(f"n_{c}"),
                F.max(F.length(F.col(c))).alias(f"m_{c}"),
            ]
        wide = df.groupBy("snap_id").agg(*aggs)
        stacked = wide.select(
            "snap_id", F.lit(s.file_name).alias("file_name"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"e_{c}").alias("empty"),
                         F.col(f"n_{c}").alias("nulls"), F.col(f"m_{c}").cast("int").alias("longest"))
                for c in cols
            ])).alias("c"),
        ).select("snap_id", "file_name", "c.*")
        parts.append(stacked)
    return reduce(DataFrame.unionByName, parts)


def profile_files(feed: Feed) -> DataFrame:
    """Per delivery and file: rows, kept columns, '' and NULL fields over those columns, the
    longest value, and 'success', 'warning' (no rows) or 'failure'."""
    ff = _file_rows_joined(feed)
    kept = headers.normalize_headers(feed.feed_files)
    width = kept.groupBy("snap_id", "file_name").agg(F.count(F.lit(1)).cast("int").alias("width"))
    stats = _column_stats(feed).join(kept.select("snap_id", "file_name", "column_name"),
                                     ["snap_id", "file_name", "column_name"], "inner")
    totals = stats.groupBy("snap_id", "file_name").agg(
        F.sum("empty").alias("empty_fields"), F.sum("nulls").alias("null_fields"), F.max("longest").alias("max_length")
    )
    failed = (F.col("http_status") != 200) | F.coalesce(F.col("header") == "", F.lit(False))
    outcome = F.when(failed, F.lit("failure")).when(F.col("rows") == 0, F.lit("warning")).otherwise(F.lit("success"))
    j = ff.join(width, ["snap_id", "file_name"], "left").join(totals, ["snap_id", "file_name"], "left")
    has_rows = F.col("rows") > 0
    return j.select(
        "snap_id", "file_name", "rows",
        F.when(failed, F.lit(None)).otherwise(F.coalesce("width", F.lit(0))).cast("int").alias("columns"),
        F.when(has_rows, F.coalesce("empty_fields", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("empty_fields"),
        F.when(has_rows, F.coalesce("null_fields", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("null_fields"),
        F.when(has_rows, F.col("max_length")).cast("int").alias("max_length"),
        outcome.alias("outcome"),
    )


def shorten(c):
    """A value of more than 50 characters as its first 47 and '...'; NULL stays NULL."""
    return F.when(F.length(c) > SHORTEN_AT, F.concat(F.substring(c, 1, SHORT_KEEP), F.lit(ELLIPSIS))).otherwise(c)


def preview_rows(feed: Feed) -> DataFrame:
    """The first three rows of every delivered file with rows, one output row per kept column.

    The top three per delivery come from a row_number filter, which Spark plans as a
    group limit applied before the shuffle.
    """
    parts = []
    first = Window.partitionBy("snap_id").orderBy("row_no")
    for s in catalog.SPECS:
        df = feed.landed(s.landed)
        if df is None:
            continue
        cols = _landed_columns(s)
        top = df.withColumn("row_rank", F.row_number().over(first)).where(F.col("row_rank") <= PREVIEW_ROWS)
        parts.append(top.select(
            "snap_id", F.lit(s.file_name).alias("file_name"), F.col("row_rank").cast("int"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("c"),
        ).select("snap_id", "file_name", "row_rank", "c.column_name", "c.value"))
    values = reduce(DataFrame.unionByName, parts)
    kept = headers.normalize_headers(feed.feed_files).select("snap_id", "file_name", "column_name", "position")
    return values.join(kept, ["snap_id", "file_name", "column_name"], "inner").select(
        "snap_id", "file_name", "row_rank", "position", "column_name", shorten(F.col("value")).alias("value")
    )


QUALITY_METRICS = (
    "repeated_datasheet_ids", "empty_faction_ids", "odd_booleans", "short_datasheet_rows",
    "orphan_child_rows", "bad_line_numbers", "unknown_ability_refs",
)


def _leader_end(feed: Feed) -> DataFrame:
    """Leader rows with their leading datasheet, read through the alias when the header uses it."""
    leaders = feed.landed("datasheet_leaders")
    uses_alias = headers.normalize_headers(feed.feed_files).where(
        (F.col("file_name") == "Datasheets_leader.csv") & (F.col("column_name") == "leader_id")
    ).select("snap_id", F.lit(True).alias("_alias")).distinct()
    j = leaders.join(uses_alias, "snap_id", "left")
    return j.select("snap_id", F.when(F.col("_alias"), F.col("leader_id")).otherwise(F.col("datasheet_id")).alias("datasheet_id"))


def snapshot_quality(feed: Feed) -> DataFrame:
    """Per delivery and metric over the raw rows: repeats, empty keys, odd booleans, short
    rows, orphan child rows, bad line numbers and unknown ability references."""
    ds = feed.landed("datasheets")
    ds_cols = list(catalog.BY_NAME["datasheets"].feed_columns)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ds_cols])
    ids = ds.select("snap_id", F.col("id").alias("_id")).distinct()

    def odd(c):
        return F.col(c).isNotNull() & ~F.col(c).isin("true", "false")

    parts = [
        ds.groupBy("snap_id").agg(
            (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_datasheet_ids"),
            F.count_if(F.col("faction_id") == "").alias("empty_faction_ids"),
            F.count_if(odd("virtual")).alias("odd_booleans"),
            F.count_if(any_null).alias("short_datasheet_rows"),
        ),
        feed.landed("datasheet_keywords").groupBy("snap_id").agg(F.count_if(odd("is_faction_keyword")).alias("odd_booleans")),
        feed.landed("datasheet_wargear").groupBy("snap_id").agg(
            F.count_if(~(casts.int_text(F.col("line")) & casts.int_text(F.col("line_in_wargear")))).alias("bad_line_numbers")
        ),
    ]
    children = [feed.landed(t).select("snap_id", "datasheet_id") for t in
                ("datasheet_abilities", "datasheet_keywords", "datasheet_wargear", "datasheet_stratagems")]
    children.append(_leader_end(feed))
    child_ids = reduce(DataFrame.unionAll, children).groupBy("snap_id", "datasheet_id").agg(F.count(F.lit(1)).alias("_n"))
    orphans = child_ids.join(ids, (child_ids.snap_id == ids.snap_id) & (F.col("datasheet_id") == F.col("_id")), "left_anti")
    parts.append(orphans.groupBy("snap_id").agg(F.sum("_n").alias("orphan_child_rows")))
    ab_ids = feed.landed("abilities").select("snap_id", F.col("id").alias("_aid")).distinct()
    refs = feed.landed("datasheet_abilities").where(F.col("ability_id").isNotNull() & (F.col("ability_id") != ""))
    refs = refs.groupBy("snap_id", "ability_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = refs.join(ab_ids, (refs.snap_id == ab_ids.snap_id) & (F.col("ability_id") == F.col("_aid")), "left_anti")
    parts.append(unknown.groupBy("snap_id").agg(F.sum("_n").alias("unknown_ability_refs")))

    stacked = []
    for p in parts:
        metrics = [c for c in p.columns if c != "snap_id"]
        stacked.append(p.select("snap_id", F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics
        ])).alias("m")).select("snap_id", "m.*"))
    deliveries = feed.feed_files.select("snap_id").distinct()
    zeros = deliveries.select("snap_id", F.explode(F.array(*[F.lit(m) for m in QUALITY_METRICS])).alias("metric"),
                              F.lit(0).cast("bigint").alias("value"))
    return reduce(DataFrame.unionByName, [zeros, *stacked]).groupBy("snap_id", "metric").agg(
        F.sum("value").cast("bigint").alias("value")
    )


def orphan_keys_not_in(feed: Feed) -> DataFrame:
    """Per delivery with datasheets rows, distinct raw faction ids absent from that delivery's
    faction ids under NOT IN rules: a NULL faction id is never returned, and a delivery whose
    faction ids include NULL returns nothing."""
    ds = feed.landed("datasheets").where(F.col("faction_id").isNotNull()).select("snap_id", "faction_id").distinct()
    f = feed.landed("factions")
    fid = f.where(F.col("id").isNotNull()).select(F.col("snap_id").alias("_s"), F.col("id").alias("_fid")).distinct()
    has_null = f.groupBy(F.col("snap_id").alias("_ns")).agg(F.max(F.col("id").isNull()).alias("_has_null"))
    missing = ds.join(fid, (F.col("snap_id") == F.col("_s")) & (F.col("faction_id") == F.col("_fid")), "left_anti")
    j = missing.join(has_null, F.col("snap_id") == F.col("_ns"), "left")
    return j.where(~F.coalesce(F.col("_has_null"), F.lit(False))).select("snap_id", "faction_id")


def orphan_count_not_exists(feed: Feed) -> DataFrame:
    """Per delivery with datasheets rows, the rows whose raw faction id has no faction row of the
    same delivery under NOT EXISTS rules: a NULL faction id matches nothing and counts."""
    ds = feed.landed("datasheets").groupBy("snap_id", "faction_id").agg(F.count(F.lit(1)).alias("_n"))
    fid = feed.landed("factions").select(F.col("snap_id").alias("_s"), F.col("id").alias("_fid"), F.lit(True).alias("_hit")).distinct()
    j = ds.join(fid, (F.col("snap_id") == F.col("_s")) & (F.col("faction_id") == F.col("_fid")), "left")
    return j.groupBy("snap_id").agg(
        F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("orphaned_datasheets")
    )


def _distinct_raw(feed: Feed, sources: list[tuple[str, str, str]]) -> DataFrame:
    parts = [feed.landed(t).select(F.lit(label).alias("column_name"), F.col(c).alias("raw")) for label, t, c in sources]
    return reduce(DataFrame.unionAll, parts).distinct()


def cast_boolean_columns(feed: Feed) -> DataFrame:
    """Distinct raw boolean texts with their typed value."""
    raw = _distinct_raw(feed, [("virtual", "datasheets", "virtual"),
                               ("is_faction_keyword", "datasheet_keywords", "is_faction_keyword")])
    return raw.select("column_name", "raw", casts.to_bool(F.col("raw")).alias("value"))


def cast_int_columns(feed: Feed) -> DataFrame:
    """Distinct raw integer texts with their value and whether it fits 32 bits (NULL when the
    text is no integer, or one too long for 64 bits)."""
    raw = _distinct_raw(feed, [("wargear.line", "datasheet_wargear", "line"),
                               ("wargear.line_in_wargear", "datasheet_wargear", "line_in_wargear"),
                               ("abilities.line", "datasheet_abilities", "line")])
    r = F.col("raw")
    value = casts.int_value(r)
    return raw.select("column_name", "raw", value.alias("value"), F.when(value.isNotNull(), casts.int_fits(r)).alias("fits"))


def cast_date_columns(feed: Feed) -> DataFrame:
    """Distinct raw errata dates with their date and whether they are an impossible date."""
    raw = feed.landed("rulebooks").select(F.col("errata_date").alias("raw")).distinct()
    r = F.col("raw")
    return raw.select("raw", casts.to_date_dmy(r).alias("value"), casts.impossible_date(r).alias("violation"))


def cast_version_timestamp(feed: Feed) -> DataFrame:
    """Distinct raw version markers with their wall-clock timestamp."""
    raw = feed.landed("feed_versions").select(F.col("last_update").alias("raw")).distinct()
    return raw.select("raw", casts.to_version(F.col("raw")).alias("value"))


def dedup_keep_last(feed: Feed) -> DataFrame:
    """The last datasheets row in file order for each id within each delivery."""
    ds = feed.landed("datasheets")
    return keep_last(ds, ["snap_id", "id"], "row_no").select(ds.columns)


def dedup_keep_last_composite(feed: Feed) -> DataFrame:
    """The last keywords row in file order for each (datasheet, keyword) within each delivery."""
    kw = feed.landed("datasheet_keywords")
    return keep_last(kw, ["snap_id", "datasheet_id", "keyword"], "row_no").select(kw.columns)


def upsert_rows(feed: Feed, a: int = 1, b: int = 2) -> DataFrame:
    """Merge delivery ``b``'s last row per datasheet id into delivery ``a``'s: new ids are
    inserted, matching ids take ``b``'s values in every column (NULL included), the rest stay."""
    ds = feed.landed("datasheets")
    cols = list(catalog.BY_NAME["datasheets"].feed_columns)

    def last_of(k: int, tag: str) -> DataFrame:
        rows = keep_last(ds.where(F.col("snap_id") == F.lit(k)), ["id"], "row_no")
        return rows.select(*[F.col(c).alias(f"{tag}_{c}") for c in cols], F.lit(True).alias(f"{tag}_hit"))

    j = last_of(a, "_o").join(last_of(b, "_n"), F.col("_o_id") == F.col("_n_id"), "full_outer")
    new = F.col("_n_hit").isNotNull()
    return j.select(
        F.when(new, F.col("_n_id")).otherwise(F.col("_o_id")).alias("id"),
        F.when(new, F.lit("B")).otherwise(F.lit("A")).alias("source"),
        *[F.when(new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in cols if c != "id"],
    )
