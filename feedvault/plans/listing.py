"""Load landed-style parent rows into a fresh store and list datasheets by faction.

For feeds that arrive as DataFrames rather than files: the rows are bound to a
one-delivery feed, loaded exactly as the refresh loads factions, source and
datasheets (key defaults, boolean flag, keep-last, upsert, checks), published,
and then queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.plans import lookups
from feedvault.plans import refresh as rf
from feedvault.plans import store as st
from feedvault.sources.feed import Feed

def feed_of_frames(spark: SparkSession, frames: dict[str, DataFrame], snap_id: int = 1,
                   headers: dict[str, str] | None = None) -> Feed:
    """A one-delivery feed over landed-style frames keyed by stored table name; each frame
    has ``row_no`` and the file's columns as strings.  ``headers`` gives a file's raw header
    line where it differs from the expected one (aliases, padding)."""
    headers = headers or {}
    tables, files = {}, []
    for name, df in frames.items():
        s = catalog.spec(name)
        tables[s.landed] = df.select(
            F.lit(snap_id).cast("bigint").alias("snap_id"), F.col("row_no").cast("bigint"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c)
              for c in [f.name for f in catalog.landed_schema(s).fields] if c not in ("snap_id", "row_no")],
        )
        files.append((snap_id, s.file_name, 200, headers.get(name, "|".join(s.feed_columns))))
    tables["feed_files"] = spark.createDataFrame(files, catalog.FEED_FILES_SCHEMA)
    return Feed(spark, "", _tables=tables)


def load_frames(spark: SparkSession, frames: dict[str, DataFrame], root: str,
                headers: dict[str, str] | None = None, run_ts=None) -> st.Store:
    """Load landed-style frames as one delivery into a new store at ``root`` holding exactly
    those tables, with the refresh's loaders and checks; raise if the checks fail or a frame
    was not loaded."""
    feed = feed_of_frames(spark, frames, headers=headers)
    names = tuple(t for t in catalog.BY_NAME if t in frames)
    store = st.create_store(spark, root, tables=names)
    delivered = {catalog.spec(n).file_name for n in frames}
    plan = rf.Plan([1], {1: delivered}, {1: None}, {1: run_ts}, {1: run_ts})
    folder, published = rf.stage_and_publish(feed, plan, 1, store, root)
    if published is None:
        raise ValueError(f"the rows break the stored tables' constraints; see {folder}/_violations")
    unloaded = [n for n in names if published.paths[n] == store.paths[n]]
    if unloaded:
        raise ValueError(f"not loaded: {', '.join(unloaded)}")
    return published


def faction_listing(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> DataFrame:
    """Load ``frames`` (factions, source, datasheets) into a new store at ``root`` and list
    each faction's datasheets with their name rank."""
    return lookups.datasheets_by_faction(load_frames(spark, frames, root))
