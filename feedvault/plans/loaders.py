"""Generic table loaders: the rows one delivery would write, relative to a store state.

Every input row of a delivered file is *tagged*: it is either written (its
``reason`` is NULL) or dropped for the first reason that applies:

``orphan datasheet``  its datasheet is not stored (after this delivery's datasheets)
``null line``         a wargear line number is not an integer text
``unknown ability``   a non-NULL ability reference is not a stored ability
``unknown attached``  a leader link's attached end is not a stored datasheet
``superseded``        a later row in file order has the same keep-last key

The written rows (*candidates*) keep wide typed values plus the raw text of
converted columns, so the same frame serves the merge, the constraint checks,
the load counts and the quarantine of dropped rows.

* marker: every row parsed, merged by value;
* parent: defaults, aliases, conversions, keep-last per key, then an upsert;
* child: replace scope (delivered datasheet ids that are stored, taken before
  any other filter), reference filters, keep-last where the table has a
  keep-last key, then the scope's stored rows are replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.catalog import TableSpec
from feedvault.functions import casts
from feedvault.operators.merge import packed, replace_children, upsert, with_key
from feedvault.plans.store import Store
from feedvault.session import written_copy
from feedvault.sources.feed import Feed

def raw_name(c: str) -> str:
    return f"_raw_{c}"


def ts_literal(ts: datetime | None) -> Column:
    if ts is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def prepare(s: TableSpec, rows: DataFrame, header_names: list[str]) -> DataFrame:
    """Bind feed columns to stored names and convert them; keep raw text of typed columns."""
    aliases = tuple(sorted(a for a in s.aliases if a in header_names))
    return rows.select(*_prepared_columns(s.name, aliases))


@lru_cache(maxsize=None)
def _prepared_columns(table: str, aliases: tuple[str, ...]) -> tuple[Column, ...]:
    """The typed columns of a table's rows, given which header aliases the file uses; built
    once per (table, aliases), as the expressions do not depend on the rows."""
    s = catalog.spec(table)
    source = {c.name: c.name for c in s.columns}
    for feed_name, stored in s.lower_case.items():
        source[stored] = feed_name
    for alias in aliases:
        source[s.aliases[alias]] = alias
    out = [F.col("snap_id"), F.col("row_no")]
    raws = []
    for c in s.columns:
        v = F.col(source[c.name])
        if c.name in s.defaults:
            v = F.when(v == "", F.lit(s.defaults[c.name])).otherwise(v)
        if c.name in s.empty_to_null:
            v = F.nullif(v, F.lit(""))
        if c.dtype == "boolean":
            v = casts.to_bool(v)
        elif c.dtype == "int":
            raws.append(F.col(source[c.name]).alias(raw_name(c.name)))
            v = casts.int_value(v)
        elif c.dtype == "date":
            raws.append(F.col(source[c.name]).alias(raw_name(c.name)))
            v = casts.to_date_dmy(v)
        elif c.dtype == "timestamp_ntz":
            raws.append(F.col(source[c.name]).alias(raw_name(c.name)))
            v = casts.to_version(v)
        out.append(v.alias(c.name))
    return tuple(out + raws)


def keep_last_row(df: DataFrame, key: tuple[str, ...], eligible: Column, label: str = "superseded") -> DataFrame:
    """Tag ``label`` on each eligible row that a later eligible row with the same key follows.

    Such rows are found from keys and row numbers alone (NULL key parts group together) and written
    first.  Mostly they are few, and then Spark tags the whole rows without shuffling them.
    """
    cols = ["snap_id", *key]
    rows = df.where(eligible).select("row_no", *cols)
    last = rows.groupBy(*cols).agg(F.max("row_no").alias("_last_row_no"))
    last = last.select(*[F.col(c).alias(f"_k_{c}") for c in cols], "_last_row_no")
    earlier = rows.join(last.hint("merge"), [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols]).where("row_no < _last_row_no")
    earlier = written_copy(earlier.groupBy(F.col("row_no").alias("_row_no")).agg(F.collect_set(F.struct(*cols)).alias("_keys")), "superseded")
    j = df.join(earlier, F.col("row_no") == F.col("_row_no"), "left")
    followed = F.exists("_keys", lambda k: k.eqNullSafe(F.struct(*cols)))
    return j.withColumn("reason", F.coalesce(F.col("reason"), F.when(eligible & followed, F.lit(label)))).drop("_row_no", "_keys")


@dataclass
class TableLoad:
    spec: TableSpec
    tagged: DataFrame  # every input row with its reason (NULL when written)
    scope: DataFrame | None = None  # children: datasheet ids whose stored rows are replaced
    path: str | None = None  # where the tagged rows were written

    @property
    def candidates(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull())


@dataclass
class DeliveryLoad:
    """What one delivery would write into the store ``before`` it, run at ``run_ts``."""

    snap_id: int
    run_ts: datetime | None
    before: Store
    tables: dict[str, TableLoad] = field(default_factory=dict)

    def parent_ids(self, name: str) -> DataFrame:
        """Ids of a parent table after this delivery's load of it: stored ones and new ones."""
        ids = self.listed_ids(name)
        return ids.distinct() if name in self.tables else ids

    def listed_ids(self, name: str) -> DataFrame:
        """The same ids, but those that are stored and delivered again stand there twice."""
        ids = self.before.table(name).select("id")
        if name in self.tables:
            ids = ids.unionByName(self.tables[name].candidates.select("id").where(F.col("id").isNotNull()))
        return ids

    def after(self, name: str) -> DataFrame:
        """The table's state after this delivery's load (stored columns)."""
        s = catalog.spec(name)
        stored = self.before.table(name)
        if name not in self.tables:
            return stored
        load = self.tables[name]
        new = load.candidates.select(*s.column_names)
        ts = ts_literal(self.run_ts)
        if s.kind == "child":
            return replace_children(stored, load.scope, new.withColumn("date_imported", ts))
        if s.kind == "marker":
            new = new.distinct()
        return upsert(stored, new, s.key, s.column_names, ts)


def _load_parent(s: TableSpec, p: DataFrame) -> TableLoad:
    p = p.withColumn("reason", F.lit(None).cast("string"))
    if s.dedup_key:
        p = keep_last_row(p, s.dedup_key, F.lit(True))
    return TableLoad(s, p)


def missing_parents(prepared: dict[str, DataFrame], load: DeliveryLoad) -> DataFrame:
    """References of the prepared child rows that their loaders filter and that have no parent row, packed
    by parent table.  They are found for all tables at once, by one grouping of references and parents."""
    refs = [(fk, p) for name, p in prepared.items() for fk in catalog.spec(name).foreign_keys if fk.filtered]
    found = [p.select(F.lit(fk.parent).alias("parent"), F.col(fk.column).alias("id"), F.lit(False).alias("stored")) for fk, p in refs]
    ids = [load.listed_ids(p).where("id is not null").select(F.lit(p).alias("parent"), "id", F.lit(True).alias("stored")) for p in sorted({fk.parent for fk, _ in refs})]
    both = reduce(DataFrame.unionAll, found + ids).groupBy("parent", "id").agg(F.max("stored").alias("stored"))
    return packed(both.where("not stored").drop("stored"), ["id"], "parent")


def _load_child(s: TableSpec, p: DataFrame, absent: DataFrame) -> TableLoad:
    p = with_key(p, ["datasheet_id"], absent.where(F.col("parent") == "datasheets"), "_no_ds")
    ds_ok = F.col("_no_ds").isNull()
    scope = p.where(ds_ok).select("datasheet_id").distinct()
    reason = F.when(~ds_ok, F.lit("orphan datasheet"))
    if s.drop_null_int:
        bad = None
        for c in s.typed("int"):
            b = ~casts.int_text(F.col(raw_name(c)))
            bad = b if bad is None else (bad | b)
        reason = reason.when(bad, F.lit("null line"))
    for fk in s.foreign_keys:
        if not fk.filtered or fk.column == "datasheet_id":
            continue
        p = with_key(p, [fk.column], absent.where(F.col("parent") == fk.parent), f"_no_{fk.column}")
        missing = F.col(f"_no_{fk.column}").isNotNull()
        if fk.nullable:
            missing &= F.col(fk.column).isNotNull()
        label = "unknown ability" if fk.parent == "abilities" else "unknown attached"
        reason = reason.when(missing, F.lit(label))
    p = p.withColumn("reason", reason)
    if s.dedup_key:
        p = keep_last_row(p, s.dedup_key, F.col("reason").isNull())
    keep = ["snap_id", "row_no", *s.column_names, *[raw_name(c) for c in s.typed("int")], "reason"]
    return TableLoad(s, p.select(*keep, ds_ok.alias("_in_scope")), scope)


def stage_frames(frames: dict[str, DataFrame], folder: str | None) -> dict[str, DataFrame]:
    """Write each frame once to ``folder/<name>`` (in parallel) and read it back.

    Staging cuts the lineage: checks, counts, the quarantine and the publish step all
    read the written rows instead of recomputing scans, joins and windows.
    """
    if folder is None or not frames:
        return frames
    spark = next(iter(frames.values())).sparkSession

    def write(item):
        name, df = item
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return name, spark.read.schema(df.schema).parquet(path)

    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return dict(pool.map(write, frames.items()))


def worth_staging(s: TableSpec) -> bool:
    """Whether a table's tagged rows are worth writing once: they involve a shuffle (keep-last
    or reference filters).  A plain projection of the scan is cheaper to recompute."""
    return s.kind == "child" or s.dedup_key is not None


def _build(feed: Feed, snap_id: int, stored: set[str], delivered: set[str], tables: tuple[str, ...],
           children: bool, load: DeliveryLoad | None, stage: str | None) -> dict[str, TableLoad]:
    prepared = {}
    for s in map(catalog.spec, tables):
        rows = feed.rows(s, snap_id) if (s.kind == "child") == children and s.file_name in delivered else None
        if rows is not None:
            prepared[s.name] = prepare(s, rows, feed.header_names(snap_id, s.file_name))
    absent = missing_parents(prepared, load) if children and prepared else None

    def plan(name: str) -> TableLoad:
        s = catalog.spec(name)
        return _load_child(s, prepared[name], absent) if children else _load_parent(s, prepared[name])

    with ThreadPoolExecutor(max_workers=max(1, len(prepared))) as pool:
        built = dict(zip(prepared, pool.map(plan, prepared)))
    staged = stage_frames({n: t.tagged for n, t in built.items() if worth_staging(t.spec)}, stage)
    for name, t in built.items():
        t.tagged = staged.get(name, t.tagged)
        t.path = f"{stage}/{name}" if stage is not None and name in staged else None
        if t.scope is not None and stage is not None:
            t.scope = t.tagged.where(F.col("_in_scope")).select("datasheet_id").distinct()
    return built


def load_parents(
    feed: Feed,
    snap_id: int,
    stored: set[str],
    delivered: set[str],
    tables: tuple[str, ...] = tuple(catalog.BY_NAME),
    stage: str | None = None,
) -> dict[str, TableLoad]:
    """The parent tables' loads of one delivery.  They depend on the delivery's rows only,
    not on the store, so they can be staged ahead of the delivery's turn."""
    return _build(feed, snap_id, stored, delivered, tables, False, None, stage)


def load_delivery(
    feed: Feed,
    snap_id: int,
    before: Store,
    run_ts: datetime | None,
    delivered: set[str],
    tables: tuple[str, ...] = tuple(catalog.BY_NAME),
    stage: str | None = None,
    parents: dict[str, TableLoad] | None = None,
) -> DeliveryLoad:
    """Plan the load of one delivery into ``before``: only files in ``delivered`` (file names
    with rows in this delivery) are loaded; other tables stay as stored.

    With ``stage`` (a fresh folder) the tagged rows of every table are written there, parents
    first, so that the children are filtered against the staged parents.  ``parents`` are
    parent loads already staged in that folder by ``load_parents``.
    """
    load = DeliveryLoad(snap_id, run_ts, before)
    stored = set(before.paths)
    if parents is None:
        parents = load_parents(feed, snap_id, stored, delivered, tables, stage)
    load.tables.update(parents)
    load.tables.update(_build(feed, snap_id, stored, delivered, tables, True, load, stage))
    return load
