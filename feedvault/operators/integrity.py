"""Constraint checks over the rows a delivery would write.

Plain Parquet tables enforce neither keys, NOT NULL, references nor column
limits, so each constraint is a query returning its violations:

* primary key: key values held by more than one candidate row;
* not null: NULLs in required columns ('' passes);
* foreign keys: non-NULL references with no parent after the delivery;
* domains: strings over their limit ignoring trailing blanks, integer texts
  beyond 32 bits, impossible errata dates, unparsable version markers.

A store is only ever published after these come back empty, so checking the
delivery's candidate rows is the same as checking the whole next store:
parents are never deleted and untouched rows were valid before.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvault import catalog
from feedvault.functions import casts
from feedvault.plans.loaders import DeliveryLoad, raw_name

PK_SCHEMA = "snap_id bigint, table_name string, key_values array<string>, occurrences bigint"
FK_SCHEMA = "snap_id bigint, table_name string, column_name string, parent_table string, value string, rows bigint"


def _lit_snap(load: DeliveryLoad) -> Column:
    return F.lit(load.snap_id).cast("bigint").alias("snap_id")


def primary_key_violations(load: DeliveryLoad) -> DataFrame:
    """Key values held by more than one candidate row, over all tables in one aggregation.

    Keys are compared as text arrays (an int's decimal text is exact), so every table's
    keys share one shuffle; NULL key parts are left to the not-null check.
    """
    parts = []
    for name, t in load.tables.items():
        s = t.spec
        if s.kind == "marker":
            continue  # equal versions merge into one stored row
        present, projected = _key_columns(name)
        parts.append(t.candidates.where(present).select(*projected))
    if not parts:
        return load.before.spark.createDataFrame([], PK_SCHEMA)
    keys = reduce(DataFrame.unionAll, parts)
    g = keys.groupBy("table_name", "key_values").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    return g.select(_lit_snap(load), "table_name", "key_values", "occurrences")


@lru_cache(maxsize=None)
def _key_columns(table: str) -> tuple[Column, tuple[Column, ...]]:
    """(all key parts present, (table name, key parts as text)) for a table; built once."""
    key = catalog.spec(table).key
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return present, (F.lit(table).alias("table_name"), F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"))


@lru_cache(maxsize=None)
def row_problems(table: str) -> Column:
    """The non-NULL problems of a candidate row as an array; built once per table, since the
    expression depends only on the table's spec."""
    return F.filter(F.array(*_problem_items(catalog.spec(table))), lambda x: x["problem"].isNotNull())


@lru_cache(maxsize=None)
def has_problem(table: str) -> Column:
    """Whether a candidate row has any problem; far cheaper than listing a sound row's."""
    return reduce(Column.__or__, [item["problem"].isNotNull() for item in _problem_items(catalog.spec(table))])


def _problem_items(s: catalog.TableSpec) -> list[Column]:
    """(check, column, raw value, problem) structs for every checked column of a candidate row;
    ``problem`` is NULL where the value is fine."""
    items = []
    for c in s.columns:
        if c.required or c.name in s.key:
            missing = F.col(c.name).isNull()
            if c.dtype == "int":  # an integer too large to hold is a domain problem, not a NULL
                missing &= ~F.coalesce(casts.int_text(F.col(raw_name(c.name))), F.lit(False))
            items.append(("not null", c.name, F.lit(None).cast("string"), F.when(missing, F.lit("null"))))
    for c in s.columns:
        if c.dtype == "string" and c.max_length is not None:
            v = F.col(c.name)
            bad = (F.length(v) > c.max_length) & (F.length(F.rtrim(v)) > c.max_length)
            items.append(("domain", c.name, v, F.when(bad, F.lit("too long"))))
        elif c.dtype == "int":
            r = F.col(raw_name(c.name))
            held = F.coalesce(F.col(c.name).between(casts.INT32_MIN, casts.INT32_MAX), F.lit(False))
            bad = ~held & casts.int_text(r) & ~casts.int_fits(r)
            items.append(("domain", c.name, r, F.when(bad, F.lit("beyond 32 bits"))))
        elif c.dtype == "date":
            r = F.col(raw_name(c.name))
            items.append(("domain", c.name, r, F.when(casts.impossible_date(r), F.lit("impossible date"))))
        elif c.dtype == "timestamp_ntz":
            r = F.col(raw_name(c.name))
            items.append(("domain", c.name, r, F.when(casts.to_version(r).isNull(), F.lit("bad version"))))
    return [
        F.struct(F.lit(k).alias("check"), F.lit(n).alias("column_name"), v.alias("value"), p.alias("problem"))
        for k, n, v, p in items
    ]


def column_violations(load: DeliveryLoad) -> DataFrame:
    """NULLs in required columns and values outside their domain, over all tables in one
    aggregation: (snap_id, check, table_name, column_name, value, problem, rows)."""
    parts = []
    for name, t in load.tables.items():
        faulty = t.candidates.where(has_problem(name))
        parts.append(faulty.select(F.lit(name).alias("table_name"), F.explode(row_problems(name)).alias("p")))
    schema = "snap_id bigint, check string, table_name string, column_name string, value string, problem string, rows bigint"
    if not parts:
        return load.before.spark.createDataFrame([], schema)
    flagged = reduce(DataFrame.unionAll, parts)
    return flagged.groupBy("table_name", "p.check", "p.column_name", "p.value", "p.problem").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(_lit_snap(load), "check", "table_name", "column_name", "value", "problem", "rows")


def foreign_key_violations(load: DeliveryLoad, include_filtered: bool = False) -> DataFrame:
    """Non-NULL references with no parent, over every relationship in one grouping.

    References and the parents' ids are counted together per parent table and value (with a
    map-side combine, so a datasheet holding a large share of the rows becomes one row).  The
    loader's filtered references hold by construction and are skipped unless ``include_filtered``.
    """
    relations = [(name, fk) for name, t in load.tables.items() for fk in t.spec.foreign_keys if include_filtered or not fk.filtered]
    if not relations:
        return load.before.spark.createDataFrame([], FK_SCHEMA)
    refs = [load.tables[name].candidates.where(F.col(fk.column).isNotNull()).select(
        F.lit(fk.parent).alias("parent_table"), F.col(fk.column).alias("value"), F.lit(i).alias("relation"),
    ) for i, (name, fk) in enumerate(relations)]
    ids = [load.listed_ids(p).select(F.lit(p).alias("parent_table"), F.col("id").alias("value"), F.lit(-1).alias("relation"))
           for p in sorted({fk.parent for _, fk in relations})]
    counts = [F.count_if(F.col("relation") == i).alias(f"rows{i}") for i in range(len(relations))]
    counted = reduce(DataFrame.unionAll, refs + ids).groupBy("parent_table", "value").agg(F.count_if(F.col("relation") == -1).alias("stored"), *counts)
    broken = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(fk.column).alias("column_name"), F.col(f"rows{i}").alias("rows"))
                       for i, (name, fk) in enumerate(relations)])
    missing = counted.where("stored = 0").select("parent_table", "value", F.explode(F.filter(broken, lambda r: r["rows"] > 0)).alias("r"))
    return missing.select(_lit_snap(load), "r.table_name", "r.column_name", "parent_table", "value", "r.rows")


VIOLATION_SCHEMA = (
    "snap_id bigint, check string, table_name string, column_name string, parent_table string, "
    "key_values array<string>, value string, problem string, rows bigint"
)
_VIOLATION_COLUMNS = [f.split()[0] for f in VIOLATION_SCHEMA.split(", ")]
_VIOLATION_TYPES = dict(f.split() for f in VIOLATION_SCHEMA.split(", "))


def _unify(df: DataFrame, check: str, rename: dict[str, str] | None = None) -> DataFrame:
    return df.select(*_unified_columns(tuple(df.columns), check, tuple(sorted((rename or {}).items()))))


@lru_cache(maxsize=None)
def _unified_columns(columns: tuple[str, ...], check: str, rename: tuple[tuple[str, str], ...]) -> tuple[Column, ...]:
    """The violation schema's columns from a check's own columns; built once per shape."""
    names = dict(rename)
    cols = {names.get(c, c): F.col(c) for c in columns}
    if check:
        cols["check"] = F.lit(check)
    return tuple((cols[c] if c in cols else F.lit(None)).cast(_VIOLATION_TYPES[c]).alias(c) for c in _VIOLATION_COLUMNS)


def violations(load: DeliveryLoad) -> DataFrame:
    """Every violation of the delivery's candidate rows in one frame: three shuffles in all
    (keys, column values, references), written by one Spark job."""
    cv = column_violations(load)
    cv = cv.select(*_unified_columns(tuple(cv.columns), "", ()))
    return reduce(DataFrame.unionByName, [
        _unify(primary_key_violations(load), "primary key", {"occurrences": "rows"}),
        cv,
        _unify(foreign_key_violations(load), "foreign key"),
    ])


def check_primary_key(found: DataFrame) -> DataFrame:
    """Repeated primary keys, from a frame of violations."""
    return found.where(F.col("check") == "primary key").select(
        "snap_id", "table_name", "key_values", F.col("rows").alias("occurrences")
    )


def check_not_null(found: DataFrame) -> DataFrame:
    """NULLs in required columns, from a frame of violations."""
    return found.where(F.col("check") == "not null").select(
        "snap_id", "table_name", "column_name", F.col("rows").alias("null_rows")
    )


def check_foreign_keys(found: DataFrame) -> DataFrame:
    """References without a parent, from a frame of violations."""
    return found.where(F.col("check") == "foreign key").select(
        "snap_id", "table_name", "column_name", "parent_table", "value", "rows"
    )


def check_domains(found: DataFrame) -> DataFrame:
    """Values outside their column's domain, from a frame of violations."""
    return found.where(F.col("check") == "domain").select(
        "snap_id", "table_name", "column_name", "value", "problem", "rows"
    )
