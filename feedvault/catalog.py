"""Declarative specs of the stored tables and of the feed files that fill them.

A spec says everything a generic loader needs: the stored schema (types, string
length limits, required columns, primary key), the feed file and landed table
it comes from, header aliases, lower-cased statistic names, key defaults,
typed conversions, the keep-last key and the foreign keys, with a flag for
the references the loader filters rather than enforces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TEXT = None  # no length limit

# Catch-all faction and default rulebook, used when a feed row leaves the key empty.
DEFAULT_FACTION = "UN"
DEFAULT_SOURCE = "000000012"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str  # 'string', 'int', 'boolean', 'date' or 'timestamp_ntz'
    max_length: int | None = TEXT
    required: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    filtered: bool = False  # the loader drops rows that break it instead of failing
    nullable: bool = False  # a filtered reference that may be NULL (kept) rather than required


@dataclass(frozen=True)
class TableSpec:
    name: str  # stored name
    file_name: str  # feed file
    landed: str  # landed table holding the parsed file
    kind: str  # 'marker', 'parent' or 'child'
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    # Feed column names as the file header lists them (aliases excluded).
    feed_columns: tuple[str, ...]
    aliases: dict[str, str] = field(default_factory=dict)  # header alias -> column it replaces
    lower_case: dict[str, str] = field(default_factory=dict)  # feed name -> stored name
    defaults: dict[str, str] = field(default_factory=dict)  # '' -> default value
    empty_to_null: tuple[str, ...] = ()
    dedup_key: tuple[str, ...] | None = None  # keep the last row by file order per key
    foreign_keys: tuple[ForeignKey, ...] = ()
    drop_null_int: bool = False  # rows whose integer key columns do not parse are dropped

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def stored_columns(self) -> list[str]:
        return self.column_names + ["date_imported"]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def typed(self, dtype: str) -> list[str]:
        return [c.name for c in self.columns if c.dtype == dtype]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required or c.name in self.key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, _SPARK_TYPES[c.dtype]) for c in self.columns]
            + [T.StructField("date_imported", T.TimestampNTZType())]
        )

    def feed_to_stored(self, feed_name: str) -> str:
        return self.lower_case.get(feed_name, feed_name)


_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _s(name, n=TEXT, req=False):
    return Column(name, "string", n, req)


def _spec(name, file_name, landed, kind, cols, key, **kw):
    feed_columns = kw.pop("feed_columns", None)
    lower_case = kw.get("lower_case", {})
    if feed_columns is None:
        inverse = {v: k for k, v in lower_case.items()}
        feed_columns = tuple(inverse.get(c.name, c.name) for c in cols)
    return TableSpec(name, file_name, landed, kind, tuple(cols), tuple(key), tuple(feed_columns), **kw)


def _fk_ds(filtered=True):
    return ForeignKey("datasheet_id", "datasheets", filtered=filtered)


FACTION_FK = ForeignKey("faction_id", "factions")
LINE = Column("line", "int", required=True)

SPECS: tuple[TableSpec, ...] = (
    _spec("last_update", "Last_update.csv", "feed_versions", "marker",
          [Column("last_update", "timestamp_ntz", required=True)], ["last_update"]),
    _spec("factions", "Factions.csv", "factions", "parent",
          [_s("id", 100, True), _s("name", 255, True), _s("link", 500)], ["id"]),
    _spec("source", "Source.csv", "rulebooks", "parent",
          [_s("id", 100, True), _s("name", 255, True), _s("type", 100), _s("edition", 50),
           _s("version", 50), Column("errata_date", "date"), _s("errata_link", 500)], ["id"]),
    _spec("stratagems", "Stratagems.csv", "stratagems", "parent",
          [_s("id", 100, True), _s("faction_id", 100, True), _s("name", 255, True), _s("type", 255),
           _s("cp_cost", 50), _s("legend"), _s("turn", 100), _s("phase", 100), _s("description"),
           _s("detachment", 255)], ["id"],
          aliases={"detachment_id": "detachment"}, defaults={"faction_id": DEFAULT_FACTION},
          dedup_key=("id",), foreign_keys=(FACTION_FK,)),
    _spec("abilities", "Abilities.csv", "abilities", "parent",
          [_s("id", 100, True), _s("name", 255, True), _s("legend"), _s("faction_id", 100, True),
           _s("description")], ["id"],
          defaults={"faction_id": DEFAULT_FACTION}, dedup_key=("id",), foreign_keys=(FACTION_FK,)),
    _spec("enhancements", "Enhancements.csv", "enhancements", "parent",
          [_s("id", 100, True), _s("faction_id", 100, True), _s("name", 255, True), _s("legend"),
           _s("description"), _s("cost", 50), _s("detachment", 255)], ["id"],
          aliases={"detachment_id": "detachment"}, defaults={"faction_id": DEFAULT_FACTION},
          dedup_key=("id",), foreign_keys=(FACTION_FK,)),
    _spec("detachment_abilities", "Detachment_abilities.csv", "detachment_abilities", "parent",
          [_s("id", 100, True), _s("faction_id", 100, True), _s("name", 255, True), _s("legend"),
           _s("description"), _s("detachment", 255)], ["id"],
          aliases={"detachment_id": "detachment"}, defaults={"faction_id": DEFAULT_FACTION},
          dedup_key=("id",), foreign_keys=(FACTION_FK,)),
    _spec("datasheets", "Datasheets.csv", "datasheets", "parent",
          [_s("id", 100, True), _s("name", 255, True), _s("faction_id", 100, True),
           _s("source_id", 100, True), _s("legend"), _s("role", 100), _s("loadout"), _s("transport"),
           Column("virtual", "boolean"), _s("leader_head"), _s("leader_footer"), _s("damaged_w", 50),
           _s("damaged_description"), _s("link", 500)], ["id"],
          defaults={"faction_id": DEFAULT_FACTION, "source_id": DEFAULT_SOURCE}, dedup_key=("id",),
          foreign_keys=(FACTION_FK, ForeignKey("source_id", "source"))),
    _spec("datasheets_abilities", "Datasheets_abilities.csv", "datasheet_abilities", "child",
          [_s("datasheet_id", 100, True), LINE, _s("ability_id", 100), _s("model", 255),
           _s("name", 255), _s("description"), _s("type", 100), _s("parameter", 255)],
          ["datasheet_id", "line"], empty_to_null=("ability_id",),
          foreign_keys=(_fk_ds(), ForeignKey("ability_id", "abilities", filtered=True, nullable=True))),
    _spec("datasheets_keywords", "Datasheets_keywords.csv", "datasheet_keywords", "child",
          [_s("datasheet_id", 100, True), _s("keyword", 100, True), _s("model", 255),
           Column("is_faction_keyword", "boolean")], ["datasheet_id", "keyword"],
          dedup_key=("datasheet_id", "keyword"), foreign_keys=(_fk_ds(),)),
    _spec("datasheets_models", "Datasheets_models.csv", "datasheet_models", "child",
          [_s("datasheet_id", 100, True), LINE, _s("name", 255), _s("m", 50), _s("t", 50),
           _s("sv", 50), _s("inv_sv", 50), _s("inv_sv_descr"), _s("w", 50), _s("ld", 50),
           _s("oc", 50), _s("base_size", 100), _s("base_size_descr")], ["datasheet_id", "line"],
          lower_case={"M": "m", "T": "t", "Sv": "sv", "W": "w", "Ld": "ld", "OC": "oc"},
          foreign_keys=(_fk_ds(),)),
    _spec("datasheets_options", "Datasheets_options.csv", "datasheet_options", "child",
          [_s("datasheet_id", 100, True), LINE, _s("button", 10), _s("description")],
          ["datasheet_id", "line"], foreign_keys=(_fk_ds(),)),
    _spec("datasheets_wargear", "Datasheets_wargear.csv", "datasheet_wargear", "child",
          [_s("datasheet_id", 100, True), LINE, Column("line_in_wargear", "int", required=True),
           _s("dice", 50), _s("name", 255), _s("description"), _s("range", 50), _s("type", 50),
           _s("a", 50), _s("bs_ws", 50), _s("s", 50), _s("ap", 50), _s("d", 50)],
          ["datasheet_id", "line", "line_in_wargear"],
          lower_case={"A": "a", "BS_WS": "bs_ws", "S": "s", "AP": "ap", "D": "d"},
          drop_null_int=True, foreign_keys=(_fk_ds(),)),
    _spec("datasheets_unit_composition", "Datasheets_unit_composition.csv",
          "datasheet_unit_composition", "child",
          [_s("datasheet_id", 100, True), LINE, _s("description")], ["datasheet_id", "line"],
          foreign_keys=(_fk_ds(),)),
    _spec("datasheets_models_cost", "Datasheets_models_cost.csv", "datasheet_models_cost", "child",
          [_s("datasheet_id", 100, True), LINE, _s("description"), _s("cost", 50)],
          ["datasheet_id", "line"], foreign_keys=(_fk_ds(),)),
    _spec("datasheets_stratagems", "Datasheets_stratagems.csv", "datasheet_stratagems", "child",
          [_s("datasheet_id", 100, True), _s("stratagem_id", 100, True)],
          ["datasheet_id", "stratagem_id"],
          foreign_keys=(_fk_ds(), ForeignKey("stratagem_id", "stratagems"))),
    _spec("datasheets_enhancements", "Datasheets_enhancements.csv", "datasheet_enhancements", "child",
          [_s("datasheet_id", 100, True), _s("enhancement_id", 100, True)],
          ["datasheet_id", "enhancement_id"],
          foreign_keys=(_fk_ds(), ForeignKey("enhancement_id", "enhancements"))),
    _spec("datasheets_detachment_abilities", "Datasheets_detachment_abilities.csv",
          "datasheet_detachment_abilities", "child",
          [_s("datasheet_id", 100, True), _s("detachment_ability_id", 100, True)],
          ["datasheet_id", "detachment_ability_id"],
          foreign_keys=(_fk_ds(), ForeignKey("detachment_ability_id", "detachment_abilities"))),
    _spec("datasheets_leader", "Datasheets_leader.csv", "datasheet_leaders", "child",
          [_s("datasheet_id", 100, True), _s("attached_datasheet_id", 100, True)],
          ["datasheet_id", "attached_datasheet_id"],
          aliases={"leader_id": "datasheet_id", "attached_id": "attached_datasheet_id"},
          dedup_key=("datasheet_id", "attached_datasheet_id"),
          foreign_keys=(_fk_ds(), ForeignKey("attached_datasheet_id", "datasheets", filtered=True))),
)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in SPECS}
BY_FILE: dict[str, TableSpec] = {s.file_name: s for s in SPECS}
BY_LANDED: dict[str, TableSpec] = {s.landed: s for s in SPECS}

# The eleven tables a feed of eleven files fills, in load order: the marker,
# the parents, then the children of datasheets.
CORE_TABLES: tuple[str, ...] = (
    "last_update", "factions", "source", "stratagems", "abilities", "datasheets",
    "datasheets_abilities", "datasheets_keywords", "datasheets_wargear",
    "datasheets_stratagems", "datasheets_leader",
)

CHILD_TABLES: tuple[str, ...] = tuple(t for t in CORE_TABLES if BY_NAME[t].kind == "child")

# Landed feed tables: every field is a string as written, plus the delivery
# number and the line's position in its file.
FEED_TABLES: tuple[str, ...] = tuple(BY_NAME[t].landed for t in CORE_TABLES)


# Landed tables that hold the rows of several files, told apart by their file_name column.
SHARED_LANDED: dict[str, str] = {
    "Enhancements.csv": "detachment_rules",
    "Detachment_abilities.csv": "detachment_rules",
    "Datasheets_models.csv": "datasheet_lines",
    "Datasheets_options.csv": "datasheet_lines",
    "Datasheets_unit_composition.csv": "datasheet_lines",
    "Datasheets_models_cost.csv": "datasheet_lines",
    "Datasheets_enhancements.csv": "datasheet_links",
    "Datasheets_detachment_abilities.csv": "datasheet_links",
}


def spec(name: str) -> TableSpec:
    if name not in BY_NAME:
        raise KeyError(f"not a stored table: {name}")
    return BY_NAME[name]


def landed_schema(s: TableSpec) -> T.StructType:
    """All-string schema of a landed table: snap_id, row_no, the feed columns and aliases."""
    names = list(s.feed_columns) + [a for a in s.aliases if a not in s.feed_columns]
    return T.StructType(
        [T.StructField("snap_id", T.LongType(), False), T.StructField("row_no", T.LongType(), False)]
        + [T.StructField(n, T.StringType()) for n in names]
    )


FEED_FILES_SCHEMA = T.StructType([
    T.StructField("snap_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("header", T.StringType()),
])
