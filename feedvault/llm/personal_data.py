r"""Find and redact personal data with SQL functions only.

Two kinds of generator propose spans.  Strict patterns with a check (digits, octets, Luhn) give the
spans that always stay.  Looser ones propose local phone numbers (American, French and German forms) and written-out mail addresses;
boosted trees decide on those by kind, format and context.  They learn what real spans look like from
the strict patterns' own matches: those that pass their check against those that fail it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedvault.llm import boosting
from feedvault.llm.work import written

KINDS = ("email", "ip", "card", "phone")
FOUND = (*KINDS, "key")  # access keys, by the name that a text gives them
_LOCAL = "A-Za-z0-9._%+-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive repeats (++) never give characters back.  Nothing after them could use any, so matches
# are those of plain repeats, without deep recursion or quadratic time on long runs.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "key": r"""(?<=(?i:key|token|secret|password)["']{0,1} {0,1}[=:] {0,1}["']{0,1})[A-Za-z0-9_+/.-]{16,}+""",
}
LOOSE = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{{1,63}}+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "phone": r"(?<![0-9+.]|[0-9][ ()-]|\+[0-9 ().-]{1,12})(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{6,8})(?![ -]?[0-9]|\.[0-9])",
}
# What a text must hold for a pattern to be tried.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){5}", "phone": r"\+[0-9]", "key": r"""[=:] ?["']?[A-Za-z0-9_+/.-]{16}"""}
_CUES = r"(?i)(?:phone|tel|call|mobil|card|carte|karte|visa|mail|contact|kontakt|address|adress|server|host)[^\n]{0,12}$"
# Digits count up to 9 and marks are only there or not: a local number has fewer of both than the
# same number with its country code, from which the trees learn.
_FEATURES = ("digits", "marks", "distinct", "glued_before", "glued_after", "cue")
_SPAN = "struct<start:bigint,end:bigint,kind:string,strict:boolean,good:boolean," + ",".join(f"{f}:int" for f in _FEATURES) + ">"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(values: Column) -> Column:
    """Prefix sums in six passes, each of which lengthens the summed stretch sixteenfold; a pass is
    skipped where the array is no longer than that already."""

    def longer(step: int) -> Callable[[Column], Column]:
        add = lambda v, i: lambda total, n: total + F.coalesce(F.get(v, i - n * step), F.lit(0))
        stretch = lambda v: F.transform(v, lambda x, i: F.aggregate(F.sequence(F.lit(1), F.lit(15)), x, add(v, i)))
        return lambda v: F.when(F.size(v) > step, stretch(v)).otherwise(v)

    for k in range(6):
        values = _let(values, longer(16**k))
    return values


def _good(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "key":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _candidates(text: Column, kind: str, strict: bool) -> Column:
    """All matches of one generator with their places and features; the gaps between the matches
    give the places."""
    pattern = (STRICT if strict else LOOSE)[kind]

    def span(text: Column, value: Column, end: Column) -> Column:
        start = end - F.length(value)
        digits = F.regexp_replace(value, "[^0-9]", "")
        word = r"[\p{L}0-9]"
        return F.struct(
            start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), F.lit(kind).alias("kind"), F.lit(strict).alias("strict"),
            (_good(kind, value) if strict else F.lit(False)).alias("good"),
            F.least(F.length(digits), F.lit(9)).alias("digits"),
            value.rlike(r"[^\p{L}0-9]").cast("int").alias("marks"),
            F.least(F.size(F.array_distinct(F.split(digits, ""))), F.lit(6)).alias("distinct"),
            F.substring(text, start, F.lit(1)).rlike(word).cast("int").alias("glued_before"),
            F.substring(text, end + 1, F.lit(1)).rlike(word).cast("int").alias("glued_after"),
            F.substring(text, F.greatest(start - 23, F.lit(1)), F.least(start, F.lit(24))).rlike(_CUES).cast("int").alias("cue"))

    def placed(text: Column, found: Column) -> Column:
        widths = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda m, gap: F.length(m) + F.length(gap))
        return _let(_running_sums(widths), lambda ends: F.transform(found, lambda m, i: span(text, m, F.get(ends, i))))

    none = F.array().cast(f"array<{_SPAN}>")
    hit = text.rlike(_NEEDS[kind] if strict else r"[(\[]at[)\]]" if kind == "email" else "[0-9]{3}[ .-][0-9]{4}|0[1-9][ .-][0-9]{2}[ .-]|0[0-9]{2,4}[ /-][0-9]{6}")
    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(text, m)).otherwise(none))
    return F.when(hit, found.cast(f"array<{_SPAN}>")).otherwise(none)


def _order(span: Column) -> Column:
    return F.create_map(*[F.lit(x) for k, kind in enumerate(FOUND) for x in (kind, k)])[span["kind"]]


def _features(span: Column) -> list[Column]:
    return [_order(span), *[span[f] for f in _FEATURES]]


def _examples(scanned: DataFrame) -> DataFrame:
    """The strict matches, as column ``c``.  One that fails its check is no example where it overlaps a
    good or a looser match: a local phone number fails as a card, which says nothing against it."""
    spans = scanned.select(F.monotonically_increasing_id().alias("text"), F.explode("candidates").alias("c"))
    real = F.col("c.good") | ~F.col("c.strict")
    in_text = Window.partitionBy("text")
    reached = F.max(F.when(real, F.col("c.end"))).over(in_text.orderBy("c.start"))
    following = F.min(F.when(real, F.col("c.start"))).over(in_text.orderBy(F.desc("c.start")))
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("c.start")) & (F.col("following").isNull() | (F.col("following") >= F.col("c.end")))
    return spans.select("c", reached.alias("reached"), following.alias("following")).where(F.col("c.strict") & (F.col("c.good") | apart)).select("c")


def _fitted(scanned: DataFrame, precision: float) -> boosting.Model:
    """The trees, from the strict matches of all texts counted by features: at most 5 x 10 x 2 x 7 x 8
    combinations reach the driver."""
    features = [f.alias(name) for f, name in zip(_features(F.col("c")), ("kind", *_FEATURES))]
    counted = _examples(scanned).groupBy(*features).agg(F.count_if("c.good").alias("good"), F.count_if(~F.col("c.good")).alias("bad"))
    rows = sorted(tuple(r) for r in counted.collect())
    table = np.array(rows, np.int64).reshape(-1, len(_FEATURES) + 3)
    return boosting.fit(table[:, :-2], table[:, -2].astype(float), table[:, -1].astype(float), precision)


def find_personal_data(docs: DataFrame, precision: float = 0.99, keep: str | None = None, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``, or column ``keep`` alone) and ``spans``: kind,
    start, end (code points, end exclusive) and strict, ordered by kind as in ``FOUND``, then start.

    Strict matches of a kind never overlap each other; those that fail their check are dropped.  A
    looser match is added where the boosted trees select it at ``precision``.  A null or empty text
    has no spans; repeated rows are all returned; an empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in ([keep] if keep else docs.columns)])
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    generators = [(k, True) for k in FOUND] + [(k, False) for k in LOOSE]
    scanned = written(docs.select(row.alias("row"), F.concat(*[_candidates(text, k, s) for k, s in generators]).alias("candidates")), "personal")
    model = _fitted(scanned, precision)
    chosen = F.filter("candidates", lambda c: c["good"] | ~c["strict"] & boosting.selected(model, _features(c)))
    sortable = F.transform(chosen, lambda c: F.struct(_order(c).alias("order"), c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"), c["strict"].alias("strict")))
    return scanned.select("row", F.array_sort(sortable).alias("spans"))


def redact(docs: DataFrame, precision: float = 0.99, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; of overlapping spans the
    first is replaced together with what the others add to it.  Texts without spans, null ones
    included, stay as they are."""
    found = find_personal_data(docs, precision, text_col=text_col)
    text = F.col("row")[text_col]
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        label = F.when((s["start"] >= state["at"]), F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.concat(state["done"], gap, label).alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(by_place, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return found.select(*[(F.when(F.size("spans") > 0, clean).otherwise(text) if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="doc_id")
    base = F.filter("spans", lambda s: s["strict"] & (s["kind"] != "key"))
    count = lambda kind, among=base: F.size(F.filter(among, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, KINDS), F.sha2(places(base), 256).alias("base_sha256"), places("spans").alias("spans"), count("key", F.col("spans")))
