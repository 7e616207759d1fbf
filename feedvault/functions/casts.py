"""Typed conversions of feed text, as Column expressions (no UDFs).

Each conversion mirrors how the feed's importer reads a value:

* booleans: only 'true' in any letter case is true; NULL or '' is NULL; every
  other value, '1', 'yes' and ' true' included, is false;
* integers: surrounding white space, an optional sign, ASCII digits with single
  underscores between digits; anything else is NULL;
* errata dates: the text before the first space, split on '.', three parts are
  day, month, year; other shapes are NULL, three parts that make no date are a
  domain violation;
* version markers: exactly 'yyyy-MM-dd HH:mm:ss', a real date and time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

_INT_TEXT = r"\A[+-]?[0-9]+(_[0-9]+)*\z"
_VERSION_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DIGITS = r"\A[0-9]+\z"


def to_bool(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("boolean")).otherwise(F.lower(c) == "true")


def _int_core(c: Column) -> Column:
    """The sign and digits of an integer text with blanks and digit-group underscores removed,
    or NULL when the text is not an integer.  Most are written just as Spark writes them, which is
    much cheaper to see than to match patterns."""
    stripped = F.regexp_replace(c, r"\A\s+|\s+\z", "")
    return F.when(c.try_cast("int").cast("string") == c, c).when(stripped.rlike(_INT_TEXT), F.regexp_replace(stripped, "_", ""))


def int_text(c: Column) -> Column:
    """True when c is an integer text, whatever its size."""
    return _int_core(c).isNotNull()


def int_value(c: Column) -> Column:
    """The integer as bigint; NULL when c is no integer text or does not fit 64 bits."""
    return _int_core(c).try_cast("bigint")


def int_fits(c: Column) -> Column:
    """True when the integer fits a signed 32-bit int; NULL when c is no integer text."""
    core = _int_core(c)
    digits = F.regexp_replace(F.regexp_replace(core, r"^[+-]", ""), "^0+", "")
    small = F.length(digits) <= 10
    value = F.when(small, core.try_cast("decimal(11,0)"))
    return F.when(core.isNotNull(), small & value.between(INT32_MIN, INT32_MAX))


def to_int(c: Column) -> Column:
    """32-bit integer of a feed text; NULL when it is no integer text or does not fit."""
    return F.when(int_fits(c), int_value(c).cast("int"))


def _date_parts(c: Column) -> Column:
    return F.split(F.substring_index(c, " ", 1), r"\.", -1)


def date_shaped(c: Column) -> Column:
    """True when c has three dot-separated parts before its first space."""
    return F.coalesce(F.size(_date_parts(c)) == 3, F.lit(False)) & c.isNotNull()


def to_date_dmy(c: Column) -> Column:
    """Date of a day.month.year text; NULL for other shapes and for impossible dates."""
    p = _date_parts(c)
    d, m, y = F.get(p, 0), F.get(p, 1), F.get(p, 2)
    ok = date_shaped(c) & d.rlike(_DIGITS) & m.rlike(_DIGITS) & y.rlike(r"\A[0-9]{4}\z")
    day, month = d.try_cast("int"), m.try_cast("int")
    text = F.format_string("%s-%02d-%02d", y, month, day)
    return F.when(ok & (y != "0000") & day.isNotNull() & month.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def impossible_date(c: Column) -> Column:
    """True for a three-part day.month.year text that gives no date."""
    return date_shaped(c) & to_date_dmy(c).isNull()


def to_version(c: Column) -> Column:
    """Wall-clock timestamp of a 'yyyy-MM-dd HH:mm:ss' marker; NULL otherwise."""
    return F.when(c.rlike(_VERSION_TEXT), c.try_cast("timestamp_ntz"))
