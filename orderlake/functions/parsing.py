"""Typed values from text cells: integers, money, doubles and dates.

All parsers are built-in column expressions, so they stay inside whole-stage code generation
and never throw on bad input: anything that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date text layouts of the order export: US month/day with a 24-hour clock, and ISO.
EXPORT_DATE_FORMATS = ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss"]

# Date text layouts accepted in topic messages: ISO date with optional time, and US style.
EVENT_DATE_FORMATS = ["yyyy-MM-dd[ HH:mm[:ss]]", "M/d/yyyy H:mm"]

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null; every other value, spaces included, is kept as written."""
    return F.when(c == F.lit(""), F.lit(None).cast(T.StringType())).otherwise(c)


def parse_integer(c: Column, to: T.DataType = T.LongType()) -> Column:
    """Sign and digits, surrounding spaces ignored; anything else or out of range is null."""
    text = F.trim(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(to))


def parse_double(c: Column) -> Column:
    """Decimal or scientific text as a double; anything else is null."""
    return F.trim(c).try_cast(T.DoubleType())


def parse_date(c: Column, formats: list[str] | None = None) -> Column:
    """The calendar date written in ``c`` under the first layout that matches, else null.

    The time of day is dropped without any time-zone shift.
    """
    text = F.trim(c)
    candidates = [F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in (formats or EXPORT_DATE_FORMATS)]
    return F.coalesce(*candidates)


def parse_typed(c: Column, to: T.DataType) -> Column:
    """Parse export text into the lake type ``to``."""
    if isinstance(to, T.StringType):
        return blank_to_null(c)
    if isinstance(to, (T.IntegerType, T.LongType)):
        return parse_integer(c, to)
    if isinstance(to, T.DecimalType):
        # Decimal text rounded half-up to the type's scale (cents for money).
        return F.trim(c).try_cast(to)
    if isinstance(to, T.DoubleType):
        return parse_double(c)
    if isinstance(to, T.DateType):
        return parse_date(c, EXPORT_DATE_FORMATS)
    raise TypeError(f"no text parser for {to}")
