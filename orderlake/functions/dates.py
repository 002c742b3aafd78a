"""Calendar parts of dates and timestamps, evaluated in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(c: Column) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` of a date or timestamp; null in, null out."""
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def calendar_features(c: Column) -> dict[str, Column]:
    """Model inputs of an order date: month 1-12 and weekday with Sunday as 1."""
    return {"order_month": F.month(c), "order_dayofweek": F.dayofweek(c)}
