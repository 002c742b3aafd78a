"""Validation, first-delivery deduplication and date partition columns of order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions.dates import date_parts


def is_valid_line(
    customer: str = "Customer_Id",
    sales: str = "Sales",
    price: str = "Product_Price",
    quantity: str = "Order_Item_Quantity",
) -> Column:
    """A line is valid with a customer and positive sales, list price and quantity.

    A null operand makes the condition null, which a filter treats as false. The plain
    conjunction lets Spark push every comparison down to the Parquet scan. The list price
    tested is ``Product_Price``, not the item price.
    """
    checks = [
        F.col(customer).isNotNull(),
        F.col(sales) > 0,
        F.col(price) > 0,
        F.col(quantity) > 0,
    ]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return cond


def valid_orders(lines: DataFrame) -> DataFrame:
    """Keep valid lines, all columns unchanged; copies stay. Works on streams too."""
    return lines.filter(is_valid_line())


def keep_first(rows: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``key``: the first in ``order``. Null keys form one group (batch only).

    Planned as ``row_number() == 1`` over a window, which Spark turns into a partial top-1
    per key on the map side before the shuffle and a final top-1 after it. A hot key, the null
    group included, therefore ships at most one row per map task instead of all its rows.
    """
    rank = "__first_rank"
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def first_delivered(lines: DataFrame, event_id: str = "Event_id", delivered: str = "ingestion_time") -> DataFrame:
    """One line per event id, the earliest delivered (batch form of the stream dedup)."""
    return keep_first(lines, [event_id], [F.col(delivered).asc_nulls_last()])


def silver_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, then the first delivered copy of each event id.

    Validation runs first, so an invalid copy never hides a later valid one.
    """
    return first_delivered(valid_orders(lines))


def with_date_parts(rows: DataFrame, source: str) -> DataFrame:
    """Add (or replace) ``year``, ``month``, ``day`` of the date or timestamp ``source``."""
    return rows.withColumns(date_parts(F.col(source)))


def with_event_date_parts(rows: DataFrame) -> DataFrame:
    """Bronze partition columns: calendar parts of the publish time, in UTC."""
    return with_date_parts(rows, "Event_time")


def with_order_date_parts(rows: DataFrame) -> DataFrame:
    """Silver partition columns: calendar parts of the order date, replacing event-date ones."""
    return with_date_parts(rows, "Order_Date")


def rebuilt_silver(bronze: DataFrame) -> DataFrame:
    """The silver table that the stream would hold after all of ``bronze``, as one batch.

    ``bronze`` has the columns of the bronze files, with each record's place in the topic.
    """
    place = list(schema.RECORD_ORDER.values())
    first = keep_first(valid_orders(bronze), ["Event_id"], [F.col("ingestion_time").asc_nulls_last(), *place])
    return with_order_date_parts(first.drop(*place))
