"""Repairs of stored order lines: second imports counted twice, and personal details to erase.

Both look for the rows concerned first, by a few narrow columns, and rewrite only the files that hold some.
Doing them again finds nothing and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.lake import LakePaths, run_folder
from orderlake.operators import marts, refine
from orderlake.plans.kept_table import FILE, KeptTable, plain_path
from orderlake.plans.silver_reports import SILVER_LINES_SQL, silver_of
from orderlake.plans.silver_table import bronze_table, imports_table, read_silver, silver_table
from orderlake.plans.tables import few
from orderlake.streaming.snapshot import publish_snapshot
from orderlake.streaming.stages import gold_path

LINE = ["Order_Id", "Order_Item_Id"]


def repeated_lines(rows: DataFrame) -> DataFrame:
    """Rows that repeat an order line under another event id; the line's first row is not among them.

    The first is the earliest ingested, then the smallest event id, null before all. Rows lacking either part of
    the line's key repeat nothing. Firsts are found by an aggregate, which combines before it shuffles.
    """
    order = F.struct("ingestion_time", "Event_id")
    firsts = (
        rows.where(" AND ".join(f"{c} IS NOT NULL" for c in LINE))
        .groupBy(*LINE)
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return rows.join(firsts, LINE).where(~order.eqNullSafe(F.col("first"))).drop("first")


def _affected(rows: DataFrame) -> set[str]:
    return {plain_path(r[FILE]) for r in rows.select(FILE).distinct().collect()}


def repair_second_import(spark: SparkSession, lake: LakePaths) -> None:
    """Keep one row of each order line in silver, and publish the three gold tables computed from it.

    Lines that came through the topic and imported ones are repaired together.
    """
    narrow = [*LINE, "Event_id", "ingestion_time", FILE]
    tables = [silver_table(spark, lake), imports_table(spark, lake)]
    parts = [t.read(with_file=True).select(*narrow) for t in tables if t.files()]
    if not parts:
        return
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    repeated = repeated_lines(both).select(F.col("Event_id").alias("repeated"), FILE).persist()
    try:
        affected = _affected(repeated)
        events = repeated.select("repeated").distinct()
        copied = few(events)
        side = F.broadcast(events) if copied else events

        def without_repeated(rows: DataFrame) -> DataFrame:
            return rows.join(side, F.col("Event_id").eqNullSafe(F.col("repeated")), "left_anti")

        for table in tables:
            if files := affected & table.files():
                table.rewrite(files, without_repeated, moves_rows=not copied)
    finally:
        repeated.unpersist()
    if affected:
        refresh_gold(spark, lake)


def second_import_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table after lines imported a second time were taken out of it and of gold."""
    lake = LakePaths(run_folder(spark, "lake"))
    silver_table(spark, lake).append(refine.with_order_date_parts(silver_of(spark, tables_dir)))
    repair_second_import(spark, lake)
    return read_silver(spark, lake).select("Event_id", *LINE, "Customer_Id", "Order_Date", "Sales", "ingestion_time")


SECOND_IMPORT_REPAIR_SQL = f"""
SELECT Event_id, Order_Id, Order_Item_Id, Customer_Id, Order_Date, Sales, ingestion_time FROM ({SILVER_LINES_SQL})
QUALIFY Order_Id IS NULL OR Order_Item_Id IS NULL
  OR row_number() OVER (PARTITION BY Order_Id, Order_Item_Id ORDER BY ingestion_time, encode(Event_id) NULLS FIRST) = 1
"""


def refresh_gold(spark: SparkSession, lake: LakePaths) -> None:
    """Compute the three gold tables from silver in one batch and publish them as new snapshots.

    Running gold streams keep totals of their own, which a repair does not reach. Until they start anew, gold has
    to come from here.
    """
    silver = read_silver(spark, lake)
    for name, summary in marts.MARTS.items():
        publish_snapshot(marts.with_processing_stamp(summary(silver)), gold_path(lake, name))


def _requested(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows with ``requested``: whether either customer id of theirs is among ``asked``."""
    for number, column in enumerate(["Customer_Id", "Order_Customer_Id"]):
        ids = asked.select(F.col("asked").alias(f"asked_{number}"))
        rows = rows.join(ids, F.col(column) == F.col(f"asked_{number}"), "left")
    return rows.withColumn("requested", F.coalesce("asked_0", "asked_1").isNotNull()).drop("asked_0", "asked_1")


def erase_from(table: KeptTable, customers: DataFrame) -> list[str]:
    """Null the personal fields of the customers' rows; returns older files that are left to remove."""
    if table.files():
        ids = customers.select(F.col(customers.columns[0]).cast("bigint").alias("asked")).where("asked IS NOT NULL").distinct().persist()
        try:
            copied = few(ids)
            _erase(table, F.broadcast(ids) if copied else ids, moves_rows=not copied)
        finally:
            ids.unpersist()
    return table.remove_replaced()


def _erase(table: KeptTable, asked: DataFrame, moves_rows: bool) -> None:
    def without_details(rows: DataFrame) -> DataFrame:
        erased = {c: F.when(~F.col("requested"), F.col(c)) for c in schema.PII_FIELDS}
        return _requested(rows, asked).withColumns(erased).drop("requested")

    details = F.coalesce(*[F.col(c) for c in schema.PII_FIELDS]).isNotNull()
    holders = table.read(with_file=True).where(details).select("Customer_Id", "Order_Customer_Id", FILE)
    if files := _affected(_requested(holders, asked).where("requested")):
        table.rewrite(files, without_details, moves_rows)


def erase_customers(spark: SparkSession, lake: LakePaths, customers: DataFrame) -> list[str]:
    """Erase the personal details of ``customers`` (ids in the first column) from bronze and silver.

    A row is a customer's if either of its customer ids says so. All else stays, so totals do not change. Returns the
    paths of files that earlier runs wrote and that newer ones have replaced. They may still hold the details: the
    erasure is complete once they are removed. Drain the streams before, so that none still has to read them.
    """
    tables = [bronze_table(spark, lake), silver_table(spark, lake), imports_table(spark, lake)]
    return [path for table in tables for path in erase_from(table, customers)]
