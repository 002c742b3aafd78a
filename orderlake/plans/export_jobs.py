"""Batch jobs over the order export: import, envelope, publish and export-to-silver.

Export lines are text cells under CSV headers. An imported line has the 53 export fields typed
by rule; publishing adds an event id derived from (order id, item id), so a line exported or
imported twice keeps its identity, and a publish time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.lake import LakePaths, run_folder, table_path, use_session_defaults
from orderlake.operators import marts, refine
from orderlake.operators.exports import (
    envelope_ids,
    export_dates,
    import_export,
    with_envelope,
)
from orderlake.functions.codec import encode_key, encode_value
from orderlake.plans.silver_table import add_to_silver, imported_lines
from orderlake.sources.topic import RECORD_SCHEMA, publish_to_folder


def read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines as text cells: ``source_file``, ``line_no`` and the 53 export columns."""
    use_session_defaults(spark)
    return spark.read.parquet(table_path(tables_dir, "order_export"))


def export_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line with its 53 fields found by name and typed."""
    return import_export(read_export(spark, tables_dir))


def export_date_parsing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and shipping dates of every export line, from either text layout."""
    return export_dates(read_export(spark, tables_dir))


def event_envelope_job(spark: SparkSession, tables_dir: str, publish_time: dt.datetime | None = None) -> DataFrame:
    """Business key, event id and publish time of every export line."""
    stamp = F.lit(publish_time) if publish_time is not None else None
    return envelope_ids(read_export(spark, tables_dir), stamp)


def published_events(lines: DataFrame, publish_time: Column | None = None) -> DataFrame:
    """Imported export lines as order events: the 53 fields plus event id and publish time."""
    return with_envelope(lines, publish_time).select(
        *[c for c in ("source_file", "line_no") if c in lines.columns], *schema.EVENT_NAMES
    )


def export_records(lines: DataFrame, publish_time: Column | None = None) -> DataFrame:
    """Keyed JSON records of imported export lines, with publish time and event id beside."""
    events = published_events(lines, publish_time)
    return events.select(
        encode_key(F.col("Customer_Id")).alias("key"),
        encode_value().alias("value"),
        "Event_time",
        "Event_id",
    )


def export_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every export line to the order topic; the records read back as text.

    Without a Kafka cluster the topic is a folder under the shared root. Records are keyed by
    customer, so one customer's events share a partition, in publish order.
    """
    folder = run_folder(spark, "topic") + "/records"
    records = export_records(import_export(read_export(spark, tables_dir)))
    publish_to_folder(records, folder, order_by=["Event_time", "Event_id"])
    back = spark.read.schema(RECORD_SCHEMA).parquet(folder)
    ids = F.from_json(F.col("value").cast("string"), "Event_id string, Order_Id bigint, Order_Item_Id bigint")
    return back.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        ids["Event_id"].alias("Event_id"),
        ids["Order_Id"].alias("Order_Id"),
        ids["Order_Item_Id"].alias("Order_Item_Id"),
    )


def first_export_of_each_line(lines: DataFrame) -> DataFrame:
    """Valid imported lines, one per (order id, item id): the earliest file, then line.

    Lines missing either id are each their own event. The grouping key is four columns of
    which either the business pair or the file position is set, so no group mixes the two and
    missing ids never pile up in one hot group.
    """
    both = F.col("Order_Id").isNotNull() & F.col("Order_Item_Id").isNotNull()
    keyed = refine.valid_orders(lines).withColumns(
        {
            "__k_order": F.when(both, F.col("Order_Id")),
            "__k_item": F.when(both, F.col("Order_Item_Id")),
            "__k_file": F.when(~both, F.col("source_file")),
            "__k_line": F.when(~both, F.col("line_no")),
        }
    )
    keys = ["__k_order", "__k_item", "__k_file", "__k_line"]
    return refine.keep_first(keyed, keys, ["source_file", "line_no"]).drop(*keys)


def import_into_silver(lines: DataFrame, lake: LakePaths) -> None:
    """Add imported export lines to the lake's silver table, except events that it holds already.

    A line without an order or item id is named after its place in the export, so that the same
    file adds it once only.
    """
    place = F.concat(F.lit("line-"), F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
    both = F.col("Order_Id").isNotNull() & F.col("Order_Item_Id").isNotNull()
    events = published_events(first_export_of_each_line(lines))
    add_to_silver(events.withColumn("Event_id", F.when(both, F.col("Event_id")).otherwise(place)), lake)


def export_to_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines appended to a new silver table: valid, and once however often exported."""
    lake = LakePaths(run_folder(spark, "lake"))
    import_into_silver(import_export(read_export(spark, tables_dir)), lake)
    return imported_lines(spark, lake).select("source_file", "line_no", "Order_Id", "Order_Item_Id", "Order_Date", "Sales")


def export_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per order date from the export, re-exported lines counted once."""
    return marts.daily_sales(first_export_of_each_line(import_export(read_export(spark, tables_dir))))


def _int_sql(c: str, to: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {to}) END"


def _date_sql(c: str) -> str:
    return (
        f"coalesce(CAST(try_strptime(trim({c}), '%-m/%-d/%Y %-H:%M') AS DATE), "
        f"CAST(try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') AS DATE))"
    )


def _typed_sql(name: str) -> str:
    t = schema.EVENT_TYPES[name]
    c = f'NULLIF("{name}", \'\')'
    kind = t.simpleString()
    if kind == "string":
        return f"{c} AS {name}"
    if kind == "int":
        return f"{_int_sql(c, 'INTEGER')} AS {name}"
    if kind == "bigint":
        return f"{_int_sql(c, 'BIGINT')} AS {name}"
    if kind.startswith("decimal"):
        return f"TRY_CAST(trim({c}) AS DECIMAL(18,2)) AS {name}"
    if kind == "double":
        return f"TRY_CAST(trim({c}) AS DOUBLE) AS {name}"
    if kind == "date":
        return f"{_date_sql(c)} AS {name}"
    raise TypeError(kind)


# The export typed by rule, as SQL.
EXPORT_IMPORT_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(_typed_sql(n) for n in schema.EXPORT_NAMES)
    + " FROM order_export"
)

EXPORT_DATE_PARSING_SQL = f"""
SELECT source_file, line_no, {_date_sql("NULLIF(Order_Date, '')")} AS Order_Date,
       {_date_sql("NULLIF(Shipping_Date, '')")} AS Shipping_Date
FROM order_export
"""

_FIRST_EXPORT_SQL = f"""
SELECT * FROM ({EXPORT_IMPORT_SQL})
WHERE Customer_Id IS NOT NULL AND Sales > 0 AND Product_Price > 0 AND Order_Item_Quantity > 0
QUALIFY row_number() OVER (
  PARTITION BY CASE WHEN Order_Id IS NOT NULL AND Order_Item_Id IS NOT NULL
                    THEN 'ol-' || Order_Id || '-' || Order_Item_Id
                    ELSE 'line-' || source_file || ':' || line_no END
  ORDER BY source_file, line_no) = 1
"""

EXPORT_TO_SILVER_SQL = f"""
SELECT source_file, line_no, Order_Id, Order_Item_Id, Order_Date, Sales FROM ({_FIRST_EXPORT_SQL})
"""

EXPORT_DAILY_SALES_SQL = f"""
SELECT Order_Date, CAST(sum(Sales) AS DOUBLE) AS total_sales,
       CAST(sum(Product_Price) AS DOUBLE) / count(Product_Price) AS avg_product_price
FROM ({_FIRST_EXPORT_SQL}) GROUP BY Order_Date
"""
