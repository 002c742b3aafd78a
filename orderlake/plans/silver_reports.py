"""Batch jobs over the bronze order lines: silver refinement and the three summaries.

Each job takes a session and the folder holding the ``order_lines`` table and returns a lazy
DataFrame. Reference SQL for DuckDB, over the same tables registered as views under their
names, states each result independently of the Spark plan; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions.dates import calendar_features
from orderlake.lake import LakePaths, run_folder, table_path, use_session_defaults
from orderlake.operators import marts, refine
from orderlake.operators.privacy import drop_pii
from orderlake.plans.silver_table import read_silver, replace_silver
from orderlake.plans.tables import append_partitioned, partition_counts


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze order lines: 55 event fields and the ingestion stamp."""
    use_session_defaults(spark)
    return spark.read.parquet(table_path(tables_dir, "order_lines"))


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine.silver_lines(read_lines(spark, tables_dir))


# Silver as SQL: valid lines, then the earliest delivered row per event id.
SILVER_LINES_SQL = """
SELECT * FROM order_lines
WHERE Customer_Id IS NOT NULL AND Sales > 0 AND Product_Price > 0 AND Order_Item_Quantity > 0
QUALIFY row_number() OVER (PARTITION BY Event_id ORDER BY ingestion_time) = 1
"""


def valid_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a customer and positive sales, list price and quantity; copies stay."""
    return refine.valid_orders(read_lines(spark, tables_dir))


VALID_ORDERS_SQL = """
SELECT * FROM order_lines
WHERE Customer_Id IS NOT NULL AND Sales > 0 AND Product_Price > 0 AND Order_Item_Quantity > 0
"""


def dedup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per event id, the first delivered; no validation."""
    return refine.first_delivered(read_lines(spark, tables_dir))


DEDUP_EVENTS_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY Event_id ORDER BY ingestion_time) = 1
"""


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and mean list price per order date over silver."""
    return marts.daily_sales(silver_of(spark, tables_dir))


DAILY_SALES_SQL = f"""
SELECT Order_Date, CAST(sum(Sales) AS DOUBLE) AS total_sales,
       CAST(sum(Product_Price) AS DOUBLE) / count(Product_Price) AS avg_product_price
FROM ({SILVER_LINES_SQL}) GROUP BY Order_Date
"""


def customer_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime revenue and mean line value per customer over silver."""
    return marts.customer_sales(silver_of(spark, tables_dir))


CUSTOMER_SALES_SQL = f"""
SELECT Customer_Id, CAST(sum(Sales) AS DOUBLE) AS total_customer_sales,
       CAST(sum(Sales) AS DOUBLE) / count(Sales) AS avg_customer_sales
FROM ({SILVER_LINES_SQL}) GROUP BY Customer_Id
"""


def shipping_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual and scheduled shipping days per shipping mode over silver."""
    return marts.shipping_performance(silver_of(spark, tables_dir))


SHIPPING_PERFORMANCE_SQL = f"""
SELECT Shipping_Mode, avg(Days_for_shipping_real) AS avg_shipping_days,
       avg(Days_for_shipment_scheduled) AS avg_scheduled_days
FROM ({SILVER_LINES_SQL}) GROUP BY Shipping_Mode
"""


def daily_sales_by_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and mean list price per order date and market over silver."""
    return marts.daily_sales_by_market(silver_of(spark, tables_dir))


DAILY_SALES_BY_MARKET_SQL = f"""
SELECT Order_Date, Market, CAST(sum(Sales) AS DOUBLE) AS total_sales,
       CAST(sum(Product_Price) AS DOUBLE) / count(Product_Price) AS avg_product_price
FROM ({SILVER_LINES_SQL}) GROUP BY Order_Date, Market
"""


def customer_sales_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the highest lifetime revenue, in order."""
    return marts.top_customers(silver_of(spark, tables_dir))


CUSTOMER_SALES_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(Sales) DESC, Customer_Id) AS INTEGER) AS rank, Customer_Id,
       CAST(sum(Sales) AS DOUBLE) AS total_customer_sales,
       CAST(sum(Sales) AS DOUBLE) / count(Sales) AS avg_customer_sales
FROM ({SILVER_LINES_SQL}) GROUP BY Customer_Id QUALIFY rank <= 100
"""


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in later months, and their spending."""
    return marts.customer_retention(silver_of(spark, tables_dir))


CUSTOMER_RETENTION_SQL = f"""
WITH lines AS (
  SELECT Customer_Id, Sales, CAST(date_trunc('month', Order_Date) AS DATE) AS m FROM ({SILVER_LINES_SQL}) WHERE Order_Date IS NOT NULL
), firsts AS (SELECT Customer_Id, min(m) AS cohort FROM lines GROUP BY Customer_Id),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_after, count(DISTINCT Customer_Id) AS active_customers,
       count(DISTINCT Customer_Id) / any_value(customers) AS retention, CAST(sum(Sales) AS DOUBLE) AS total_sales
FROM lines JOIN firsts USING (Customer_Id) JOIN sizes USING (cohort) GROUP BY cohort, m
"""


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than by chance."""
    return marts.products_bought_together(silver_of(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT Order_Id AS o, Product_Card_Id AS p FROM ({SILVER_LINES_SQL}) WHERE Order_Id IS NOT NULL AND Product_Card_Id IS NOT NULL
), n AS (SELECT p, count(*) AS c FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together,
       count(*) * (SELECT CAST(count(DISTINCT o) AS DOUBLE) FROM held) / any_value(na.c) / any_value(nb.c) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p GROUP BY a.p, b.p
"""


def event_date_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze partition columns of every line: year, month, day of the publish time in UTC."""
    lines = read_lines(spark, tables_dir).select("Event_id", "Event_time")
    return refine.with_event_date_parts(lines)


EVENT_DATE_PARTS_SQL = """
SELECT Event_id, Event_time,
       CAST(year(Event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(Event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(Event_time AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM order_lines
"""


def order_date_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver partition columns of every line: year, month, day of the order date."""
    lines = read_lines(spark, tables_dir).select("Event_id", "Order_Date")
    return refine.with_order_date_parts(lines)


ORDER_DATE_PARTS_SQL = """
SELECT Event_id, Order_Date, CAST(year(Order_Date) AS INTEGER) AS year,
       CAST(month(Order_Date) AS INTEGER) AS month, CAST(day(Order_Date) AS INTEGER) AS day
FROM order_lines
"""


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order month and weekday (Sunday 1) of every line, as model inputs."""
    lines = read_lines(spark, tables_dir).select("Event_id", "Order_Date")
    return lines.withColumns(calendar_features(F.col("Order_Date")))


CALENDAR_FEATURES_SQL = """
SELECT Event_id, Order_Date, CAST(month(Order_Date) AS INTEGER) AS order_month,
       CAST(dayofweek(Order_Date) + 1 AS INTEGER) AS order_dayofweek
FROM order_lines
"""


def pii_column_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line without password, e-mail, names and street."""
    return drop_pii(read_lines(spark, tables_dir))


PII_COLUMN_DROP_SQL = f"""
SELECT * EXCLUDE ({", ".join(schema.PII_FIELDS)}) FROM order_lines
"""


def silver_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table as one batch computes it: silver lines with order-date partitions."""
    return refine.with_order_date_parts(silver_of(spark, tables_dir))


SILVER_ROWS_SQL = f"""
SELECT *, CAST(year(Order_Date) AS INTEGER) AS year, CAST(month(Order_Date) AS INTEGER) AS month,
       CAST(day(Order_Date) AS INTEGER) AS day
FROM ({SILVER_LINES_SQL})
"""


def silver_batch_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole silver table from bronze in one batch run; the table that readers then get.

    The rebuild is written under a new lake root, partitioned by order date, and published as
    the lake's silver table.
    """
    lake = LakePaths(run_folder(spark, "lake"))
    replace_silver(silver_rows_job(spark, tables_dir), lake)
    return read_silver(spark, lake)


def silver_partition_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows appended by order date; rows per written folder."""
    path = run_folder(spark, "silver") + "/orders"
    append_partitioned(refine.with_order_date_parts(silver_of(spark, tables_dir)), path)
    return partition_counts(spark, path, schema.silver_schema())


SILVER_PARTITION_COUNTS_SQL = f"""
SELECT CAST(year(Order_Date) AS INTEGER) AS year, CAST(month(Order_Date) AS INTEGER) AS month,
       CAST(day(Order_Date) AS INTEGER) AS day, count(*) AS rows
FROM ({SILVER_LINES_SQL}) GROUP BY ALL
"""


def silver_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What refinement does to bronze: lines failing each rule, later copies dropped, lines kept.

    One row. A line can fail several rules and then counts under each. ``later_copies`` are
    valid lines dropped because an earlier delivery of their event id was kept; ``silver_rows``
    is the number of lines silver keeps. Counted per event id first and then summed, so
    Spark pre-aggregates on the map side and a hot id never gathers in one task.
    """
    lines = read_lines(spark, tables_dir)
    valid = F.coalesce(refine.is_valid_line(), F.lit(False)).cast("long")

    def fails(check):
        return F.when(F.coalesce(check, F.lit(False)), F.lit(0)).otherwise(F.lit(1))

    per_id = lines.groupBy("Event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("Customer_Id").isNull().cast("long")).alias("missing_customer"),
        F.sum(fails(F.col("Sales") > 0)).alias("sales_not_positive"),
        F.sum(fails(F.col("Product_Price") > 0)).alias("price_not_positive"),
        F.sum(fails(F.col("Order_Item_Quantity") > 0)).alias("quantity_not_positive"),
        F.sum(valid).alias("valid"),
    )
    report = per_id.agg(
        F.sum("n").alias("bronze_rows"),
        F.sum("missing_customer").alias("missing_customer"),
        F.sum("sales_not_positive").alias("sales_not_positive"),
        F.sum("price_not_positive").alias("price_not_positive"),
        F.sum("quantity_not_positive").alias("quantity_not_positive"),
        F.sum("valid").alias("valid_rows"),
        F.sum(F.when(F.col("valid") > 0, F.lit(1)).otherwise(F.lit(0))).alias("silver_rows"),
    )
    return report.select(
        *[F.col(c).cast("long").alias(c) for c in report.columns[:6]],
        (F.col("valid_rows") - F.col("silver_rows")).cast("long").alias("later_copies"),
        F.col("silver_rows").cast("long").alias("silver_rows"),
    )


SILVER_REJECTS_SQL = f"""
SELECT count(*) AS bronze_rows,
  count(*) FILTER (WHERE Customer_Id IS NULL) AS missing_customer,
  count(*) FILTER (WHERE NOT coalesce(Sales > 0, false)) AS sales_not_positive,
  count(*) FILTER (WHERE NOT coalesce(Product_Price > 0, false)) AS price_not_positive,
  count(*) FILTER (WHERE NOT coalesce(Order_Item_Quantity > 0, false)) AS quantity_not_positive,
  count(*) FILTER (WHERE Customer_Id IS NOT NULL AND Sales > 0 AND Product_Price > 0 AND Order_Item_Quantity > 0) AS valid_rows,
  valid_rows - (SELECT count(*) FROM ({SILVER_LINES_SQL})) AS later_copies,
  (SELECT count(*) FROM ({SILVER_LINES_SQL})) AS silver_rows
FROM order_lines
"""


LATE_AFTER_DAYS = 30


def late_arrivals_job(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """How far back each ingestion day reaches: silver lines landed, late ones, largest lag.

    A line is late when its order date is more than ``late_after_days`` days before the UTC
    date it was published. Late lines revise old order-date partitions of silver and old rows
    of the daily summary; ``oldest_order_date`` is the oldest partition a day's data touched.
    Lines without an order date or publish time count as landed but not as late.
    """
    silver = silver_of(spark, tables_dir)
    lag = F.datediff(F.to_date("Event_time"), F.col("Order_Date"))
    return silver.groupBy(F.to_date("ingestion_time").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > late_after_days, F.lit(1))).alias("late_lines"),
        F.max(lag).alias("max_lag_days"),
        F.min("Order_Date").alias("oldest_order_date"),
    )


LATE_ARRIVALS_SQL = f"""
SELECT CAST(ingestion_time AS DATE) AS ingestion_date, count(*) AS lines,
       count(*) FILTER (WHERE CAST(Event_time AS DATE) - Order_Date > {LATE_AFTER_DAYS}) AS late_lines,
       CAST(max(CAST(Event_time AS DATE) - Order_Date) AS INTEGER) AS max_lag_days,
       min(Order_Date) AS oldest_order_date
FROM ({SILVER_LINES_SQL}) GROUP BY 1
"""
