"""Summaries of silver: daily sales, customer sales, shipping performance, and reports built like them.

Money is summed exactly in decimal and only then turned into a double; money means are that
exact sum divided by the count of non-null values. Each summary is a plain ``groupBy``: Spark
aggregates partially on the map side, so a hot key (one customer may hold a tenth of all lines,
and there are only a handful of shipping modes) costs one row per map task in the shuffle.
The same functions serve batch input and the running aggregates of the streaming gold layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def money_total(c: str) -> Column:
    return F.sum(F.col(c)).cast("double")


def money_mean(c: str) -> Column:
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)).cast("double"))


def daily_sales(silver: DataFrame) -> DataFrame:
    """Revenue and mean list price per order date; a null date is one group."""
    return silver.groupBy("Order_Date").agg(
        money_total("Sales").alias("total_sales"),
        money_mean("Product_Price").alias("avg_product_price"),
    )


def customer_sales(silver: DataFrame) -> DataFrame:
    """Lifetime revenue and mean line value per customer."""
    return silver.groupBy("Customer_Id").agg(
        money_total("Sales").alias("total_customer_sales"),
        money_mean("Sales").alias("avg_customer_sales"),
    )


def daily_sales_by_market(silver: DataFrame) -> DataFrame:
    """The daily sales summary per market, as written; null dates and markets are groups of their own."""
    return silver.groupBy("Order_Date", "Market").agg(
        money_total("Sales").alias("total_sales"),
        money_mean("Product_Price").alias("avg_product_price"),
    )


def top_customers(silver: DataFrame, most: int = 100) -> DataFrame:
    """The customers of highest lifetime revenue, ranked from 1 without gaps.

    Equal exact totals are ranked by id. Every task keeps its own best, so only ``most`` rows each are gathered.
    """
    totals = silver.groupBy("Customer_Id").agg(F.sum("Sales").alias("exact"), money_mean("Sales").alias("avg_customer_sales"))
    order = [F.desc("exact"), F.asc("Customer_Id")]
    best = totals.orderBy(*order).limit(most)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "Customer_Id",
        F.col("exact").cast("double").alias("total_customer_sales"),
        "avg_customer_sales",
    )


def customer_retention(silver: DataFrame) -> DataFrame:
    """How many customers of each first-order month order in that and later months, and what they spend.

    Lines without an order date or customer are left out. Lines are summed per customer and month first, so
    a customer with very many lines is a few rows from then on.
    """
    month = F.trunc("Order_Date", "month").alias("month")
    monthly = silver.where("Order_Date IS NOT NULL AND Customer_Id IS NOT NULL").groupBy("Customer_Id", month).agg(F.sum("Sales").alias("sales"))
    cohorts = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("Customer_Id")))
    active = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales"))
    everyone = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("month"))
    return active.select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_after"),
        "active_customers",
        (F.col("active_customers") / everyone).alias("retention"),
        F.col("sales").cast("double").alias("total_sales"),
    )


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products that some order holds both of, and how much more often than by chance.

    An order holds a product once, however many lines name it; lines without an order or a product are left
    out. Pairs are made within each order from its distinct products, never across orders.
    """
    held = silver.where("Order_Id IS NOT NULL AND Product_Card_Id IS NOT NULL").select("Order_Id", F.col("Product_Card_Id").alias("product")).distinct()
    other = held.select("Order_Id", F.col("product").alias("product_b"))
    pairs = held.join(other, "Order_Id").where("product < product_b").groupBy(F.col("product").alias("product_a"), "product_b")
    orders = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    together = pairs.agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("product_a", "product_b"):
        together = together.join(orders.select(F.col("product").alias(side), F.col("orders").alias(f"with_{side}")), side)
    every = held.select("Order_Id").distinct().count()
    lift = F.col("orders_together") * F.lit(float(every)) / F.col("with_product_a") / F.col("with_product_b")
    return together.select("product_a", "product_b", "orders_together", lift.alias("lift"))


def shipping_performance(silver: DataFrame) -> DataFrame:
    """Mean actual and scheduled shipping days per mode, each over its own non-null values."""
    return silver.groupBy("Shipping_Mode").agg(
        F.avg("Days_for_shipping_real").cast("double").alias("avg_shipping_days"),
        F.avg("Days_for_shipment_scheduled").cast("double").alias("avg_scheduled_days"),
    )


MARTS = {
    "sales_summary": daily_sales,
    "customer_sales": customer_sales,
    "shipping_performance": shipping_performance,
}


def with_processing_stamp(summary: DataFrame) -> DataFrame:
    """Stamp each row with the start time of the (micro-)batch that computed it."""
    return summary.withColumn("processed_time", F.current_timestamp())
