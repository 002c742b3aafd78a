"""Forecast of total sales for coming days, from the daily sales history.

A day's forecast is the level of the last year times how its weekday and its month usually compare with
the mean. Weekdays and months seen on few days are drawn towards the mean, so that a short or thin history gives
little more than its level. All order lines are summed per day in Spark first; what follows works on one row a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import marts
from orderlake.plans.silver_reports import silver_of

HORIZON = 28
LEVEL_DAYS = 364
# A weekday or month counts as much as so many days at the mean.
PRIOR_DAYS = {"weekday": 10, "month": 60}


def every_day(first: dt.date, last: dt.date, spark: SparkSession) -> DataFrame:
    """One row per calendar day, with its weekday and month."""
    return spark.range(0, (last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("Order_Date")
    ).select("Order_Date", F.dayofweek("Order_Date").alias("weekday"), F.month("Order_Date").alias("month"))


def forecast(days: DataFrame, history: DataFrame) -> DataFrame:
    """The days with their ``forecast``, made from ``history`` alone: days without gaps and ``total_sales``.

    Never negative nor over twice the best day. Without a history it is zero.
    """
    last = history.agg(F.max("Order_Date")).first()[0]
    recent = F.when(F.col("Order_Date") > F.date_sub(F.lit(last), LEVEL_DAYS), F.col("total_sales"))
    mean, level, most = history.agg(F.avg("total_sales"), F.avg(recent), F.max("total_sales")).first()
    if not mean:
        return days.withColumn("forecast", F.lit(0.0))
    expected = F.lit(level)
    for season, prior in PRIOR_DAYS.items():
        factor = (F.sum("total_sales") + prior * mean) / (F.count("total_sales") + prior) / mean
        days = days.join(history.groupBy(season).agg(factor.alias(f"{season}_factor")), season, "left")
        expected = expected * F.coalesce(f"{season}_factor", F.lit(1.0))
    return days.withColumn("forecast", F.least(expected, F.lit(2 * most)))


def daily_sales_forecast(silver: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` past days with their sales and what would have been forecast, and as many coming ones.

    Past days are forecast from the days before all of them, coming ones from the whole history. Lines without an
    order date are left out; without any dated line there are no rows.
    """
    spark = silver.sparkSession
    sales = marts.daily_sales(silver.where("Order_Date IS NOT NULL")).select("Order_Date", "total_sales").persist()
    try:
        first, last = sales.agg(F.min("Order_Date"), F.max("Order_Date")).first()
        if last is None:
            return spark.createDataFrame([], "Order_Date date, total_sales double, forecast double")
        start = last - dt.timedelta(days=horizon - 1)
        days = every_day(min(first, start), last, spark).join(sales, "Order_Date", "left").fillna(0.0, ["total_sales"])
        past = forecast(days.where(F.col("Order_Date") >= F.lit(start)), days.where(F.col("Order_Date").between(first, start - dt.timedelta(1))))
        coming = every_day(last + dt.timedelta(1), last + dt.timedelta(horizon), spark).withColumn("total_sales", F.lit(None).cast("double"))
        ahead = forecast(coming, days.where(F.col("Order_Date") >= F.lit(first)))
        rows = past.select("Order_Date", "total_sales", "forecast").unionByName(ahead.select("Order_Date", "total_sales", "forecast"))
        return spark.createDataFrame(rows.orderBy("Order_Date").collect(), rows.schema)  # 2 * horizon rows
    finally:
        sales.unpersist()


def daily_sales_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast sales of the next 28 days, and the last 28 beside what the same method gave for them."""
    return daily_sales_forecast(silver_of(spark, tables_dir))
