"""Sales by the hour from the live silver stream: each hour published once, late lines kept apart.

An order line counts in the UTC clock hour of its publish time. The hour closes one hour after its end; a line that is
ingested before that is on time, any other is late. Two queries follow silver:

* on-time lines are summed per hour in a session that starts with the line's ingestion and ends when its hour closes.
  All sessions of an hour end together, so Spark merges them into one and appends it when the watermark, which follows
  the ingestion time, reaches that end. Only open hours are held as state;
* late lines are appended to a table of their own, one row each.

Silver delivers whole commits in order of ingestion, so no line of a closed hour can still be on time. Lines without a
publish time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schema
from orderlake.lake import LakePaths, use_session_defaults
from orderlake.streaming.dedup import stop_if_late
from orderlake.streaming.stages import DRAIN, Trigger

HOURS = "hour timestamp, lines bigint, total_sales decimal(28,2)"
LATE_LINES = "hour timestamp, Event_id string, ingestion_time timestamp, Sales decimal(18,2)"

# An hour closes one hour after its end.
CLOSES = "hour + INTERVAL 2 HOURS"
ON_TIME = f"ingestion_time < {CLOSES}"


def with_hour(silver: DataFrame) -> DataFrame:
    """Hour, event id, ingestion time and sales of the lines that have a publish time."""
    timed = silver.where(F.col("Event_time").isNotNull())
    return timed.select(F.date_trunc("hour", "Event_time").alias("hour"), "Event_id", "ingestion_time", "Sales")


def _totals(lines: DataFrame, *keys) -> DataFrame:
    totals = lines.groupBy("hour", *keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("total_sales"))
    return totals.select("hour", "lines", "total_sales")


def closed_hours(silver: DataFrame) -> DataFrame:
    """Lines and sales of each hour of a silver stream, once it has closed."""
    on_time = with_hour(silver).withWatermark("ingestion_time", "0 seconds").where(ON_TIME)
    micros_left = F.unix_micros(F.expr(CLOSES)) - F.unix_micros("ingestion_time")
    until_close = F.make_interval(secs=(micros_left / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return _totals(on_time, F.session_window("ingestion_time", until_close))


def late_lines(silver: DataFrame) -> DataFrame:
    """Lines that were ingested after their hour had closed."""
    return with_hour(silver).where(f"NOT {ON_TIME}")


def start_hourly(silver: DataFrame, lake: LakePaths, trigger: Trigger = DRAIN) -> list[StreamingQuery]:
    """Append closed hours and late lines of a silver stream to the lake; restarts repeat and skip none.

    The stream must hold whole commits of silver, so read it without a limit on files per trigger.
    """
    use_session_defaults(silver.sparkSession)
    tables = [
        ("hourly_sales", lake.hourly_sales, closed_hours(silver).repartition(1)),
        ("late_sales", lake.late_sales, late_lines(silver)),
    ]
    queries = []
    for name, path, rows in tables:
        writer = (
            rows.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", lake.checkpoint(name))
            .queryName(name)
        )
        queries.append(stop_if_late(silver.sparkSession, trigger.apply(writer).start()))
    return queries


def read_hourly(spark: SparkSession, lake: LakePaths, ended: bool = False) -> DataFrame:
    """On-time and late lines and sales of every hour published so far.

    ``ended`` says that no more lines will come: the hours still open then count as closed, and are summed from silver.
    """
    hours = spark.read.schema(HOURS).parquet(lake.hourly_sales)
    if ended:
        silver = with_hour(spark.read.schema(schema.silver_schema()).parquet(lake.silver))
        hours = hours.unionByName(_totals(silver.where(ON_TIME).join(hours, "hour", "left_anti")))
    late = _totals(spark.read.schema(LATE_LINES).parquet(lake.late_sales))
    both = hours.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))

    def total(column: str, is_late: bool):
        return F.coalesce(F.sum(F.when(F.col("late") == is_late, F.col(column))), F.lit(0))

    return both.groupBy("hour").agg(
        total("lines", False).alias("lines"),
        total("total_sales", False).cast("double").alias("total_sales"),
        total("lines", True).alias("late_lines"),
        total("total_sales", True).cast("double").alias("late_sales"),
    )
