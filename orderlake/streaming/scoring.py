"""Predictions in real time: order events scored by the saved sales model as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schema
from orderlake.functions.codec import decode_records
from orderlake.lake import LakePaths, run_folder, use_session_defaults
from orderlake.ml import sales_model
from orderlake.operators.refine import valid_orders
from orderlake.plans.silver_reports import silver_of
from orderlake.streaming.dedup import first_seen, stop_if_late, wait_for_clock
from orderlake.streaming.jobs import feed_stream
from orderlake.streaming.stages import DRAIN, RECORD_PLACE, Trigger, await_all

CHECKPOINT = "sales_predictions"


def scored_events(records: DataFrame, model: PipelineModel) -> DataFrame:
    """One prediction per event of a stream of topic records, beside its true sales.

    Events are validated, then the earliest record of each event id counts, then the model's numeric inputs must be
    there. Labels that are null or new to the model are scored like any other. Works in the JVM alone.
    """
    decoded = decode_records(records.withColumnsRenamed(schema.RECORD_ORDER), keep=RECORD_PLACE)
    needed = ["Event_id", sales_model.LABEL, *sales_model.NUMERIC_INPUTS, *sales_model.CATEGORY_INPUTS, "Order_Date"]
    events = first_seen(
        valid_orders(decoded).select(*needed, *RECORD_PLACE), delivered=RECORD_PLACE[0], then=RECORD_PLACE
    )
    scored = sales_model.score(model, sales_model.training_rows(events))
    return scored.select("Event_id", F.col(sales_model.LABEL).cast("double").alias(sales_model.LABEL), "prediction")


def start_scoring(records: DataFrame, model: PipelineModel, lake: LakePaths, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Append the predictions to the lake's table; a restart neither skips nor repeats an event.

    The model is the one given at the start. Restart the query to put a newer one in service.
    """
    use_session_defaults(records.sparkSession)
    wait_for_clock(records.sparkSession, lake.checkpoint(CHECKPOINT))
    writer = (
        scored_events(records, model)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", lake.predictions)
        .option("checkpointLocation", lake.checkpoint(CHECKPOINT))
        .queryName(CHECKPOINT)
    )
    return stop_if_late(records.sparkSession, trigger.apply(writer).start())


def live_sales_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the order feed scored as it streams in, by a model trained on the order lines.

    The stream is stopped and started once more, which adds nothing.
    """
    lake = LakePaths(run_folder(spark, "lake"))
    training, _ = sales_model.split(sales_model.training_rows(silver_of(spark, tables_dir)))
    sales_model.save_model(sales_model.fit_sales_model(training), lake.model)
    for _ in range(2):
        await_all([start_scoring(feed_stream(spark, tables_dir), sales_model.load_model(lake.model), lake)])
    return spark.read.schema("Event_id string, Sales double, prediction double").parquet(lake.predictions)
