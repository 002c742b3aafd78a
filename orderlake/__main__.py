"""Command-line runner for the lake's jobs.

    python -m orderlake publish --export-dir DIR --root ROOT [--kafka HOST:PORT]
    python -m orderlake bronze  --root ROOT [--kafka HOST:PORT] [--continuous]
    python -m orderlake silver  --root ROOT [--continuous] [--max-files-per-trigger N]
    python -m orderlake gold    --root ROOT [--continuous] [--max-files-per-trigger N]
    python -m orderlake hourly  --root ROOT [--continuous]
    python -m orderlake rebuild --root ROOT
    python -m orderlake import  --export-dir DIR --root ROOT
    python -m orderlake train   --root ROOT
    python -m orderlake score   --root ROOT [--kafka HOST:PORT] [--continuous]
    python -m orderlake compact --root ROOT
    python -m orderlake repair  --root ROOT
    python -m orderlake erase   --customers FILE --root ROOT

``publish`` imports export CSV files and publishes them as keyed JSON records to the topic.
``bronze``, ``silver`` and ``gold`` run the streaming stages under the lake root, draining the
available input and stopping unless ``--continuous`` is given; ``gold`` runs its three queries
concurrently and returns when any of them stops. ``hourly`` publishes each hour's sales once it has closed, and keeps
lines that land later apart. ``rebuild`` computes silver anew from all of bronze
and replaces it for readers; ``import`` adds export files straight to silver. ``train`` fits the sales model on silver,
logs the holdout RMSE and saves the model under the root; ``score`` streams the topic's events through it.
``compact`` merges small silver files, ``repair`` takes out lines that were imported twice, and ``erase`` nulls the
personal details of the customers whose ids FILE lists, one a line, and prints the older files still to
remove. Without ``--kafka`` the topic is a
folder of record files under the root.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderlake.lake import LakePaths, use_session_defaults
from orderlake.ml import sales_model
from orderlake.operators.exports import import_export
from orderlake.plans import compaction, repairs
from orderlake.plans.export_jobs import export_records, import_into_silver
from orderlake.plans.silver_table import imports_table, read_silver, rebuild_silver, silver_table
from orderlake.sources.export_csv import scan_export_files
from orderlake.sources.topic import DEFAULT_TOPIC, publish_to_folder, publish_to_kafka, read_kafka_stream, read_record_files_stream
from orderlake.streaming import hourly, scoring, stages

log = logging.getLogger("orderlake")


def _trigger(args) -> stages.Trigger:
    return stages.Trigger(available_now=not args.continuous, interval=args.interval)


def publish(spark: SparkSession, args) -> None:
    records = export_records(import_export(scan_export_files(spark, args.export_dir)))
    if args.kafka:
        publish_to_kafka(records, args.kafka, args.topic, order_by=["Event_time", "Event_id"])
    else:
        publish_to_folder(records, LakePaths(args.root).topic, args.topic, order_by=["Event_time", "Event_id"])


def bronze(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    records = read_kafka_stream(spark, args.kafka, args.topic) if args.kafka else read_record_files_stream(spark, lake.topic)
    stages.await_all([stages.start_bronze(records, lake, _trigger(args), args.writers_per_day)])


def silver(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    bronze_rows = stages.read_bronze_stream(spark, lake.bronze, args.max_files_per_trigger)
    stages.await_all([stages.start_silver(bronze_rows, lake, _trigger(args), args.writers_per_day)])


def gold(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    silver_rows = stages.read_silver_stream(spark, lake.silver, args.max_files_per_trigger)
    queries = stages.start_gold(silver_rows, lake, _trigger(args))
    stages.await_until_one_stops(spark, queries, _trigger(args))


def hourly_sales(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    queries = hourly.start_hourly(stages.read_silver_stream(spark, lake.silver), lake, _trigger(args))
    stages.await_until_one_stops(spark, queries, _trigger(args))


def rebuild(spark: SparkSession, args) -> None:
    rebuild_silver(spark, LakePaths(args.root))


def import_lines(spark: SparkSession, args) -> None:
    import_into_silver(import_export(scan_export_files(spark, args.export_dir)), LakePaths(args.root))


def train(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    silver_rows = read_silver(spark, lake)
    training, holdout = sales_model.split(sales_model.training_rows(silver_rows))
    model = sales_model.fit_sales_model(training)
    error = sales_model.rmse(sales_model.score(model, holdout))
    sales_model.save_model(model, lake.model)
    log.warning("holdout RMSE %.4f; model saved to %s", error, lake.model)
    print(f"RMSE: {error}")


def compact(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    for table in (silver_table(spark, lake), imports_table(spark, lake)):
        print(f"{compaction.compact(table)} files merged under {table.landing}")


def repair(spark: SparkSession, args) -> None:
    repairs.repair_second_import(spark, LakePaths(args.root))


def erase(spark: SparkSession, args) -> None:
    customers = spark.read.text(args.customers).select(F.trim("value").try_cast("bigint").alias("Customer_Id"))
    for path in repairs.erase_customers(spark, LakePaths(args.root), customers):
        print(f"remove {path}")


def score(spark: SparkSession, args) -> None:
    lake = LakePaths(args.root)
    records = read_kafka_stream(spark, args.kafka, args.topic) if args.kafka else read_record_files_stream(spark, lake.topic)
    stages.await_all([scoring.start_scoring(records, sales_model.load_model(lake.model), lake, _trigger(args))])


COMMANDS = {
    "publish": publish,
    "bronze": bronze,
    "silver": silver,
    "gold": gold,
    "hourly": hourly_sales,
    "rebuild": rebuild,
    "import": import_lines,
    "train": train,
    "score": score,
    "compact": compact,
    "repair": repair,
    "erase": erase,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--root", required=True, help="lake root: any Hadoop file system URI")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; without it the topic is a folder")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--export-dir", help="folder of export CSV files (publish, import)")
    parser.add_argument("--customers", help="text file of customer ids (erase)")
    parser.add_argument("--continuous", action="store_true", help="keep streaming instead of draining")
    parser.add_argument("--interval", default=None, help="processing-time trigger, e.g. '1 minute'")
    parser.add_argument(
        "--max-files-per-trigger",
        type=int,
        default=None,
        help="cap on table files per micro-batch for silver and gold, so a backlog drains in steps",
    )
    parser.add_argument(
        "--writers-per-day",
        type=int,
        default=None,
        help="tasks that write one day of a micro-batch (bronze, silver); an eighth of the shuffle width by default",
    )
    args = parser.parse_args(argv)
    spark = use_session_defaults(SparkSession.builder.appName(f"orderlake-{args.command}").getOrCreate())
    COMMANDS[args.command](spark, args)


if __name__ == "__main__":
    main()
