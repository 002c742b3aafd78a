"""The streaming lake: topic to bronze, bronze to silver, silver to three gold tables.

Each stage is a Structured Streaming query whose sink is the next stage's source, with its
own checkpoint, so a restart resumes every query exactly where it stopped:

* bronze: decode records, stamp the micro-batch start as ``ingestion_time``, partition by the
  UTC date of the publish time, append (the file sink's commit log makes each row land once);
* silver: follow the committed bronze files, keep valid lines, keep the first delivery of each
  event id, partition by order date, append;
* gold: three running aggregates of silver in complete mode, each published per trigger as a
  whole new snapshot stamped with ``processed_time``.

The shuffle width of a stateful query is frozen in its checkpoint at the first start; set
``spark.sql.shuffle.partitions`` for the target scale before that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake import schema
from orderlake.functions.codec import decode_records
from orderlake.lake import LakePaths, use_session_defaults
from orderlake.operators import marts, refine
from orderlake.streaming.dedup import first_seen, require_none_late, stop_if_late, wait_for_clock
from orderlake.streaming.snapshot import SnapshotSink


@dataclass(frozen=True)
class Trigger:
    """How a query is driven: drain what is there and stop, or run on an interval."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


DRAIN = Trigger(available_now=True)


def stamp_ingestion(rows: DataFrame) -> DataFrame:
    """Stamp rows with the start time of the micro-batch that lands them."""
    return rows.withColumn("ingestion_time", F.current_timestamp())


RECORD_PLACE = list(schema.RECORD_ORDER.values())


def bronze_rows(records: DataFrame) -> DataFrame:
    """Bronze rows of topic records: decoded events, ingestion stamp, event-date parts.

    Each row keeps its record's time, partition and offset.
    """
    decoded = decode_records(records.withColumnsRenamed(schema.RECORD_ORDER), keep=RECORD_PLACE)
    return refine.with_event_date_parts(stamp_ingestion(decoded))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver rows of a bronze stream: valid lines, first delivery per event id, order-date parts.

    Validation comes first, so an invalid copy never hides a later valid one. Of copies that were
    ingested together, the earliest record counts.
    """
    lines = bronze.select(*schema.EVENT_NAMES, "ingestion_time", *RECORD_PLACE)
    return refine.with_order_date_parts(first_seen(refine.valid_orders(lines), then=RECORD_PLACE))


def gold_rows(silver: DataFrame) -> dict[str, DataFrame]:
    """The three gold aggregates of a silver stream, each stamped with its batch start."""
    return {name: marts.with_processing_stamp(build(silver)) for name, build in marts.MARTS.items()}


def read_bronze_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a bronze table: each committed file once, uncommitted files ignored."""
    return _follow(spark, path, schema.bronze_file_schema(), max_files_per_trigger)


def read_silver_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a silver table like a bronze one."""
    return _follow(spark, path, schema.silver_schema(), max_files_per_trigger)


def _follow(spark: SparkSession, path: str, columns: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(columns).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def files_per_folder(spark: SparkSession) -> int:
    """Files a micro-batch may write into one date folder: an eighth of the shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


# Lines of one order date that one task writes, where the dates to come are known.
LINES_PER_FILE = 1_000_000


def files_per_order_date(bronze: DataFrame) -> int:
    """Files that the busiest order date of ``bronze`` needs, up to ``files_per_folder``.

    A drained backlog spans many dates, and each would else get as many files as a live batch's one busy day.
    """
    busiest = bronze.groupBy("Order_Date").count().agg(F.max("count")).first()[0] or 0
    return min(files_per_folder(bronze.sparkSession), 1 + busiest // LINES_PER_FILE)


def clustered_by_date(rows: DataFrame, salt_of: list[str] | None = None, spread: int | None = None) -> DataFrame:
    """Cluster a micro-batch by its date folders, spreading each folder over a few tasks.

    Without clustering every task writes a file into every folder it touches. Clustering on the
    date alone would send a hot day, which is most of a batch in a live stream, to one task;
    a salt hashed from ``salt_of`` (the event id by default) spreads every folder over at most
    ``spread`` tasks and files (by default an eighth of the shuffle width, so hundreds of tasks
    on a large cluster). The salt columns must vary from row to row: bronze uses the record's
    topic position, because undecodable records all have a null event id.
    """
    width = spread or files_per_folder(rows.sparkSession)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_of or ["Event_id"])]), F.lit(width))
    return rows.repartition(*[F.col(c) for c in schema.PARTITION_COLUMNS], salt)


def start_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    trigger: Trigger = DRAIN,
    salt_of: list[str] | None = None,
    spread: int | None = None,
) -> StreamingQuery:
    """Append a stream to a table partitioned by year, month and day, few files per folder.

    ``spread`` is the number of tasks that write one day of a micro-batch. Most of a live batch is one day, so raise it
    where landing that day takes too long; every task adds a file.
    """
    writer = (
        clustered_by_date(rows, salt_of, spread).writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*schema.PARTITION_COLUMNS)
        .queryName(name)
    )
    return trigger.apply(writer).start()


def start_bronze(records: DataFrame, lake: LakePaths, trigger: Trigger = DRAIN, spread: int | None = None) -> StreamingQuery:
    """Append decoded topic records to bronze; ``spread`` as in ``start_append``."""
    use_session_defaults(records.sparkSession)
    rows = bronze_rows(records)
    return start_append(rows, lake.bronze, lake.checkpoint("bronze_orders"), "bronze_orders", trigger, RECORD_PLACE, spread)


def start_silver(bronze: DataFrame, lake: LakePaths, trigger: Trigger = DRAIN, spread: int | None = None) -> StreamingQuery:
    """Append refined bronze rows to silver; ``spread`` as in ``start_append``."""
    use_session_defaults(bronze.sparkSession)
    wait_for_clock(bronze.sparkSession, lake.checkpoint("silver_orders"))
    checkpoint = lake.checkpoint("silver_orders")
    query = start_append(silver_rows(bronze), lake.silver, checkpoint, "silver_orders", trigger, spread=spread)
    return stop_if_late(bronze.sparkSession, query)


GOLD_TABLES = {
    "sales_summary": ("gold_sales", "gold_sales"),
    "customer_sales": ("gold_customers", "gold_customer"),
    "shipping_performance": ("gold_shipping", "gold_shipping"),
}


def gold_path(lake: LakePaths, name: str) -> str:
    return getattr(lake, GOLD_TABLES[name][0])


def start_gold(silver: DataFrame, lake: LakePaths, trigger: Trigger = DRAIN, names: list[str] | None = None) -> list[StreamingQuery]:
    """Start the gold aggregates over one silver stream definition as concurrent queries."""
    use_session_defaults(silver.sparkSession)
    queries = []
    for name, rows in gold_rows(silver).items():
        if names is not None and name not in names:
            continue
        _, checkpoint = GOLD_TABLES[name]
        writer = (
            rows.writeStream.outputMode("complete")
            .foreachBatch(SnapshotSink(gold_path(lake, name)))
            .option("checkpointLocation", lake.checkpoint(checkpoint))
            .queryName(checkpoint)
        )
        queries.append(trigger.apply(writer).start())
    return queries


def await_any(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 0.5) -> StreamingQuery:
    """Block until any of the queries stops and return it; a failed query raises its error.

    Each query is polled rather than waiting on the session's termination signal, which a
    query that finished before the call would never raise again.
    """
    while True:
        for q in queries:
            if q.awaitTermination(poll_seconds) or not q.isActive:
                error = q.exception()
                if error is not None:
                    raise error
                require_none_late(q)
                return q


def await_all(queries: list[StreamingQuery]) -> None:
    """Block until every query has stopped, raising the first error.

    Rows that a query dropped as late are an error too: no stage of the lake may lose any.
    """
    for q in queries:
        q.awaitTermination()
        require_none_late(q)


def await_until_one_stops(spark: SparkSession, queries: list[StreamingQuery], trigger: Trigger = DRAIN) -> None:
    """Return when any query stops, leaving none running.

    Queries that drain what is there are left to finish; continuous ones are stopped. If the query
    that stopped has failed, the others are stopped and its error is raised.
    """
    try:
        await_any(spark, queries)
        if trigger.available_now:
            await_all(queries)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_lake(spark: SparkSession, records: DataFrame, lake: LakePaths, max_files_per_trigger: int | None = None) -> None:
    """Drain the topic through bronze, silver and the three gold tables, stage after stage."""
    await_all([start_bronze(records, lake)])
    spread = files_per_order_date(spark.read.schema(schema.bronze_file_schema()).parquet(lake.bronze))
    await_all([start_silver(read_bronze_stream(spark, lake.bronze, max_files_per_trigger), lake, spread=spread)])
    await_until_one_stops(spark, start_gold(read_silver_stream(spark, lake.silver, max_files_per_trigger), lake))
