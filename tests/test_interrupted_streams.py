"""Streams stopped with input waiting, rows dropped as late, and queries that stop beside others."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest

from orderlake.lake import LakePaths
from orderlake.operators import refine
from orderlake.plans.silver_reports import read_lines, silver_of
from orderlake.streaming import stages
from orderlake.streaming.dedup import require_none_late, stop_if_late


def _bronze(spark, tables, lake, files):
    """Bronze as so many files, and the silver ids expected of them."""
    lines = refine.with_event_date_parts(read_lines(spark, tables))
    for i in range(files):
        lines.where(f"pmod(hash(Event_id), {files}) = {i}").drop("year", "month", "day").coalesce(1).write.mode("append").parquet(lake.bronze)
    return sorted(str(r[0]) for r in refine.silver_lines(lines).select("Event_id").collect())


def test_a_stream_stopped_with_files_waiting_goes_on_where_it_was(spark, odd, tmp_path):
    lake = LakePaths(str(tmp_path))
    expected = _bronze(spark, odd, lake, files=5)
    waiting = []
    for _ in range(2):
        query = stages.start_silver(stages.read_bronze_stream(spark, lake.bronze, 1), lake)
        while query.isActive and not query.recentProgress:
            time.sleep(0.05)
        query.stop()
        waiting.append(len(list((tmp_path / "checkpoints/silver_orders/commits").glob("[0-9]*"))))
    assert waiting[0] < 5
    stages.await_all([stages.start_silver(stages.read_bronze_stream(spark, lake.bronze, 1), lake)])
    assert sorted(str(r[0]) for r in spark.read.parquet(lake.silver).select("Event_id").collect()) == expected


def test_none_of_three_running_queries_is_left_when_one_stops(spark, sf0001, tmp_path):
    lake = LakePaths(str(tmp_path))
    refine.with_order_date_parts(silver_of(spark, sf0001)).drop("year", "month", "day").coalesce(1).write.parquet(lake.silver)
    continuous = stages.Trigger(available_now=False, interval="1 second")
    queries = stages.start_gold(stages.read_silver_stream(spark, lake.silver), lake, continuous)
    stopper = threading.Timer(3, queries[1].stop)
    stopper.start()
    stages.await_until_one_stops(spark, queries, continuous)
    stopper.join()
    assert len(queries) == 3 and not any(q.isActive for q in queries)


def test_a_running_query_that_drops_late_rows_is_stopped(spark, tmp_path):
    source = str(tmp_path / "source")
    schema = "id string, at timestamp"
    noon = dt.datetime(2025, 1, 1, 12)

    def land(*rows):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(source)

    land(("a", noon))
    rows = spark.readStream.schema(schema).parquet(source).withWatermark("at", "0 seconds").dropDuplicates(["id", "at"])
    writer = rows.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint")).queryName("watched")
    query = stop_if_late(spark, writer.trigger(processingTime="100 milliseconds").start())
    query.processAllAvailable()
    land(("b", noon - dt.timedelta(hours=1)))  # as after a clock that stepped back
    assert query.awaitTermination(60)
    with pytest.raises(RuntimeError, match="dropped 1 rows as late"):
        require_none_late(query)
