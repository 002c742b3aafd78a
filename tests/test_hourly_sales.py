"""Hourly sales: each hour appended once after it closes, late lines kept apart, whatever the commits and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake import schema
from orderlake.lake import LakePaths
from orderlake.streaming import hourly, stages

DAY = dt.datetime(2025, 1, 1)


def at(hours, **more):
    return DAY + dt.timedelta(hours=hours, **more)


# Made-up silver lines in order of ingestion: publish time, ingestion time, sales.
LINES = [
    (at(0), at(0), "1.10"),
    (at(0, minutes=59), at(1), "2.20"),
    (at(5), at(1), "7.00"),
    (None, at(1), "50.00"),
    (at(0, minutes=5), at(2, microseconds=-1), "4.00"),
    (at(0, minutes=6), at(2), "8.00"),
    (at(1), at(2), "16.00"),
    (at(-30), at(2), "32.00"),
    (at(0), at(9), "0.50"),
    (at(9), at(9), "0.25"),
]


def _land(spark, lake, lines):
    columns = "Event_time timestamp, ingestion_time timestamp, Sales decimal(18,2), Event_id string"
    rows = spark.createDataFrame([(e, i, Decimal(s), f"{e}{i}") for e, i, s in lines], columns)
    rows = rows.selectExpr("*", "2025 AS year", "1 AS month", "1 AS day")
    rows.write.mode("append").partitionBy(*schema.PARTITION_COLUMNS).parquet(lake.silver)


def _drain(spark, lake):
    stages.await_all(hourly.start_hourly(stages.read_silver_stream(spark, lake.silver), lake))
    return {r["hour"]: (r["lines"], r["total_sales"]) for r in spark.read.parquet(lake.hourly_sales).collect()}


@pytest.mark.parametrize("cuts", [[10], [1, 2, 6, 7, 9, 10], [5, 10]])
def test_commits_and_restarts_do_not_change_hours(spark, tmp_path, cuts):
    lake = LakePaths(str(tmp_path))
    published = {}
    for start, end in zip([0, *cuts], cuts):
        _land(spark, lake, LINES[start:end])
        _drain(spark, lake)
        now = _drain(spark, lake)
        assert published.items() <= now.items()
        published = now
    assert published == {at(0): (3, Decimal("7.30")), at(1): (1, Decimal("16.00")), at(5): (1, Decimal("7.00"))}
    assert spark.read.parquet(lake.hourly_sales).count() == 3
    rows = hourly.read_hourly(spark, lake, ended=True).collect()
    assert {tuple(r) for r in rows} == {
        (at(-30), 0, 0.0, 1, 32.0),
        (at(0), 3, 7.3, 2, 8.5),
        (at(1), 1, 16.0, 0, 0.0),
        (at(5), 1, 7.0, 0, 0.0),
        (at(9), 1, 0.25, 0, 0.0),
    }
    assert len(rows) == 5


def test_an_hour_waits_for_a_line_after_its_close(spark, tmp_path):
    lake = LakePaths(str(tmp_path))
    _land(spark, lake, LINES[:5])
    assert _drain(spark, lake) == {}
    _land(spark, lake, LINES[5:6])
    assert _drain(spark, lake) == {at(0): (3, Decimal("7.30"))}
