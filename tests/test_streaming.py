"""Streaming stages on a small hand-made stream, with restarts between micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.lake import use_session_defaults
from orderlake.streaming import stages
from orderlake.streaming.dedup import first_seen, within_horizon

T1 = dt.datetime(2025, 1, 6, 10, 0, 0)
T2 = dt.datetime(2025, 1, 6, 11, 0, 0)
T3 = dt.datetime(2025, 1, 6, 12, 0, 0)
T3_LATER = dt.datetime(2025, 1, 6, 12, 30, 0)


def line(event_id, customer, day, sales, price, qty, mode, real, sched, ingested, **extra):
    row = {n: None for n in schema.EVENT_NAMES}
    row.update(
        Event_id=event_id,
        Customer_Id=customer,
        Order_Date=None if day is None else dt.date(2020, 3, day),
        Sales=None if sales is None else Decimal(sales),
        Product_Price=Decimal(price),
        Order_Item_Quantity=qty,
        Shipping_Mode=mode,
        Days_for_shipping_real=real,
        Days_for_shipment_scheduled=sched,
        Event_time=ingested - dt.timedelta(seconds=5),
        Order_Item_Discount_Rate=float("nan") if event_id == "e8" else 0.1,
    )
    row.update(extra)
    return tuple(row[n] for n in schema.EVENT_NAMES) + (ingested,)


BATCHES = [
    [
        line("e1", 1, 1, "100.00", "50.00", 2, "Ground", 5, 4, T1),
        line("e2", 1, 1, "30.00", "30.00", 1, "Air", 2, 1, T1),
        line("e2", 1, 1, "30.00", "30.00", 1, "Air", 2, 1, T1),
        line("e3", None, 1, "10.00", "10.00", 1, "Air", 1, 1, T1),
        line("e4", 2, 2, "0.00", "20.00", 3, "Ground", None, 2, T1),
    ],
    [
        line("e4", 2, 2, "60.00", "20.00", 3, "Ground", None, 2, T2),
        line("e5", 2, 2, "10.00", "-1.00", 1, "Air", 1, 1, T2),
        line("e6", 2, 2, "10.00", "10.00", 0, "Air", 1, 1, T2),
        line("e7", 2, 2, None, "10.00", 1, "Air", 1, 1, T2),
        line("e8", 3, None, "8.00", "8.00", 1, None, 3, 3, T2),
    ],
    [
        line("e1", 1, 1, "100.00", "50.00", 2, "Ground", 5, 4, T3),
        line("e9", 2, 1, "20.00", "10.00", 2, "Air", 1, 1, T3),
        # Two deliveries of e10 in one micro-batch; the earlier one must win.
        line("e10", 4, 3, "5.00", "5.00", 1, "Air", 1, 1, T3_LATER, Order_Status="LATER"),
        line("e10", 4, 3, "5.00", "5.00", 1, "Air", 1, 1, T3, Order_Status="FIRST"),
    ],
]


def _as_dict(df, key):
    return {r[key]: tuple(r)[1:3] for r in df.collect()}


def test_first_seen_keeps_nan_and_null_ids(spark, tmp_path):
    rows = [
        line(None, 1, 1, "1.00", "1.00", 1, "Air", 1, 1, T1),
        line(None, 1, 1, "2.00", "1.00", 1, "Air", 1, 1, T2),
        line("e8", 3, None, "8.00", "8.00", 1, None, 3, 3, T2),
    ]
    src = tmp_path / "src"
    spark.createDataFrame(rows, schema.lines_schema()).write.parquet(str(src))
    stream = spark.readStream.schema(schema.lines_schema()).parquet(str(src))
    q = (
        first_seen(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == 2
    null_row = out.filter(F.col("Event_id").isNull()).first()
    assert null_row.Sales == Decimal("1.00")
    assert out.filter(F.isnan("Order_Item_Discount_Rate")).count() == 1


def test_horizon_dedup_drops_copies_within_the_horizon(spark, tmp_path):
    base = dt.datetime(2025, 1, 6, 10, 0, 0)
    first = [
        line("h1", 1, 1, "1.00", "1.00", 1, "Air", 1, 1, base),
        line("h1", 1, 1, "1.00", "1.00", 1, "Air", 1, 1, base + dt.timedelta(hours=1)),
        line("h2", 1, 1, "2.00", "1.00", 1, "Air", 1, 1, base),
    ]
    later = [line("h1", 1, 1, "1.00", "1.00", 1, "Air", 1, 1, base + dt.timedelta(days=1))]
    src, out, ck = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ck")
    for batch in (first, later):
        spark.createDataFrame(batch, schema.lines_schema()).write.mode("append").parquet(str(src))
        stream = spark.readStream.schema(schema.lines_schema()).parquet(str(src))
        q = (
            within_horizon(stream, "7 days").writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", ck).trigger(availableNow=True).start()
        )
        q.awaitTermination()
    kept = spark.read.parquet(out)
    assert sorted(r.Event_id for r in kept.collect()) == ["h1", "h2"]


def test_state_stores_take_only_the_disk_that_they_fill(spark, tmp_path):
    use_session_defaults(spark)
    source = str(tmp_path / "in")
    spark.createDataFrame([("e1", T1)], "Event_id string, ingestion_time timestamp").write.parquet(source)
    rows = spark.readStream.schema("Event_id string, ingestion_time timestamp").parquet(source)
    local = Path(spark.sparkContext._temp_dir).parent
    before = set(local.rglob("MANIFEST-*"))
    query = first_seen(rows).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
    query.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    lists = set(local.rglob("MANIFEST-*")) - before
    assert lists
    assert max(f.stat().st_blocks * 512 for f in lists) < 1_000_000
