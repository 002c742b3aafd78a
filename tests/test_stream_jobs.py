"""Streaming jobs over the record feed agree with their batch counterparts."""

from __future__ import annotations

import pytest
from orderlake.streaming import stages


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory) -> str:
    """The tables, each a folder of several files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("order_feed", "order_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_a_busy_order_date_is_spread_over_several_files(spark, monkeypatch):
    monkeypatch.setattr(stages, "files_per_folder", lambda _: 25)
    monkeypatch.setattr(stages, "LINES_PER_FILE", 10)
    lines = spark.range(35).selectExpr("date'2025-01-01' AS Order_Date")
    assert stages.files_per_order_date(lines) == 4
    assert stages.files_per_order_date(lines.limit(0)) == 1
