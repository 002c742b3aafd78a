"""Restarts, changed file splits and malformed records never lose rows silently."""

from __future__ import annotations

import json
import os
import time

import pytest

from orderlake import schema
from orderlake.sources.export_csv import numbered_lines, read_raw_lines
from orderlake.streaming.dedup import checkpoint_watermark, wait_for_clock


def test_line_numbers_survive_other_file_splits(spark, tmp_path):
    header = ",".join(schema.EXPORT_NAMES)
    with open(tmp_path / "export.csv", "w", encoding="latin-1") as file:
        file.write(header + "\n")
        file.writelines(f"{i},{'x' * 400}\n" for i in range(30_000))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    try:
        lines, _ = numbered_lines(read_raw_lines(spark, str(tmp_path)))
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "5")
        numbers = {r["line_no"] for r in lines.select("line_no").collect()}
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert numbers == set(range(1, 30_002))


def test_a_clock_behind_the_watermark_is_refused(spark, tmp_path):
    os.makedirs(tmp_path / "offsets")
    ahead = int((time.time() + 3600) * 1000)
    (tmp_path / "offsets" / "7").write_text("v1\n" + json.dumps({"batchWatermarkMs": ahead}) + "\n{}\n")
    assert checkpoint_watermark(spark, str(tmp_path)) == ahead / 1000
    with pytest.raises(RuntimeError, match="behind the watermark"):
        wait_for_clock(spark, str(tmp_path))
    wait_for_clock(spark, str(tmp_path / "none"))
