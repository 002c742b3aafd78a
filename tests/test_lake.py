"""Lake locations: one root for everything, scratch space from the session's shared folder."""

from __future__ import annotations

from orderlake.lake import LakePaths, run_folder, shared_root
from orderlake.plans import versions


def test_every_location_is_under_the_root():
    lake = LakePaths("s3a://bucket/lake/")
    paths = [lake.topic, lake.bronze, lake.silver, lake.gold_sales, lake.gold_customers, lake.gold_shipping, lake.model]
    paths += [lake.checkpoint(q) for q in ["bronze_orders", "silver_orders", "gold_sales"]]
    assert all(p.startswith("s3a://bucket/lake/") and "//" not in p[len("s3a://"):] for p in paths)
    assert len(set(paths)) == len(paths)


def test_scratch_comes_from_the_configured_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_versions_publish_only_complete_writes(spark, tmp_path):
    root = str(tmp_path / "table")
    first = versions.new_version_path(root, "v=", 1)
    spark.range(3).write.parquet(first)
    unfinished = versions.new_version_path(root, "v=", 2)
    (tmp_path / "table" / unfinished.rsplit("/", 1)[1]).mkdir()
    assert [n for n, _ in versions.published(spark, root, "v=")] == [1]
    assert versions.latest(spark, root, "v=").endswith(first.rsplit("/", 1)[1])
    assert versions.next_number(spark, root, "v=") == 2
    versions.mark_published(spark, unfinished)
    assert versions.next_number(spark, root, "v=") == 3


def test_a_published_batch_is_not_written_again(spark, tmp_path):
    root = str(tmp_path / "table")
    assert versions.newest(spark, root, "v=") is None
    crashed = versions.new_batch_path(spark, root, "v=", "query.0")
    (tmp_path / "table" / crashed.rsplit("/", 1)[1]).mkdir(parents=True)
    again = versions.new_batch_path(spark, root, "v=", "query.0")
    assert again and again != crashed
    spark.range(1).write.parquet(again)
    assert versions.new_batch_path(spark, root, "v=", "query.0") is None
    assert "v=00000000000000000001-query.1-" in versions.new_batch_path(spark, root, "v=", "query.1")
