"""Import of export files dropped into a folder, as a stream.

The file source remembers in its checkpoint which files it has taken, so after a restart only
files that arrived since are read. Every micro-batch is scanned with exact line numbers and
typed like a batch import, then written as a new version folder ``batch=<number>-<query>.<id>-<token>`` of the
target table, published by Spark's ``_SUCCESS`` marker (see ``orderlake.plans.versions``). A
batch replayed after a failure finds its output already published and writes nothing; a crashed
attempt leaves an unpublished folder that readers skip. With a new checkpoint on an existing table,
files whose names were imported before are left out of its first batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.exports import typed_export
from orderlake.plans import versions
from orderlake.schema import export_text_schema
from orderlake.sources.export_csv import read_export_lines_stream, scan_export_batch

PREFIX = "batch="


def _writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = versions.new_batch_path(spark, target, PREFIX, versions.batch_tag(batch, batch_id))
        if path is None or batch.isEmpty():
            return
        if batch_id == 0:  # a new checkpoint reads every file again
            imported = read_imported(spark, target).select("source_file").distinct()
            name = F.element_at(F.split("_path", "/"), -1)
            batch = batch.join(imported, name == F.col("source_file"), "left_anti")
            if batch.isEmpty():
                return
        typed_export(scan_export_batch(batch)).write.mode("errorifexists").parquet(path)

    return write


def start_export_import(spark: SparkSession, folder: str, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start importing CSV files that land in ``folder`` into the table at ``target``."""
    writer = (
        read_export_lines_stream(spark, folder)
        .writeStream.foreachBatch(_writer(target))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_imported(spark: SparkSession, target: str) -> DataFrame:
    """The imported lines of every published batch."""
    paths = [path for _, path in versions.published(spark, target, PREFIX)]
    if not paths:
        return typed_export(spark.createDataFrame([], export_text_schema()))
    return spark.read.parquet(*paths)
