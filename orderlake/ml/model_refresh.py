"""Refitting the sales model on newer lines, and putting it in service only if it predicts better."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lake import LakePaths, run_folder
from orderlake.ml import sales_model
from orderlake.plans.silver_reports import silver_of

IN_SERVICE_SINCE = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
REFITTED_AT = dt.datetime(2025, 2, 17, tzinfo=dt.timezone.utc)


def ingested(silver: DataFrame, since: dt.datetime | None = None, before: dt.datetime | None = None) -> DataFrame:
    """Lines that the model can use, ingested within a time."""
    rows = silver if since is None else silver.where(F.col("ingestion_time") >= F.lit(since))
    return sales_model.training_rows(rows if before is None else rows.where(F.col("ingestion_time") < F.lit(before)))


def serve_the_better(candidate: PipelineModel, test: DataFrame, path: str) -> tuple[float | None, float | None, bool]:
    """Replace the model saved under ``path`` by the candidate if that errs less on ``test``.

    Returns the error of the saved model, that of the candidate, and whether it replaced the other. Ties, and tests
    without rows, leave the saved one in service.
    """
    if test.isEmpty():
        return None, None, False
    now, then = (sales_model.rmse(sales_model.score(m, test)) for m in (sales_model.load_model(path), candidate))
    if then < now:
        sales_model.save_model(candidate, path)
    return now, then, then < now


def sales_model_refresh_job(
    spark: SparkSession, tables_dir: str, since: dt.datetime = IN_SERVICE_SINCE, refitted: dt.datetime = REFITTED_AT
) -> DataFrame:
    """The model in service and one refitted later, both tried on lines ingested after that."""
    path = LakePaths(run_folder(spark, "lake")).model
    silver = silver_of(spark, tables_dir)
    old, new, test = ingested(silver, before=since), ingested(silver, before=refitted), ingested(silver, since=refitted).persist()
    try:
        sales_model.save_model(sales_model.fit_sales_model(old), path)
        now, then, better = serve_the_better(sales_model.fit_sales_model(new), test, path)
        tested = test.count()
        rows = [("current", old.count(), tested, now, not better), ("candidate", new.count(), tested, then, better)]
    finally:
        test.unpersist()
    return spark.createDataFrame(rows, "model string, training_rows bigint, test_rows bigint, rmse double, in_service boolean")
