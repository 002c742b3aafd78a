"""Batch silver jobs against independent DuckDB SQL, on regular and on odd tables."""

from __future__ import annotations

import pytest

from orderlake.plans import silver_reports as R
from tests.frames import assert_matches_sql

CASES = [
    (R.valid_orders_job, R.VALID_ORDERS_SQL),
    (R.dedup_events_job, R.DEDUP_EVENTS_SQL),
    (R.daily_sales_job, R.DAILY_SALES_SQL),
    (R.customer_sales_job, R.CUSTOMER_SALES_SQL),
    (R.shipping_performance_job, R.SHIPPING_PERFORMANCE_SQL),
    (R.event_date_parts_job, R.EVENT_DATE_PARTS_SQL),
    (R.order_date_parts_job, R.ORDER_DATE_PARTS_SQL),
    (R.calendar_features_job, R.CALENDAR_FEATURES_SQL),
    (R.pii_column_drop_job, R.PII_COLUMN_DROP_SQL),
    (R.silver_rows_job, R.SILVER_ROWS_SQL),
    (R.daily_sales_by_market_job, R.DAILY_SALES_BY_MARKET_SQL),
    (R.customer_sales_top_job, R.CUSTOMER_SALES_TOP_SQL),
    (R.customer_retention_job, R.CUSTOMER_RETENTION_SQL),
    (R.products_bought_together_job, R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (R.silver_rejects_job, R.SILVER_REJECTS_SQL),
    (R.late_arrivals_job, R.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_daily_sales_expected_shape(spark, sf001):
    out = R.daily_sales_job(spark, sf001)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["date", "double", "double"]
