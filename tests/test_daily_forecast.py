"""The daily sales forecast: gap-free days, bounds, backtest, and short histories."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from orderlake.ml.daily_forecast import daily_sales_forecast, daily_sales_forecast_job
from orderlake.operators import marts
from orderlake.plans.silver_reports import silver_of

COLUMNS = "Order_Date date, Sales decimal(18,2), Product_Price decimal(18,2)"


def _lines(spark, sales):
    start = dt.date(2023, 1, 2)
    dated = [(start + dt.timedelta(i), Decimal(s), Decimal(1)) for i, s in sales.items()]
    return spark.createDataFrame([*dated, (None, Decimal(5), Decimal(1))], COLUMNS)


def test_weekly_sales_are_foreseen(spark):
    draw = random.Random(4)
    sales = {i: int((300 if i % 7 == 5 else 100) * draw.uniform(0.9, 1.1)) for i in range(400) if i % 7 != 6}
    rows = daily_sales_forecast(_lines(spark, sales)).orderBy("Order_Date").collect()
    assert len(rows) == 56 and [r["total_sales"] is None for r in rows] == [False] * 28 + [True] * 28
    for r in rows:  # Sundays have no sales at all
        expected = {5: 300, 6: 0}.get(r["Order_Date"].weekday(), 100)
        assert abs(r["forecast"] - expected) < 60


@pytest.mark.parametrize("days", [[], [0], [0, 40], range(20)])
def test_short_histories(spark, days):
    rows = daily_sales_forecast(_lines(spark, {i: 10 for i in days})).collect()
    assert len(rows) == (56 if len(days) else 0)
    assert all(0 <= r["forecast"] <= 20 for r in rows)


def test_backtest_is_near_the_mean_of_earlier_days_or_better(spark, sf001):
    rows = daily_sales_forecast_job(spark, sf001).orderBy("Order_Date").collect()
    known = [r for r in rows if r["total_sales"] is not None]
    first_known = known[0]["Order_Date"]
    earlier = marts.daily_sales(silver_of(spark, sf001)).where(f"Order_Date < '{first_known}'").toPandas()
    mean = earlier["total_sales"].sum() / ((first_known - min(earlier["Order_Date"])).days)
    truth = np.array([r["total_sales"] for r in known])
    error = np.sqrt(np.mean((truth - np.array([r["forecast"] for r in known])) ** 2))
    assert error <= 1.3 * np.sqrt(np.mean((truth - mean) ** 2))
