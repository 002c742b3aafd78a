"""Export import, envelope and export-to-silver jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake import schema
from orderlake.plans import export_jobs as E
from tests.frames import assert_matches_sql

CASES = [
    (E.export_import_job, E.EXPORT_IMPORT_SQL),
    (E.export_date_parsing_job, E.EXPORT_DATE_PARSING_SQL),
    (E.export_to_silver_job, E.EXPORT_TO_SILVER_SQL),
    (E.export_daily_sales_job, E.EXPORT_DAILY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_typed_cells(spark):
    row = {n: None for n in schema.EXPORT_NAMES}
    row.update({
        "Customer_Id": " 12", "Order_Id": "2.0", "Order_Item_Id": "+7", "Sales": "214.5800018310547",
        "Product_Price": "0.005", "Order_Date": " 1/31/2018 22:56", "Shipping_Date": "2018-02-03 10:00:00",
        "Order_Country": "México", "Customer_Zipcode": "00501", "Type": "",
        "Order_Item_Quantity": "3000000000",
    })
    raw = spark.createDataFrame([("f.csv", 2, *[row[n] for n in schema.EXPORT_NAMES])], schema.export_text_schema())
    out = E.import_export(raw).first()
    assert out.Customer_Id == 12 and out.Order_Id is None and out.Order_Item_Id == 7
    assert str(out.Sales) == "214.58" and str(out.Product_Price) == "0.01"
    assert out.Order_Date == dt.date(2018, 1, 31) and out.Shipping_Date == dt.date(2018, 2, 3)
    assert out.Order_Country == "México" and out.Customer_Zipcode == "00501" and out.Type is None
    assert out.Order_Item_Quantity is None


def test_envelope_ids_are_stable_and_distinct(spark, sf001):
    when = dt.datetime(2025, 1, 1, 12, 0, 0)
    a = E.event_envelope_job(spark, sf001, when)
    b = E.event_envelope_job(spark, sf001, when)
    keyed = a.filter("Order_Id IS NOT NULL AND Order_Item_Id IS NOT NULL")
    pairs = keyed.select("Order_Id", "Order_Item_Id").distinct().count()
    assert keyed.select("Event_id").distinct().count() == pairs
    joined = a.alias("a").join(b.alias("b"), ["source_file", "line_no"])
    assert joined.filter("a.Order_Id IS NOT NULL AND a.Order_Item_Id IS NOT NULL AND a.Event_id != b.Event_id").count() == 0
    unkeyed = a.filter("Order_Id IS NULL OR Order_Item_Id IS NULL")
    assert unkeyed.select("Event_id").distinct().count() == unkeyed.count()
    assert unkeyed.join(keyed, "Event_id").count() == 0
    assert a.select("Event_time").distinct().collect()[0][0] == when
