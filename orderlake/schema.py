"""The order-line event: one field list from which every schema of the lake is derived.

An order-line event is a flat record of order, item, customer, product and shipping
attributes plus an event id and a publish time. The same 55 fields travel as CSV cells in the
order export, as a JSON object on the order topic, and as typed columns in the bronze and
silver tables. Ids are 64-bit, money is ``decimal(18,2)`` so sums are exact, and dates are
calendar dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 55 event fields in event order, with their lake types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Type", T.StringType()),
    ("Days_for_shipping_real", T.IntegerType()),
    ("Days_for_shipment_scheduled", T.IntegerType()),
    ("Benefit_per_order", MONEY),
    ("Sales_per_customer", MONEY),
    ("Delivery_Status", T.StringType()),
    ("Late_delivery_risk", T.IntegerType()),
    ("Category_Id", T.LongType()),
    ("Category_Name", T.StringType()),
    ("Customer_City", T.StringType()),
    ("Customer_Country", T.StringType()),
    ("Customer_Email", T.StringType()),
    ("Customer_Fname", T.StringType()),
    ("Customer_Id", T.LongType()),
    ("Customer_Lname", T.StringType()),
    ("Customer_Password", T.StringType()),
    ("Customer_Segment", T.StringType()),
    ("Customer_State", T.StringType()),
    ("Customer_Street", T.StringType()),
    ("Customer_Zipcode", T.StringType()),
    ("Department_Id", T.LongType()),
    ("Department_Name", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Market", T.StringType()),
    ("Order_City", T.StringType()),
    ("Order_Country", T.StringType()),
    ("Order_Customer_Id", T.LongType()),
    ("Order_Date", T.DateType()),
    ("Order_Id", T.LongType()),
    ("Order_Item_Cardprod_Id", T.LongType()),
    ("Order_Item_Discount", MONEY),
    ("Order_Item_Discount_Rate", T.DoubleType()),
    ("Order_Item_Id", T.LongType()),
    ("Order_Item_Product_Price", MONEY),
    ("Order_Item_Profit_Ratio", T.DoubleType()),
    ("Order_Item_Quantity", T.IntegerType()),
    ("Sales", MONEY),
    ("Order_Item_Total", MONEY),
    ("Order_Profit_Per_Order", MONEY),
    ("Order_Region", T.StringType()),
    ("Order_State", T.StringType()),
    ("Order_Status", T.StringType()),
    ("Order_Zipcode", T.StringType()),
    ("Product_Card_Id", T.LongType()),
    ("Product_Category_Id", T.LongType()),
    ("Product_Description", T.StringType()),
    ("Product_Image", T.StringType()),
    ("Product_Name", T.StringType()),
    ("Product_Price", MONEY),
    ("Product_Status", T.StringType()),
    ("Shipping_Date", T.DateType()),
    ("Shipping_Mode", T.StringType()),
    ("Event_id", T.StringType()),
    ("Event_time", T.TimestampType()),
]

EVENT_NAMES: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_TYPES: dict[str, T.DataType] = dict(EVENT_FIELDS)

# The export carries every event field except the two the publisher adds.
ENVELOPE_NAMES = ["Event_id", "Event_time"]
EXPORT_NAMES: list[str] = [n for n in EVENT_NAMES if n not in ENVELOPE_NAMES]

# CSV headers of the order export that are not simply the field name with spaces for
# underscores.
SPECIAL_HEADERS: dict[str, str] = {
    "Days_for_shipping_real": "Days for shipping (real)",
    "Days_for_shipment_scheduled": "Days for shipment (scheduled)",
    "Late_delivery_risk": "Late_delivery_risk",
    "Order_Date": "order date (DateOrders)",
    "Shipping_Date": "shipping date (DateOrders)",
}

# Personal fields that no job reads; dropped before storage when privacy is asked for.
PII_FIELDS = ["Customer_Password", "Customer_Email", "Customer_Fname", "Customer_Lname", "Customer_Street"]

PARTITION_COLUMNS = ["year", "month", "day"]


def export_header(field: str) -> str:
    """The CSV header under which the order export writes ``field``."""
    return SPECIAL_HEADERS.get(field, field.replace("_", " "))


def field_for_header(header: str) -> str:
    """Map a CSV header back to its event field name.

    Parentheses are dropped and spaces become underscores; the two ``(DateOrders)`` headers
    name the order and shipping dates.
    """
    text = header.strip()
    lowered = text.lower()
    if lowered == "order date (dateorders)":
        return "Order_Date"
    if lowered == "shipping date (dateorders)":
        return "Shipping_Date"
    return text.replace("(", "").replace(")", "").strip().replace(" ", "_")


def event_schema() -> T.StructType:
    """The 55 nullable event fields: the wire schema of the topic's JSON value."""
    return T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])


def export_text_schema(with_source: bool = True) -> T.StructType:
    """The 53 export columns as text, optionally led by ``source_file`` and ``line_no``."""
    head = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    cols = [T.StructField(n, T.StringType(), True) for n in EXPORT_NAMES]
    return T.StructType((head if with_source else []) + cols)


def bronze_schema() -> T.StructType:
    """Event fields, the ingestion stamp and the event-date partition columns."""
    return T.StructType(
        list(event_schema().fields)
        + [T.StructField("ingestion_time", T.TimestampType(), True)]
        + [T.StructField(p, T.IntegerType(), True) for p in PARTITION_COLUMNS]
    )


# Where a record stands in its topic: the record's columns, and their names in the bronze files.
RECORD_ORDER = {"timestamp": "record_time", "partition": "record_partition", "offset": "record_offset"}


def bronze_file_schema() -> T.StructType:
    """Bronze rows with their place in the topic, which orders copies that arrive together."""
    return T.StructType(
        [
            *bronze_schema().fields,
            T.StructField("record_time", T.TimestampType(), True),
            T.StructField("record_partition", T.IntegerType(), True),
            T.StructField("record_offset", T.LongType(), True),
        ]
    )


def lines_schema() -> T.StructType:
    """Event fields and the ingestion stamp: a bronze row without its partition columns."""
    return T.StructType(list(event_schema().fields) + [T.StructField("ingestion_time", T.TimestampType(), True)])


# The silver table has the bronze layout; its partition columns come from the order date.
silver_schema = bronze_schema
