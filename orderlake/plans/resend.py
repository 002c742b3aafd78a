"""Events that silver lost to malformed numbers or field names, repaired and sent again.

A record whose number of a customer reads ``11111.0``, or whose sales stand under ``sales``, decodes without that field
and fails validation. Such values can be read for certain, so they are put right in the record's JSON text, and the
record is then decoded and validated like any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schema
from orderlake.functions.codec import decode_records, only_object, parse_object, text_of
from orderlake.lake import LakePaths, run_folder
from orderlake.operators.exports import to_records
from orderlake.operators.refine import keep_first, valid_orders
from orderlake.plans.feed_jobs import read_feed
from orderlake.sources.topic import publish_to_folder

ORDER = ["timestamp", "partition", "offset"]
_WHOLE = "|".join(n for n, t in schema.EVENT_FIELDS if isinstance(t, (T.IntegerType, T.LongType)))
# In a text value, quotes around a name would be escaped, so only keys match.
_WHOLE_WITH_FRACTION = rf'"({_WHOLE})"(\s*:\s*-?\d+)\.0+(?=\s*[,}}])'


def _lowered(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def repaired(records: DataFrame) -> DataFrame:
    """The records with whole numbers and field names in their values put right.

    Whole numbers written with a fraction lose it. A key that differs from a field's name in the case of its letters
    takes that name, unless the field is there under its own; of several, the last counts. ``Event_id`` is
    never repaired: records where it is no JSON text are left out.
    """
    fields = F.create_map(*[F.lit(x) for n in schema.EVENT_NAMES if n != "Event_id" for x in (n.lower(), n)])
    parsed = records.withColumn("_parsed", F.explode(F.array(parse_object(text_of(F.col("value")), "map<string,variant>"))))
    entries = parsed.withColumn("_entries", F.map_entries(only_object(F.col("_parsed")))).drop("_parsed")
    own = F.filter("_entries", lambda e: e["key"] == "Event_id")
    named = entries.where(F.schema_of_variant(F.try_element_at(own, F.lit(-1))["value"]) == "STRING")
    keys = F.transform("_entries", lambda e: e["key"])

    def misnamed(key: Column) -> Column:
        name = F.try_element_at(fields, _lowered(key))
        return name.isNotNull() & (name != key) & ~F.array_contains("_keys", name)

    def renamed(text: Column, key: Column) -> Column:
        name = F.try_element_at(fields, _lowered(key))
        return F.regexp_replace(text, F.concat(F.lit('"'), key, F.lit('"(\\s*:)')), F.concat(F.lit('"'), name, F.lit('"$1')))

    text = F.aggregate(F.array_distinct(F.filter("_keys", misnamed)), text_of(F.col("value")), renamed)
    whole = F.regexp_replace(text, _WHOLE_WITH_FRACTION, '"$1"$2')
    return named.withColumn("_keys", keys).withColumn("value", whole.cast("binary")).drop("_keys", "_entries")


def lost_events(records: DataFrame) -> DataFrame:
    """Events that silver would take from a repaired record, but took from none as it was.

    One row of all event fields per event id, from the earliest such record.
    """
    taken = valid_orders(decode_records(records)).select(F.col("Event_id").alias("taken")).where("taken IS NOT NULL").distinct()
    found = valid_orders(decode_records(repaired(records), keep=ORDER))
    new = found.join(taken, F.col("Event_id") == F.col("taken"), "left_anti")
    return keep_first(new, ["Event_id"], ORDER).drop(*ORDER)


def lost_event_resend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every lost event again, under its old event id; the events that were sent."""
    topic = LakePaths(run_folder(spark, "lake")).topic
    order = ["Event_time", "Event_id"]
    publish_to_folder(to_records(lost_events(read_feed(spark, tables_dir)), extra=order), topic, order_by=order)
    sent = decode_records(spark.read.parquet(topic))
    return sent.select(
        "Event_id", "Customer_Id", "Order_Id", "Order_Item_Id", "Order_Date", "Order_Item_Quantity", "Product_Price", "Sales"
    )
