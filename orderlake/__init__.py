"""orderlake: order-event analytics on Spark.

Imports order exports, publishes and consumes them as keyed JSON records, lands them in
partitioned bronze and silver tables, keeps running gold summaries up to date and trains a
model that predicts order-line sales. Nothing runs on import.
"""

__version__ = "0.1.0"
