"""Stateful deduplication of order-line streams by event id.

``first_seen`` keeps, for every event id, the row delivered first: across micro-batches the
first batch wins, and within a batch the row with the earliest ingestion time. Spark's
streaming ``dropDuplicates`` alone remembers ids but keeps an arbitrary row among copies that
arrive in the same micro-batch, so a later copy could hide the first whenever a batch spans
several deliveries. The operator therefore chains two built-in stateful steps, all in the JVM:

1. an aggregate keyed by (event id, batch clock) that keeps each id's earliest row of the
   micro-batch (``min_by``). The batch clock, ``current_timestamp()``, is constant within a
   micro-batch and is the event-time column of a zero-delay watermark, so each group is final
   when its batch ends; it is emitted on the next trigger (Spark runs a trailing no-data batch
   when a drain ends) and its state is dropped. This state never holds more than one batch;
2. ``dropDuplicates`` by event id over those rows, which remembers every id ever seen (in the
   state store, checkpointed, so restarts and executor loss keep it) and lets only the first
   through. Its input now holds one row per id and batch, the batch's earliest.

All null ids form one group, like every other id. Rows are stamped with the batch clock, so a
driver clock that steps backwards between two micro-batches would make the second batch late
against the watermark. ``wait_for_clock`` keeps a query from starting before the clock has passed
its checkpoint's watermark. ``stop_if_late`` watches a query as long as it runs and stops it after the first
micro-batch that dropped rows as late, and ``require_none_late`` then raises an error.

``within_horizon`` bounds the id state instead: ids are remembered only for a horizon of event
time, using Spark's built-in ``dropDuplicatesWithinWatermark``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from orderlake.plans import versions

_BATCH = "__batch_clock"
_ROW = "__first_row"
_NEVER = "9999-12-31 23:59:59"


def first_seen(
    stream: DataFrame, key: str = "Event_id", delivered: str = "ingestion_time", then: list[str] | None = None
) -> DataFrame:
    """One row per ``key`` over the whole stream: the first delivered; later copies are dropped.

    Columns named in ``then`` order the rows of one delivery, and are left out of the result.
    """
    then = then or []
    columns = [c for c in stream.columns if c not in then]
    clocked = stream.withColumn(_BATCH, F.current_timestamp()).withWatermark(_BATCH, "0 seconds")
    order = F.struct(F.coalesce(F.col(delivered), F.lit(_NEVER).cast("timestamp")).alias(delivered), *then)
    earliest = clocked.groupBy(key, _BATCH).agg(F.min_by(F.struct(*columns), order).alias(_ROW))
    return earliest.select(f"{_ROW}.*").dropDuplicates([key])


def checkpoint_watermark(spark: SparkSession, checkpoint: str) -> float:
    """The watermark that a query's checkpoint holds, in seconds since 1970; 0 without one."""
    if not versions.exists(spark, f"{checkpoint}/offsets"):
        return 0.0
    lines = spark.read.text(f"{checkpoint}/offsets").where(F.col("value").contains("batchWatermarkMs"))
    newest = lines.agg(F.max(F.get_json_object("value", "$.batchWatermarkMs").cast("long"))).first()[0]
    return (newest or 0) / 1000


def wait_for_clock(spark: SparkSession, checkpoint: str, most_seconds: float = 60.0) -> None:
    """Wait until the clock has passed the checkpoint's watermark; an error if that takes too long."""
    behind = checkpoint_watermark(spark, checkpoint) - time.time()
    if behind > most_seconds:
        raise RuntimeError(f"the clock is {behind:.0f} s behind the watermark of {checkpoint}; new rows would be lost")
    if behind >= 0:
        time.sleep(behind + 0.001)


class LateRowWatch(StreamingQueryListener):
    """Counts the rows that each query's micro-batches drop as late, and stops watched queries that do."""

    def __init__(self):
        self.late: dict[str, int] = {}
        self.watched: dict[str, StreamingQuery] = {}

    def watch(self, query: StreamingQuery) -> None:
        self.watched[str(query.runId)] = query
        if self.late.get(str(query.runId)):
            query.stop()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        if late := sum(s.numRowsDroppedByWatermark for s in event.progress.stateOperators):
            self.late[run] = self.late.get(run, 0) + late
            if run in self.watched:
                self.watched[run].stop()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.watched.pop(str(event.runId), None)


_watches: dict[str, LateRowWatch] = {}


def _watch_of(spark: SparkSession) -> LateRowWatch:
    """The application's one watch, listening since its first use."""
    application = spark.sparkContext.applicationId
    if application not in _watches:
        _watches[application] = LateRowWatch()
        spark.streams.addListener(_watches[application])
    return _watches[application]


def stop_if_late(spark: SparkSession, query: StreamingQuery) -> StreamingQuery:
    """Stop the query as soon as a micro-batch of it drops rows behind the watermark; returns it."""
    _watch_of(spark).watch(query)
    return query


def require_none_late(query: StreamingQuery) -> None:
    """Raise an error if any micro-batch that the query ran dropped rows behind the watermark."""
    recent = sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])
    late = max(recent, *(w.late.get(str(query.runId), 0) for w in _watches.values()), 0)
    if late:
        raise RuntimeError(f"{query.name} dropped {late} rows as late")


def within_horizon(stream: DataFrame, horizon: str = "7 days", key: str = "Event_id", event_time: str = "Event_time") -> DataFrame:
    """Deduplicate by ``key`` remembering each id only for ``horizon`` of event time.

    State stays bounded, at the price that a copy arriving more than ``horizon`` after the
    watermark passed its first sighting is kept again, and rows older than the watermark are
    dropped as late.
    """
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark([key])
