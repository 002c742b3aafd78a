"""Intermediate tables of the text jobs: kept in shared storage, broadcast only when small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.lake import shared_root

# A broadcast table is copied to every executor, so it must have no more rows and bytes of text than this.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64_000_000


def stored(rows: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder.

    Later reads do not repeat the work, and a lost executor takes nothing with it.
    """
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def small_side(rows: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table as one side of a join: broadcast if it is small, else left to a shuffle."""
    if rows.limit(most_rows + 1).count() > most_rows:
        return rows
    size = rows.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def shuffle_width(rows: DataFrame) -> int:
    """Number of shuffle partitions of the session, by which work is spread."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
