"""Preference pairs for training: one prompt, two masked completions.

Two conversations, one preferred, begin with the same turns. Those are rendered once as the prompt;
what follows on each side is a completion, in segments that are marked for training or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _same_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns whose role and text agree."""
    same = F.zip_with(
        chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull()
    )
    differ = F.array_position(same, False)
    return F.when(differ == 0, F.size(same)).otherwise(differ - 1).cast("int")


def _segments(turn: Column) -> Column:
    """A turn's header, and its text with the end mark; only an assistant's text is trained on."""
    head = F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))
    body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))
    trained = turn["role"].eqNullSafe(F.lit(TRAINED_ROLE))
    return F.array(
        F.struct(head.alias("text"), F.lit(False).alias("trained")), F.struct(body.alias("text"), trained.alias("trained"))
    )


def _rendered(turns: Column) -> Column:
    return F.flatten(F.transform(turns, _segments))


def preference_rows(turns: DataFrame) -> DataFrame:
    """One row per pair: ``prompt``, and the segments ``chosen`` and ``rejected`` after it.

    ``turns`` has ``pair_id``, ``preferred`` (boolean), ``turn``, ``role`` and ``text``. Turns are
    ordered by number, then role and text. A missing role or text is empty. Turns whose ``preferred`` is
    null belong to neither side and are left out. If one side continues
    the other, the shorter completion has no segments; pairs that lack a side are left out.
    """
    turn = F.struct("turn", "role", "text")
    sides = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("preferred"), turn))).alias("chosen"),
        F.sort_array(F.collect_list(F.when(~F.col("preferred"), turn))).alias("rejected"),
    )
    return (
        sides.where((F.size("chosen") > 0) & (F.size("rejected") > 0))
        .withColumn("n_shared", _same_turns(F.col("chosen"), F.col("rejected")))
        .select(
            "pair_id",
            "n_shared",
            F.array_join(F.transform(_rendered(F.slice("chosen", F.lit(1), F.col("n_shared"))), lambda s: s["text"]), "").alias("prompt"),
            *[
                _rendered(F.slice(side, F.col("n_shared") + 1, F.size(side))).alias(side)
                for side in ("chosen", "rejected")
            ],
        )
    )
