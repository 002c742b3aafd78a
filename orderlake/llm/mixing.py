"""Mixing sources to target weights, in words.

Every row draws a hash-random key. Within a source, rows are taken in key order until the
source's target is met; a target above the source's size takes all its rows once (or more often)
and then starts over. Key ranges are summed first, and running sums over the ranges find the one
range in which the cut falls; only that range is ordered row by row. The cut is then a key per
source, which any table with the same ids can be compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.tables import shuffle_width, small_side, stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_EPOCHS = 2.0
SEED = 20_240


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mixing_key(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """A hash-random key. Rows with equal ids tie, and are taken together; null ids use the text."""
    return F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), text))


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and split ``share`` times
    the total size. No target exceeds ``most_epochs`` times its source; what is over goes to the
    others by weight. The level per unit of weight at which this balances is the largest of the
    levels that arise when the sources are capped one after another, soonest full first. The
    windows here see one row per source.
    """
    if share > most_epochs:
        raise ValueError("the mix asks for more epochs than the sources may give")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everyone = Window.partitionBy()
    fuller = Window.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(share) * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.lit(most_epochs) * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", rest / open_weight)
        .withColumn("target", F.least("cap", F.max("level").over(everyone) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixing_cuts(
    sized: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
) -> DataFrame:
    """Where each source's budget is cut, from stored rows of ``source``, ``key`` and ``size``.

    Returns per source its size, target, the number of whole ``epochs``, and the range and key up
    to which rows are taken once more. The row at the cut is taken if half of it or more fits, so
    a source misses its target by half a document at most.
    """
    width = shuffle_width(sized)
    ranged = sized.withColumn("key_range", key_range(F.col("key"), width))
    ranges = stored(ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size")))
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = (
        source_targets(sources, weights, share, most_epochs)
        .withColumn(
            "epochs",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "target_source")
    )
    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = stored(
        ranges.withColumn("range_before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .groupBy("source", "source_size", "target", "epochs", "rest")
        .agg(
            F.max(F.when(F.col("range_before") <= F.col("rest"), F.struct("key_range", "range_before"))).alias("cut")
        )
        .select("source", "source_size", "target", "epochs", "rest", "cut.*")
    )
    cut = small_side(
        cut_ranges.select(
            F.col("source").alias("cut_source"), F.col("key_range").alias("cut_range"), "rest", "range_before"
        )
    )
    in_cut_range = ranged.join(
        cut, (F.col("key_range") == F.col("cut_range")) & F.col("source").eqNullSafe(F.col("cut_source"))
    )
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last_keys = (
        in_cut_range.groupBy("source", "key", "rest", "range_before")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken_before", F.col("range_before") + F.coalesce(F.sum("size").over(by_key), F.lit(0)))
        .where(F.col("taken_before") + F.col("size") / 2 <= F.col("rest"))
        .groupBy(F.col("source").alias("last_source"))
        .agg(F.max("key").alias("last_key"))
    )
    return (
        cut_ranges.join(last_keys, F.col("source").eqNullSafe(F.col("last_source")), "left")
        .select("source", "source_size", "target", "epochs", F.col("key_range").alias("last_range"), "last_key")
    )


def key_range(key: Column, width: int) -> Column:
    """The upper bits of a key: at least four ranges for each of ``width`` tasks."""
    return F.shiftright(key, 64 - (4 * width - 1).bit_length())


def copies(key: Column, width: int) -> Column:
    """How often the mix takes a row, given the columns of ``mixing_cuts`` for its source."""
    where = key_range(key, width)
    again = (where < F.col("last_range")) | ((where == F.col("last_range")) & (key <= F.col("last_key")))
    return F.col("epochs") + F.coalesce(again, F.lit(False)).cast("bigint")


def sized_documents(documents: DataFrame) -> DataFrame:
    """Id, source, key and size of every document, stored: the text is read once for them."""
    return stored(
        documents.select(
            "doc_id",
            "source",
            mixing_key(F.col("doc_id"), F.col("text")).alias("key"),
            word_count(F.col("text")).alias("size"),
        )
    )


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    renamed = cuts.withColumnRenamed("source", "cut_source")
    return rows.join(small_side(stored(renamed)), F.col("source").eqNullSafe(F.col("cut_source"))).drop("cut_source")


def mixed(documents: DataFrame) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them, with the same columns.

    Whole documents are taken, never parts. Documents without words are taken like others where
    the cut passes them. An empty table stays empty.
    """
    cuts = mixing_cuts(sized_documents(documents))
    key = mixing_key(F.col("doc_id"), F.col("text"))
    whole = documents.select(F.struct("*").alias("document"), "source", key.alias("key"))
    return (
        _with_cuts(whole, cuts)
        .withColumn("copies", copies(F.col("key"), shuffle_width(documents)))
        .where(F.col("copies") > 0)
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("document.*")
    )


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    sized = sized_documents(documents)
    taken = F.col("size") * copies(F.col("key"), shuffle_width(sized))
    return _with_cuts(sized, mixing_cuts(sized)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source"
    )
