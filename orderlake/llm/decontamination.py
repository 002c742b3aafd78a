"""Benchmark decontamination: passages of benchmark items found in documents.

Documents and items are winnowed alike, so every shared run of ``SPAN`` words holds a gram that
both sides keep. Grams that meet are extended word by word in both directions; a run of ``SPAN``
words or more is a hit. An item shorter than that is one passage and must occur whole, so all runs
of its length are compared instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.tables import small_side, stored
from orderlake.llm.winnowing import bind, chosen_grams, gram_at, gram_hash, gram_position

SPAN = 13
GRAM_WORDS = 6
WINDOW_GRAMS = SPAN - GRAM_WORDS + 1
# A document with hits is contaminated if they cover at least one word in so many.
ONE_WORD_IN = 20


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; null has none."""
    ascii_text = "".join(map(chr, range(128)))
    spaced = "".join(c.lower() if c.isalnum() else " " for c in ascii_text)
    line = F.trim(F.translate(F.coalesce(text, F.lit("")), ascii_text, spaced))
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, " +"))


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _around(hashes: Column, position: Column, reach: int, step: int) -> Column:
    """Word hashes next to a gram, nearest first: before it (``step`` -1) or after it (1)."""
    first = position - 1 if step < 0 else position + GRAM_WORDS
    # An index below zero counts from nowhere: get() gives null, as it does past the end.
    return F.array(*[F.get(hashes, first + step * i) for i in range(reach)])


def _chosen(text: Column) -> Column:
    return bind(_hashes(text), lambda h: chosen_grams(h, GRAM_WORDS, WINDOW_GRAMS))


def _whole_runs(text: Column, length: int) -> Column:
    """Every run of ``length`` words, as a hash; none if the text has fewer."""

    def runs(h: Column) -> Column:
        return F.slice(
            F.transform(h, lambda _, i: gram_at(h, i, length)),
            F.lit(1),
            F.greatest(F.size(h) - (length - 1), F.lit(0)),
        )

    return bind(_hashes(text), runs)


def _same_words(one: Column, other: Column) -> Column:
    """How many words from the gram on outwards are the same on both sides."""
    differ = F.array_position(F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    return F.when(differ == 0, F.size(one)).otherwise(differ - 1).cast("int")


def passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of items in documents: ``doc_id``, ``passage_id``, first word and word after the last.

    ``passage_id`` stands for all items with the same words; ``benchmark`` is the stored table
    of ``distinct_items``. One row per gram that met, so the passages of a long run overlap. Only
    documents with such grams are read again, for the words around them. Matches stay single rows, however many
    a document has.
    """
    reach = SPAN - GRAM_WORDS
    item_words = F.transform("words", lambda w: F.xxhash64(w))
    item_grams = stored(
        benchmark.where(F.size("words") >= SPAN)
        .select("passage_id", item_words.alias("hashes"))
        .select(
            "passage_id", "hashes", F.explode(chosen_grams(F.col("hashes"), GRAM_WORDS, WINDOW_GRAMS)).alias("chosen")
        )
        .select(
            "passage_id",
            gram_hash(F.col("chosen")).alias("gram"),
            _around(F.col("hashes"), gram_position(F.col("chosen")), reach, -1).alias("left"),
            _around(F.col("hashes"), gram_position(F.col("chosen")), reach, 1).alias("right"),
        )
        .distinct()
    )
    grams = documents.select("doc_id", F.explode(F.transform(_chosen(F.col("text")), gram_hash)).alias("gram"))
    wanted = small_side(stored(item_grams.select("gram").distinct()))
    suspects = small_side(stored(grams.join(wanted, "gram", "left_semi").select("doc_id").distinct()))

    def placed(hashes: Column) -> Column:
        def gram(chosen: Column) -> Column:
            position = gram_position(chosen)
            return F.struct(
                gram_hash(chosen).alias("gram"),
                position.alias("position"),
                _around(hashes, position, reach, -1).alias("before"),
                _around(hashes, position, reach, 1).alias("after"),
            )

        return F.transform(chosen_grams(hashes, GRAM_WORDS, WINDOW_GRAMS), gram)

    around = documents.join(suspects, "doc_id", "left_semi").select("doc_id", F.explode(bind(_hashes(F.col("text")), placed)).alias("met"))
    found = (
        around.select("doc_id", "met.*")
        .join(small_side(item_grams), "gram")
        .select(
            "doc_id",
            "passage_id",
            (F.col("position") - _same_words(F.col("before"), F.col("left"))).alias("first"),
            (F.col("position") + GRAM_WORDS + _same_words(F.col("after"), F.col("right"))).alias("end"),
        )
        .where(F.col("end") - F.col("first") >= SPAN)
    )
    short_items = benchmark.where(F.size("words").between(1, SPAN - 1))
    lengths = [r[0] for r in short_items.select(F.size("words")).distinct().collect()]  # 12 at most
    for length in sorted(lengths):
        wanted = stored(
            short_items.where(F.size("words") == length).select(
                "passage_id", _whole_runs(F.array_join("words", " "), length)[0].alias("run")
            )
        )
        runs = documents.select("doc_id", F.posexplode(_whole_runs(F.col("text"), length)).alias("first", "run"))
        found = found.unionByName(
            runs.join(small_side(wanted), "run").select(
                "doc_id", "passage_id", "first", (F.col("first") + length).alias("end")
            )
        )
    return found


def distinct_items(benchmark: DataFrame) -> DataFrame:
    """Stored item texts as ``words``, each once, with ``passage_id`` and its ``item_ids``."""
    return stored(
        benchmark.select("item_id", words(F.col("text")).alias("words"))
        .groupBy("words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .withColumn("passage_id", F.xxhash64(F.array_join("words", " ")))
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with hits: ``doc_id``, ``n_hit`` distinct words hit, ``item_ids`` in text order."""
    items = distinct_items(benchmark)
    found = stored(passages(documents, items))
    ends = found.groupBy("doc_id", "first").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("doc_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = (
        ends.withColumn("covered", F.greatest(covered, F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("covered").alias("n_hit"))
    )
    named = (
        found.select("doc_id", "passage_id")
        .distinct()
        .join(small_side(items.select("passage_id", "item_ids")), "passage_id")
        .groupBy("doc_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    )
    return hit.join(named, "doc_id")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * ONE_WORD_IN >= n_words)


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Documents without words, and those whose hits are few among many words, stay. Rows that share
    a ``doc_id`` are judged together; rows without one always stay.
    """
    found = contamination(documents, benchmark).select(F.col("doc_id").alias("hit_id"), "n_hit")
    suspects = small_side(stored(found))
    matched = F.col("document.doc_id") == F.col("hit_id")
    dropped = (
        documents.select(F.struct("doc_id", "text").alias("document"))
        .join(suspects, matched)
        .where(is_contaminated(F.col("n_hit"), F.size(words(F.col("document.text")))))
        .select(F.col("document.doc_id").alias("doc_id"))
        .distinct()
    )
    return documents.join(small_side(stored(dropped)), "doc_id", "left_anti")


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those that benchmark passages cover, and whether it must go."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    counted = documents.select("doc_id", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    found = small_side(stored(contamination(documents, benchmark)))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )
