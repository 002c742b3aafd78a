"""The corpus pipeline: from raw documents to sharded training documents.

``STAGES`` names the stages in order. Each takes (spark, documents, tables folder) and returns
the documents it keeps, with the columns it was given; the last adds each document's place.
``run`` applies them one after another, writing each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.lake import run_folder, table_path
from orderlake.llm import decontamination, mixing, sharding, simhash, toxicity

SHARDS = 16


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.without_toxic(documents, labels)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(documents)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.decontaminated(documents, benchmark)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them to meet each source's share of words."""
    return mixing.mixed(documents)


def place_in_shards(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it."""
    return sharding.sharded(documents, sharding.even_tree(SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's documents are kept as Parquet."""
    folder = run_folder(spark, "corpus-pipeline")
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
