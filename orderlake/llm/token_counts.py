"""Token counts of a document's fields or sections, from one encoding of the whole document.

Encoding parts on their own would cut tokens at every border. Here the parts are joined, encoded
once, and each token goes to the part that holds most of its characters, or to the earlier one if
two hold equally many. The counts of a document's parts therefore add up to its token count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.encoding import encoder, tokenizer_definition


def tokens_per_part(lengths: list[int], first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Tokens (``first`` character and ``end``) that fall to each of the parts of these lengths."""
    borders = np.cumsum([0, *lengths])
    counts = np.zeros(len(lengths), np.int64)
    # Empty parts hold no character: a search from the right passes them.
    begins_in = np.searchsorted(borders, first, side="right") - 1
    ends_in = np.searchsorted(borders, np.maximum(end - 1, first), side="right") - 1
    inside = begins_in == ends_in
    counts += np.bincount(begins_in[inside], minlength=len(lengths))[: len(lengths)]
    for a, b, i, j in zip(first[~inside], end[~inside], begins_in[~inside], ends_in[~inside]):
        held = [min(b, borders[k + 1]) - max(a, borders[k]) for k in range(i, j + 1)]
        counts[i + int(np.argmax(held))] += 1
    return counts


def part_tokens(parts: Column, definition: str) -> Column:
    """Number of tokens of each text in an array of texts that make up one document."""

    @F.pandas_udf("array<bigint>")
    def count(documents: pd.Series) -> pd.Series:
        encode = encoder(definition)
        return pd.Series(
            [tokens_per_part([len(p) for p in parts], *encode.spans("".join(parts))) for parts in documents]
        )

    return count(parts)


def paragraphs(text: Column) -> Column:
    """The text cut after each line break, nothing left out; null and empty texts have one part."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def section_tokens(documents: DataFrame, parts: Column, definition: str) -> DataFrame:
    """One row per document and part: ``doc_id``, ``part`` from 0, its ``n_chars`` and ``n_tokens``.

    A null part is empty; a document whose array of parts is null or empty has no rows.
    """
    none = F.array().cast("array<string>")
    parted = documents.select("doc_id", F.transform(F.coalesce(parts, none), lambda p: F.coalesce(p, F.lit(""))).alias("parts"))
    counted = parted.select(
        "doc_id", F.transform("parts", lambda p: F.length(p)).alias("chars"), part_tokens(F.col("parts"), definition).alias("tokens")
    )
    return counted.select("doc_id", F.posexplode(F.arrays_zip("chars", "tokens")).alias("part", "counts")).select(
        "doc_id", "part", F.col("counts.chars").cast("bigint").alias("n_chars"), F.col("counts.tokens").alias("n_tokens")
    )


def paragraph_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every paragraph of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return section_tokens(documents, paragraphs(F.col("text")), tokenizer_definition())
