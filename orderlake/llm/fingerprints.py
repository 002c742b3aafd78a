"""Document fingerprints by winnowing.

A fingerprint is the array of a text's chosen word grams, each with its position
(:mod:`orderlake.llm.winnowing`). With grams of 5 words and windows of 16, two texts that share 20
words in a row share a gram, whatever surrounds them. Equal texts have equal fingerprints; texts
without words have empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.winnowing import bind, chosen_grams, gram_hash

GRAM_WORDS = 5
WINDOW_GRAMS = 16


def fingerprint(text: Column, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The chosen grams of a text's white-space separated words, in text order; null is empty."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda h: chosen_grams(h, k, window))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard likeness of two fingerprints' grams, wherever they stand; 1 if both are empty."""

    def shared(a: Column, b: Column) -> Column:
        common = F.size(F.array_intersect(a, b))
        return common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1))

    def of_sets(a: Column, b: Column) -> Column:
        return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared(a, b))

    return bind(gram_set(one), lambda a: bind(gram_set(other), lambda b: of_sets(a, b)))


def gram_set(chosen: Column) -> Column:
    return F.array_distinct(F.transform(chosen, gram_hash))


def as_text(chosen: Column) -> Column:
    """The fingerprint as text: nine hex digits per gram, in text order."""
    return F.array_join(F.transform(chosen, lambda g: F.lpad(F.lower(F.hex(gram_hash(g))), 9, "0")), "")
