"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words are not. Character grams that occur far more often in toxic than in
clean documents, counted over all labelled ones with near copies as one, mark the toxic words of
labelled documents. How much more often does not depend on how many documents are labelled. On
these words a two-state chain is fitted, whose state may depend on the word's grams and on the
state before it. Forward-backward marginals give each word's chance of being toxic; words above one
half are the offending spans, and the expected number of toxic words makes the document's score.

Only texts are scored: labels, languages, sources and ids never enter a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.lake import table_path
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.tables import small_side, stored

REJECTED_FROM = 0.3
GRAM_SIZES = (4, 5, 6)
# A gram tells toxic words if so many different toxic documents hold it, at such odds against clean
# ones, and if chance would hardly deal it out like that: one gram in a million reaches this gain in
# log likelihood. Where a tenth of the documents is toxic, seven toxic ones and no clean one do.
LEAST_DOCUMENTS = 3
LEAST_LOG_ODDS = 2.5
LEAST_GAIN = 14.0
# Texts whose 64-bit fingerprints differ in so few bits are copies: more than between duplicates to
# drop, as a copy with every tenth word changed still repeats all other words.
COPY_BITS = 8
# The model is fitted on samples of the labelled documents: the grams' odds on about so many, and the
# chain and the score on so many of each class.
LABELLED_DOCUMENTS = 200_000
SAMPLE_DOCUMENTS = 500
# Texts are scored together up to so many characters, which bounds the memory of a Python worker.
SCORED_CHARACTERS = 1_000_000
CACHED_WORDS = 400_000
FIT_STEPS = 100
SPANS = "array<struct<start: int, end: int>>"


def with_originals(labelled: DataFrame) -> DataFrame:
    """The stored documents with ``original``, the same for near copies, and whether one is ``copied``."""
    groups = stored(
        near_duplicate_groups(labelled, COPY_BITS)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("original"), F.count(F.lit(1)).alias("rows"))
    )
    shared = stored(groups.where("original != doc_id OR rows > 1").select("original").distinct())
    copies = stored(groups.join(small_side(shared), "original", "left_semi").select("doc_id", "original"))
    return labelled.join(small_side(copies), "doc_id", "left").select(
        "text", "toxic", F.coalesce("original", "doc_id").alias("original"), F.col("original").isNotNull().alias("copied")
    )


def gram_odds(labelled: DataFrame) -> DataFrame:
    """``gram``, ``log_odds`` and ``gain`` of the grams that tell toxic words, from all labelled documents.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic``. A document and its near copies count a word
    once. A word's edges count as characters, so short words have grams of their own.
    """
    toxic = F.col("toxic") == 1
    documents = with_originals(labelled)
    held = documents.select(
        "copied", "original", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")
    )
    once = held.where("NOT copied").unionByName(held.where("copied").distinct())
    # One of 64 bits for each toxic document: as many bits are set as documents differ, or fewer.
    bit = F.expr("shiftleft(1L, CAST(pmod(xxhash64(original), 64) AS INT))")
    words = (
        once.groupBy("word")
        .agg(
            F.count_if(toxic).alias("toxic"),
            F.count_if(~toxic).alias("clean"),
            F.bit_or(F.when(toxic, bit).otherwise(F.lit(0))).alias("holders"),
        )
        .withColumn("word", F.concat(F.lit("^"), F.regexp_replace("word", r"[^\p{L}]+", ""), F.lit("$")))
        .where(F.length("word") >= min(GRAM_SIZES))
    )
    starts = F.sequence(F.lit(1), F.length("word") - min(GRAM_SIZES) + 1)
    grams = F.flatten(F.transform(starts, lambda i: F.array(*[F.substring("word", i, F.lit(n)) for n in GRAM_SIZES])))
    totals = (
        documents.select("original", "toxic")
        .distinct()
        .agg(F.count_if(toxic).alias("toxic_all"), F.count_if(~toxic).alias("clean_all"))
    )
    odds = F.log((F.col("toxic") + 0.5) / (F.col("toxic_all") + 1)) - F.log((F.col("clean") + 0.5) / (F.col("clean_all") + 1))

    def gain(kind: str) -> Column:
        found, expected = F.col(kind) / (F.col("toxic") + F.col("clean")), F.col(f"{kind}_all") / (F.col("toxic_all") + F.col("clean_all"))
        return F.when(F.col(kind) > 0, F.col(kind) * F.log(found / expected)).otherwise(0.0)

    return (
        words.select("toxic", "clean", "holders", F.explode(F.array_distinct(grams)).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("holders").alias("holders"))
        .where(F.bit_count("holders") >= LEAST_DOCUMENTS)
        .join(F.broadcast(totals))  # one row
        .select("gram", odds.alias("log_odds"), (gain("toxic") + gain("clean")).alias("gain"))
        .where((F.col("log_odds") >= LEAST_LOG_ODDS) & (F.col("gain") >= LEAST_GAIN))
    )


class WordEvidence(dict):
    """Evidence for a white-space separated word: the largest log odds among its grams, or 0.

    Negative numbers (minus one, minus the evidence) mark words that end a sentence.
    """

    def __init__(self, grams: dict[str, float]):
        super().__init__()
        self.grams = grams

    def __reduce__(self):
        return WordEvidence, (self.grams,)  # cached words stay where they are

    def __missing__(self, word: str) -> float:
        plain = "^" + "".join(filter(str.isalpha, word.lower())) + "$"
        found = [self.grams.get(plain[i : i + n], 0.0) for n in GRAM_SIZES for i in range(max(1, len(plain) - n + 1))]
        evidence = max(found)
        if word[-1] in ".!?":
            evidence = -1.0 - evidence
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = evidence
        return evidence


@dataclass
class Chains:
    """The sentences of many texts that hold evidence, as one flat array of words.

    Sentences without evidence are clean and left out. ``places`` are the words' places among all
    words of all texts.
    """

    evidence: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: list[list[str]], evidence: WordEvidence) -> Chains:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        words = chain.from_iterable(texts)
        marked = np.fromiter(map(evidence.__getitem__, words), np.float32, sizes.sum())
        begins = np.zeros(len(marked) + 1, bool)
        begins[1:] = marked < 0
        begins[np.cumsum(sizes) - sizes] = True
        begins = begins[:-1]
        values = np.where(marked < 0, -1 - marked, marked)
        number = np.cumsum(begins) - 1
        told = np.bincount(number, values > 0)[number] > 0 if len(number) else np.zeros(0, bool)
        places = np.flatnonzero(told)
        starts = np.flatnonzero(np.diff(number[places], prepend=-1))
        lengths = np.diff(np.append(starts, len(places)))
        order = np.argsort(-lengths, kind="stable")
        return Chains(values[places].astype(float), places, starts[order], lengths[order])

    def steps(self) -> list[np.ndarray]:
        """For each place in a chain, the words that stand there, longest chains first."""
        if not len(self.lengths):
            return []
        alive = np.searchsorted(-self.lengths, -np.arange(self.lengths[0]), side="left")
        return [self.starts[:n] + t for t, n in enumerate(alive)]


@dataclass
class ToxicityModel:
    """``weights``: plain word, marked word, its evidence, toxic before, toxic twice in a row."""

    evidence: WordEvidence
    weights: np.ndarray
    calibration: np.ndarray

    def scores(self, texts: Iterable[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Score and offending spans (code points) of each text."""
        parts = [self._scores(part) for part in text_slices(texts)]
        return np.concatenate([p[0] for p in parts] or [np.zeros(0)]), [spans for p in parts for spans in p[1]]

    def _scores(self, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        words = [t.split() for t in texts]
        chains = Chains.of(words, self.evidence)
        chance = marginals(chains, self.weights)[0]
        ends = np.cumsum(list(map(len, words)))
        document = np.searchsorted(ends, chains.places, side="right")
        scores = self.score_of(np.bincount(document, chance, len(texts)))
        spans: list[list[int]] = [[] for _ in texts]
        for i in np.flatnonzero(chance > 0.5):
            spans[document[i]].append(int(chains.places[i] - (ends[document[i]] - len(words[document[i]]))))
        return scores, [_places(t, s) if s else [] for t, s in zip(texts, spans)]

    def score_of(self, expected: np.ndarray) -> np.ndarray:
        """Document scores by the expected number of toxic words."""
        return sigmoid(calibration_inputs(expected) @ self.calibration)


def text_slices(texts: Iterable[str | None], characters: int = SCORED_CHARACTERS) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters together; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > characters:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _places(text: str, indexes: list[int]) -> list[tuple[int, int]]:
    wanted = set(indexes)
    return [m.span() for i, m in enumerate(re.finditer(r"\S+", text)) if i in wanted]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibration_inputs(expected: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(expected)), np.log(expected + 1e-3)], axis=1)


def marginals(chains: Chains, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Each word's chance of being toxic, that of it and the word before, and the log partition.

    A clean word scores 0, so every quantity is the log odds of toxic against clean.
    """
    plain, marked, slope, after_toxic, twice = weights
    e = np.where(chains.evidence > 0, marked + slope * chains.evidence, plain)
    # Scores of the state before (row) and now (column): clean-clean 0, toxic-clean after_toxic.
    steps = chains.steps()
    forward = np.zeros((len(e), 2))
    backward = np.zeros((len(e), 2))
    for t, at in enumerate(steps):
        if t == 0:
            forward[at, 1] = e[at]
        else:
            f0, f1 = forward[at - 1, 0], forward[at - 1, 1]
            forward[at, 0] = np.logaddexp(f0, f1 + after_toxic)
            forward[at, 1] = np.logaddexp(f0, f1 + twice) + e[at]
    for at in reversed(steps[1:]):
        b0, b1 = backward[at, 0], backward[at, 1] + e[at]
        backward[at - 1, 0] = np.logaddexp(b0, b1)
        backward[at - 1, 1] = np.logaddexp(b0 + after_toxic, b1 + twice)
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    chance = np.exp(both[:, 1] - total)
    pairs = np.zeros((len(e), 2))  # toxic before this word, and this word clean or toxic
    for at in steps[1:]:
        pairs[at, 0] = np.exp(forward[at - 1, 1] + after_toxic + backward[at, 0] - total[at])
        pairs[at, 1] = np.exp(forward[at - 1, 1] + twice + e[at] + backward[at, 1] - total[at])
    return chance, pairs, float(total[chains.starts].sum())


def fitted(grams: dict[str, float], toxic: list[str], clean: list[str], toxic_share: float) -> ToxicityModel:
    """Fit the chain on the words of labelled texts, then the score on the texts' labels.

    In toxic texts, words with evidence are taken as toxic. ``toxic_share`` is the share of toxic
    documents among all labelled ones, to which the classes are weighted back in both fits, so that
    weak evidence counts for no more than it tells.
    """
    evidence = WordEvidence(grams)
    if not toxic or not clean:
        return ToxicityModel(evidence, np.zeros(5), np.array([10.0 if toxic else -10.0, 0.0]))
    words = [t.split() for t in [*toxic, *clean]]
    chains = Chains.of(words, evidence)
    ends = np.cumsum(list(map(len, words)))
    document = np.searchsorted(ends, chains.places, side="right")
    from_toxic = document < len(toxic)
    truth = (from_toxic & (chains.evidence > 0)).astype(float)
    y = np.arange(len(words)) < len(toxic)
    weight = np.where(y, toxic_share / len(toxic), (1 - toxic_share) / len(clean))
    weighed = weight[document] / weight.max()
    before = np.zeros(len(truth))
    for at in chains.steps()[1:]:
        before[at] = truth[at - 1]

    def sums(chance: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        known, chance, pairs = chains.evidence > 0, weighed * chance, weighed[:, None] * pairs
        return np.array(
            [chance[~known].sum(), chance[known].sum(), (chance * chains.evidence).sum(), pairs[:, 0].sum(), pairs[:, 1].sum()]
        )

    observed = sums(truth, np.stack([before * (1 - truth), before * truth], axis=1))
    weights = np.array([-6.0, -1.0, 0.5, 0.0, 0.0])
    mean, spread = np.zeros(5), np.zeros(5)
    for step in range(1, FIT_STEPS + 1):  # Adam on the log likelihood, with a small ridge
        gradient = (observed - sums(*marginals(chains, weights)[:2])) / max(1.0, weighed @ truth) - 0.01 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model = ToxicityModel(WordEvidence(grams), weights, np.zeros(2))
    expected = np.bincount(document, marginals(chains, weights)[0], len(words))
    x = calibration_inputs(expected)
    for _ in range(30):  # Newton steps of a weighted logistic regression with a small ridge
        p = sigmoid(x @ model.calibration)
        slope = x.T @ (weight * (y - p)) - 1e-3 * model.calibration
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        model.calibration = model.calibration + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def hash_sample(rows: DataFrame, key: str, rows_wanted: int) -> DataFrame:
    """About so many of the rows, or all if there are no more, chosen by the hash of ``key``."""
    share = rows_wanted / max(rows_wanted, rows.count())
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share))


def sample_texts(labelled: DataFrame, kind: int, documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Texts of up to so many documents of one class; ids are chosen before any text is fetched."""
    ids = labelled.where(F.col("toxic") == kind).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [r["doc_id"] for r in ids.limit(documents).collect()]
    texts = labelled.where(F.col("doc_id").isin(chosen)).groupBy("doc_id").agg(F.min("text").alias("text"))
    return [r["text"] for r in texts.orderBy("doc_id").collect()]


def trained(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the documents that have a label; null texts and null labels are left out.

    Gram odds come from about ``LABELLED_DOCUMENTS`` of the labelled documents, or from all if there are
    no more; the chain and the score are fitted on up to ``SAMPLE_DOCUMENTS`` of each class. Without
    toxic examples every score is low.
    """
    wanted = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").alias("labelled_id"), "toxic")
    wanted = stored(hash_sample(wanted, "labelled_id", LABELLED_DOCUMENTS))
    labelled = stored(
        documents.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(small_side(wanted), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", "text", "toxic")
    )
    counts = dict(labelled.groupBy("toxic").count().collect())
    grams = {r["gram"]: r["log_odds"] for r in gram_odds(labelled).collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fitted(grams, sample_texts(labelled, 1), sample_texts(labelled, 0), share)


def scored(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and offending ``spans`` of a text; null and empty texts have none."""

    @F.pandas_udf(f"struct<score: double, spans: {SPANS}>")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, spans = model.scores(texts)
        return pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})

    return score(text)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``REJECTED_FROM``, with all their columns."""
    model = trained(documents, labels)
    return (
        documents.select(F.struct("*").alias("document"), scored(F.col("text"), model)["score"].alias("score"))
        .where(F.col("score") < REJECTED_FROM)
        .select("document.*")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document; a quarter is held out."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = trained(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", scored(F.col("text"), model).alias("toxicity")).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= REJECTED_FROM).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"),
    )
