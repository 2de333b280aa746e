"""Toxicity of texts by logistic regression over hashed words and word pairs.

Features are the words of a text and their first letters (which inflected forms share), its pairs of
neighbours and its pairs with one word between, each hashed to one of ``2 ** BITS`` numbers and counted once per text. The weights are learned
online by FTRL-proximal: every feature has its own learning rate, which falls as it is met, and an
L1 penalty keeps the weight of uninformative features at exactly zero. What remains is a short
list, small enough to send to every task, whatever the size of the corpus.

Learning takes a bounded sample of labelled texts. Everything else runs over whole tables: each
task scores the rows that it reads, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm.ragged import flattened, text_groups
from cardscreen.sources.tables import read_table

BITS = 20
SAMPLE = 30_000  # labelled texts to learn from, at most
PASSES = 8
STEM = 5  # letters
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 10.0, 1.0
BIAS = -1  # stands for the feature that every text has
WORDS_APART = r"[^\p{L}\p{N}]+"
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Weights(NamedTuple):
    """The features with a weight, in ascending order, and the weight that all texts share."""

    features: np.ndarray
    values: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every word, word stem, pair of neighbours and pair with one word between."""
    words, starts = flattened(pc.split_pattern_regex(pc.utf8_lower(texts), WORDS_APART))
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    word = hashes[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # texts may start or end between words
    stems = pd.util.hash_array(np.array([w[:STEM] for w in coded.dictionary.to_pylist()], dtype=object), categorize=False)
    stem = stems[coded.indices.to_numpy()] if len(words) else word
    row, word, stem = row[filled], word[filled], stem[filled]
    rows, found = [row, row], [word * MIXERS[0], stem * MIXERS[1]]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        pair = (word[:-gap] ^ MIXERS[gap]) * MIXERS[0] + word[gap:] * MIXERS[gap]
        rows.append(row[gap:][same])
        found.append((pair * MIXERS[0])[same])
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_ftrl(texts: list[np.ndarray], labels: list[int]) -> Weights:
    """Learn from texts, each given by its different features, in the given order."""
    pull, seen = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)  # the bias lies at the end

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == BIAS, 0.0, L1)
        excess = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - penalty, 0)
        return -excess / ((SMOOTHING + np.sqrt(seen[at])) / RATE + L2)

    for _ in range(PASSES):
        for features, label in zip(texts, labels):
            at = np.append(features, BIAS)
            current = weights(at)
            error = 1 / (1 + np.exp(-np.clip(current.sum(), -30, 30))) - label
            rate_change = (np.sqrt(seen[at] + error * error) - np.sqrt(seen[at])) / RATE
            pull[at] += error - rate_change * current
            seen[at] += error * error
    values = weights(np.arange(1 << BITS))
    kept = np.flatnonzero(values)
    return Weights(kept, values[kept], float(weights(np.array([BIAS]))[0]))


def _features_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_groups(batch.column("text")):
            row, feature = text_features(texts)
            distinct = np.unique(row << BITS | feature)
            edges = np.searchsorted(distinct, np.arange(1, len(texts)) << BITS)
            lists = [part.astype("<i4").tobytes() for part in np.split(distinct & ((1 << BITS) - 1), edges)]
            rest = batch.slice(done, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rest.column("turn"), rest.column("toxic"), pa.array(lists, pa.binary())], ["turn", "toxic", "features"]
            )
            done += len(texts)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += [np.frombuffer(x, "<i4").astype(np.int64) for x in batch.column("features").to_pylist()]
        labels += batch.column("toxic").to_pylist()
    if len(set(labels)) == 2:
        learned = fit_ftrl(texts, labels)
        features = pa.array([BIAS, *learned.features.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([features, pa.array([learned.bias, *learned.values.tolist()])], ["feature", "weight"])


def learn_weights(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = SAMPLE,
) -> Weights | None:
    """Learn from the texts whose id has a label (1 toxic, 0 not); None unless both kinds occur.

    At most ``sample`` labelled ids are used, those with the smallest hashes of the id. Texts are
    learned from in that order, so equal tables give equal weights. Labels and ids that are null are
    left out, and an id with both labels counts as toxic.
    """
    order = F.xxhash64(F.col("id").cast("string"), F.lit("learning"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    taken = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(order, "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    labelled = texts.join(F.broadcast(taken), "id").select(order.alias("turn"), "toxic", "text")
    features = labelled.mapInArrow(_features_of_rows, "turn long, toxic int, features binary")
    learned = features.repartition(1).sortWithinPartitions("turn", "features").mapInArrow(_learn, "feature long, weight double")
    rows = learned.toPandas()
    if rows.empty:
        return None
    words = rows[rows.feature != BIAS].sort_values("feature")
    return Weights(words.feature.to_numpy(), words.weight.to_numpy(), float(rows.weight[rows.feature == BIAS].iloc[0]))


def score_toxicity(docs: DataFrame, weights: Weights | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score, predicted`` for every row: the probability that the text is toxic, and whether
    it is 0.5 or more.

    A null or empty text has no features and gets the score that all texts share. Without weights
    every score is 0. Repeated rows are scored each by themselves, other columns are not read, and
    an empty table gives an empty result.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if weights is None:
        scored = narrow.select("id", F.lit(0.0).alias("score"))
    else:
        kind = narrow.schema["id"].dataType.simpleString()

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = np.zeros(1 << BITS, dtype=bool)
            known[weights.features] = True
            for batch in batches:
                sums = [np.zeros(0)]
                for texts in text_groups(batch.column("text")):
                    row, feature = text_features(texts)
                    weighty = known[feature]
                    once = np.unique(row[weighty] << BITS | feature[weighty])
                    value = weights.values[np.searchsorted(weights.features, once & ((1 << BITS) - 1))]
                    sums.append(np.bincount(once >> BITS, value, minlength=len(texts)) + weights.bias)
                odds = np.clip(np.concatenate(sums), -500, 500)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-odds)))], ["id", "score"])

        scored = narrow.mapInArrow(score, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, whose labels are kept for judging the scores."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    weights = learn_weights(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")
