"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Most toxic documents carry no label, so unlabelled text must not count as clean. The
non-negative positive-unlabelled risk takes the share of toxic documents, the class prior, and
subtracts from the unlabelled texts' loss what toxic ones among them would add. That
difference estimates the loss on clean text and so cannot be negative; where a model fits noise
until it is, the step undoes that instead. The model is linear over the words that a text
contains and their first characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bpe import binary_rows
from candlewick.llm.labels import held_out
from candlewick.llm.pieces import span_hashes, text_chunks
from candlewick.llm.words import find_words, lower_case
from candlewick.session import ship_package

POSITIVE_SAMPLE, UNLABELLED_SAMPLE = 6_000, 12_000
PREFIXES = (4, 6)
FEATURES, LEAST_DOCUMENTS = 1024, 4
STEPS, LEARNING_RATE, PENALTY = 400, 0.05, 2e-3


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights and the score that a text without any of them gets."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of each row's distinct words and word beginnings, and the rows' offsets."""
    words, lowered = find_words(codes, rows), lower_case()[codes]
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(words.rows))
    hashes, owners = [words.hashes], [row]
    for length in PREFIXES:
        longer = words.ends - words.starts > length
        starts = words.starts[longer]
        hashes.append(span_hashes(lowered, starts, starts + length) + np.uint64(length))
        owners.append(row[longer])
    found = np.unique((np.concatenate(owners) << np.uint64(32)) | (np.concatenate(hashes) >> np.uint64(32)))
    return found.astype(np.uint32), np.searchsorted(found, np.arange(len(rows), dtype=np.uint64) << np.uint64(32))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values."""
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Minimise the non-negative risk for documents given as arrays of feature hashes."""
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), float(np.log(prior / (1 - prior))))
    rows = [*positive, *unlabelled]
    n_positive = len(positive)
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    row = np.repeat(np.arange(len(rows)), lengths)
    features, column = np.unique(np.concatenate(rows), return_inverse=True)
    # Keep the features whose frequency differs most between the two samples.
    in_positive = np.bincount(column[row < n_positive], minlength=len(features))
    in_unlabelled = np.bincount(column[row >= n_positive], minlength=len(features))
    share = (in_positive + in_unlabelled + 1) / (len(rows) + 2)
    spread = np.sqrt(share * (1 - share) * (1 / n_positive + 1 / len(unlabelled)))
    difference = np.abs(in_positive / n_positive - in_unlabelled / len(unlabelled)) / spread
    difference[in_positive + in_unlabelled < LEAST_DOCUMENTS] = 0
    kept = np.sort(np.argsort(-difference, kind="stable")[:FEATURES])
    place = np.full(len(features), -1)
    place[kept] = np.arange(len(kept))
    used = place[column] >= 0
    row, column = row[used], place[column][used]
    offsets = np.searchsorted(row, np.arange(len(rows) + 1))

    weights = np.zeros(len(kept) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = sums(weights[column], offsets) + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[n_positive:].mean() - prior * as_clean[:n_positive].mean()
        # Derivatives of the loss by each document's score.
        clean = np.concatenate((toxic[:n_positive] * (-prior / n_positive), toxic[n_positive:] / len(unlabelled)))
        slope = -clean
        if clean_risk >= 0:
            slope = clean
            slope[:n_positive] += (toxic[:n_positive] - 1) * (prior / n_positive)
        gradient = np.append(np.bincount(column, slope[row], len(kept)), slope.sum())
        gradient[:-1] += PENALTY * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(features[kept], weights[:-1], float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on at most ``POSITIVE_SAMPLE`` toxic and ``UNLABELLED_SAMPLE`` unlabelled documents outside the held-out fold.

    The class prior is the share of toxic rows among the known labels of the training folds. Both
    samples are chosen by a hash of the key. Without toxic examples every text scores the prior.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(key))
    toxic, total = known.agg(F.count_if(F.col(label) == 1), F.count("*")).first()
    prior = (toxic + 1) / (total + 2)

    def sample(rows: DataFrame, most: int, positive: bool) -> DataFrame:
        return rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most).withColumn("positive", F.lit(positive))

    chosen = sample(known.where(F.col(label) == 1), POSITIVE_SAMPLE, True).union(
        sample(docs.where(F.col(key).isNotNull() & ~held_out(key)), UNLABELLED_SAMPLE, False)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, codes, rows in text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), binary_rows(*text_features(codes, rows))], names=["positive", "features"]
                )

    # The chosen keys are bounded by the two sample sizes.
    sampled = docs.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), key).select("positive", "text")
    found = sampled.mapInArrow(features, "positive boolean, features binary").toArrow()
    rows = [np.frombuffer(x, "<u4") for x in found["features"].to_pylist()]
    positive = found["positive"].to_numpy()
    return fit_positive_unlabelled(
        [x for x, p in zip(rows, positive) if p], [x for x, p in zip(rows, positive) if not p], prior
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is toxic, as columns ``key`` and ``score``.

    A null or empty text gets the score of a text without any known word. Repeated rows get equal scores.
    Other columns are left out.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(model.features, np.uint32(0))
        weights = np.append(model.weights, 0.0)
        for batch in batches:
            for first, last, codes, rows in text_chunks(batch.column(1)):
                features, offsets = text_features(codes, rows)
                at = np.searchsorted(model.features, features)
                total = sums(np.where(known[at] == features, weights[at], 0), offsets) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["key", "score"]
                )

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
