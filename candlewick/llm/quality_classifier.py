"""A text quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins. Boosting takes the features in turn and
fits a tree of two cuts to what is left to explain; its leaves are added to the feature's
lookup table. The feature pairs that explain most of the rest then get tables of their
own. A score is a sum of table entries, so every part of it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.labels import training_rows
from candlewick.llm.pieces import character_classes, text_chunks
from candlewick.llm.words import find_words, lower_case
from candlewick.session import ship_package

TRAINING_SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, PAIR_CYCLES, LEARNING_RATE, LEAST_WEIGHT = 150, 60, 0.1, 1.0

FEATURES = (
    "log_words",  # how many words, as a logarithm
    "word_length",  # characters a word
    "long_words",  # share of words with more than 20 characters
    "distinct_words",  # share of words that are not repeats
    "same_as_last",  # share of words equal to the word before
    "repeated_pairs",  # share of word pairs that came before
    "upper_case",  # share of letters in upper case
    "numbers",  # share of characters that are numbers
    "signs",  # share of characters that are neither letters, numbers nor white space
    "sentence_signs",  # share of those signs that end or part sentences
    "white_space",  # share of characters that are white space
    "words_a_line",  # words a line, as a logarithm
)


class QualityModel(NamedTuple):
    """Inner bin edges and lookup tables of single features and of pairs."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def raw_score(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of good quality for rows of ``FEATURES``."""
        total = np.full(len(features), self.bias)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, j], "right")]
        coarse = [np.searchsorted(edges, features[:, j], "right") for j, edges in enumerate(self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return total


def text_features(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of each row of a chunk of texts; all are 0 for an empty text."""
    words, n = find_words(codes, rows), len(rows) - 1
    classes = character_classes()[codes]

    def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

    characters, counts = np.diff(rows), np.diff(words.rows)
    row = np.repeat(np.arange(n), counts)
    lengths = words.ends - words.starts
    same = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))[: len(row)]

    def distinct(hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, row))
        new = np.ones(len(row), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
        return np.bincount(row[order][new], minlength=n)

    pairs = words.hashes * np.uint64(3) + np.append(words.hashes[1:], np.uint64(0))[: len(row)]
    letters, signs = per_row(classes == 1, rows), per_row(classes == 0, rows)
    sentence = np.isin(codes, [ord(c) for c in ".,;:?'\"-()"])
    some = lambda x: np.maximum(x, 1)
    return np.column_stack(
        [
            np.log1p(counts),
            per_row(lengths, words.rows) / some(counts),
            per_row(lengths > 20, words.rows) / some(counts),
            distinct(words.hashes) / some(counts),
            per_row(same, words.rows) / some(counts),
            (counts - distinct(pairs)) / some(counts),
            per_row((lower_case()[codes] != codes), rows) / some(letters),
            per_row(classes == 2, rows) / some(characters),
            signs / some(characters),
            per_row(sentence, rows) / some(signs),
            per_row(classes == 3, rows) / some(characters),
            np.log1p(counts / (per_row(codes == 10, rows) + 1)),
        ]
    )


def best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and the place of the best cut of a row of bins; no gain if neither side may stand alone."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_h = gradient.sum(), weight.sum()
    allowed = (h >= LEAST_WEIGHT) & (all_h - h >= LEAST_WEIGHT)
    if not allowed.any():
        return 0.0, 0
    gain = np.where(allowed, g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1), 0)
    return float(gain.max()), int(gain.argmax()) + 1


def small_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What a tree of at most two cuts adds to each bin."""
    leaves = [(0, len(gradient))]
    for _ in range(2):
        cuts = [(*best_cut(gradient[a:b], weight[a:b]), a, b) if b - a > 1 else (0.0, 0, a, b) for a, b in leaves]
        gain, at, a, b = max(cuts)
        if gain > 0:
            leaves.remove((a, b))
            leaves += [(a, a + at), (a + at, b)]
    step = np.zeros(len(gradient))
    for a, b in leaves:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a table into four corners: its gain, and what it adds to each cell."""
    corner = lambda x: x.cumsum(0).cumsum(1)[:-1, :-1]
    g, h = corner(gradient), corner(weight)
    rows_g, rows_h = gradient.sum(1).cumsum()[:-1, None], weight.sum(1).cumsum()[:-1, None]
    cols_g, cols_h = gradient.sum(0).cumsum()[None, :-1], weight.sum(0).cumsum()[None, :-1]
    all_g, all_h = gradient.sum(), weight.sum()
    quarters = [(g, h), (rows_g - g, rows_h - h), (cols_g - g, cols_h - h), (all_g - rows_g - cols_g + g, all_h - rows_h - cols_h + h)]
    gain = sum(a**2 / (b + 1) for a, b in quarters)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.zeros_like(gradient)
    for (a, b), part in zip(quarters, [np.s_[: i + 1, : j + 1], np.s_[: i + 1, j + 1 :], np.s_[i + 1 :, : j + 1], np.s_[i + 1 :, j + 1 :]]):
        step[part] = a[i, j] / (b[i, j] + 1)
    return float(gain[i, j]), step


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost lookup tables on the logistic loss; labels are 0 and 1."""
    n = len(labels)
    share = (labels.sum() + 1) / (n + 2)
    bias = float(np.log(share / (1 - share)))
    quantiles = lambda bins: [np.unique(np.quantile(x, np.arange(1, bins) / bins)) if n else np.zeros(0) for x in features.T]
    edges, coarse_edges = quantiles(BINS), quantiles(PAIR_BINS)
    bins = [np.searchsorted(e, x, "right") for e, x in zip(edges, features.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    score = np.full(n, bias)

    def left() -> tuple[np.ndarray, np.ndarray]:
        good = 1 / (1 + np.exp(-score))
        return labels - good, good * (1 - good)

    for _ in range(CYCLES if n else 0):
        for own, table in zip(bins, tables):
            gradient, weight = left()
            step = LEARNING_RATE * small_tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)))
            table += step
            score += step[own]

    coarse = [np.searchsorted(e, x, "right") for e, x in zip(coarse_edges, features.T)]

    def cells(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1
        return np.bincount(coarse[a] * shape[1] + coarse[b], values, shape[0] * shape[1]).reshape(shape)

    gradient, weight = left()
    gains = {pair: pair_tree(cells(*pair, gradient), cells(*pair, weight))[0] for pair in combinations(range(features.shape[1]), 2)}
    pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pair_tables = [np.zeros((len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1)) for a, b in pairs]
    for _ in range(PAIR_CYCLES if n else 0):
        for (a, b), table in zip(pairs, pair_tables):
            gradient, weight = left()
            step = LEARNING_RATE * pair_tree(cells(a, b, gradient), cells(a, b, weight))[1]
            table += step
            score += step[coarse[a], coarse[b]]
    return QualityModel(bias, edges, tables, coarse_edges, pairs, pair_tables)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit on at most ``TRAINING_SAMPLE`` labelled documents outside the held-out fold.

    Features are computed where the texts are; a dozen numbers a document reach the driver. Without labels
    every text gets the same score.
    """
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, codes, rows in text_chunks(batch.column(1)):
                columns = [pa.array(x) for x in text_features(codes, rows).T]
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(first, last - first), *columns], names=["label", *FEATURES])

    rows = training_rows(docs, labels, label, TRAINING_SAMPLE)
    found = rows.mapInArrow(features, "label int, " + ", ".join(f"{name} double" for name in FEATURES)).toPandas()
    found = found.sort_values(["label", *FEATURES])  # sums then do not depend on the order of arrival
    return fit_additive_model(found[list(FEATURES)].to_numpy(), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is of good quality, as columns ``key`` and ``score``.

    A null or empty text is scored as one without words. Repeated rows get equal scores. Other columns are left out.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, codes, rows in text_chunks(batch.column(1)):
                good = 1 / (1 + np.exp(-model.raw_score(text_features(codes, rows))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(good)], names=["key", "score"])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score reaches the threshold."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.log(threshold / (1 - threshold))
        for batch in batches:
            for first, last, codes, rows in text_chunks(batch.column(place)):
                good = model.raw_score(text_features(codes, rows)) >= least
                yield batch.slice(first, last - first).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
