"""The main text of web pages, by a graphical model over the tree of a page's blocks.

Every block is either part of the article or not. What a block looks like speaks for one of the two, and so does what its parent
is: little within a menu is text of the article. Both potentials are counts over labelled pages. Messages passed from the
deepest blocks up to the root and down again give each block's exact probability, with all evidence of the page in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.example_pages import example_page
from candlewick.llm.page_trees import FEATURES, Tree, feature, page_tree
from candlewick.session import ship_package

EXAMPLES = 3000
# What a node and its parent can be: neither main text, only the parent, both. Main text below other parts does not occur.
NEITHER, PARENT, BOTH = range(3)
_NEVER = -50.0


# How often a place counts as seen before it is.
_SMOOTHING = 2.0


def labels(tree: Tree) -> np.ndarray:
    """Text has the label of the closest marked element around it; an element is main if any text in it is."""
    main, inside = np.zeros(len(tree.parents), bool), [False]
    for node in range(1, len(tree.parents)):
        mark = tree.marks[node]
        inside.append(inside[tree.parents[node]] if mark is None else mark)
    for node in range(len(tree.parents) - 1, 0, -1):
        main[node] |= inside[node] and tree.texts[node] is not None
        main[tree.parents[node]] |= main[node]
    return main


def states(tree: Tree) -> np.ndarray:
    """The state of every node. Above a page's root everything counts as main text."""
    main = labels(tree)
    above = main[tree.parents]
    above[0] = True
    return np.where(main, BOTH, np.where(above, PARENT, NEITHER))


def fit_pages(pages: DataFrame, page: str = "html") -> np.ndarray:
    """Count the potentials over labelled pages, whose elements say ``data-main="yes"`` or ``"no"``.

    Pages are counted on executors. Features are numbers below 65,536, so what reaches the driver is bounded however many
    pages there are.
    """
    ship_package(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, contexts = np.zeros((FEATURES, 3), np.int64), np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                tree = page_tree(text or "")
                for node, state in enumerate(states(tree).tolist()):
                    for number in tree.features[node]:
                        counts[number % FEATURES, state] += 1
                        contexts[number % FEATURES] = number // FEATURES
        place = np.flatnonzero(counts.any(axis=1))
        columns = [place, contexts[place], *counts[place].T]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["place", "context", "neither", "parent", "both"])

    counted = pages.select(pages[page].cast("string")).mapInArrow(count, "place long, context long, neither long, parent long, both long")
    sums = counted.groupBy("place").agg(F.max("context"), F.sum("neither"), F.sum("parent"), F.sum("both")).collect()
    return potentials(np.array(sums, np.int64).reshape(-1, 5))


def potentials(sums: np.ndarray) -> np.ndarray:
    """Log potentials of every feature in each state, from rows of its number, its context's, and how often it has each state.

    For places in the tree: the probability of the node's label given its parent's. For the rest, which is
    evidence: how likely it is in the state.
    """
    counts, contexts = np.zeros((FEATURES, 3)), np.zeros(FEATURES, np.int64)
    counts[sums[:, 0]], contexts[sums[:, 0]] = sums[:, 2:], sums[:, 1]
    seen = counts.any(axis=1)
    places = counts[seen & (contexts == 0)].sum(axis=0)
    totals = np.zeros((FEATURES, 3))
    np.add.at(totals, contexts, counts)
    totals[feature("element", "") // FEATURES] = places  # an element may have many names, or none
    # Evidence that was never seen in a state is as likely there as everywhere.
    usual = (counts.sum(axis=1) + 1e-9) / (totals[contexts].sum(axis=1) + 1)
    result = np.log((counts + usual[:, None]) / (totals[contexts] + 1))
    below = counts[:, [PARENT, BOTH]] + _SMOOTHING * (places[[PARENT, BOTH]] + 1e-9) / (places[[PARENT, BOTH]].sum() + 2e-9)
    given = np.column_stack([np.zeros(FEATURES), np.log(below / below.sum(axis=1, keepdims=True))])
    result = np.where((contexts == 0)[:, None], given, result)
    return np.where(seen[:, None], result, 0)


def example_model(spark: SparkSession, examples: int = EXAMPLES) -> np.ndarray:
    """The model of the library's own labelled example pages."""
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([example_page(n) for n in batch.column(0).to_pylist()])], names=["html"])

    return fit_pages(spark.range(examples).mapInArrow(write, "html string"))


def main_probabilities(trees: list[Tree], model: np.ndarray) -> np.ndarray:
    """The probability of every node of some pages to be main text, one page after the other."""
    sizes = [len(tree.parents) for tree in trees]
    offset = np.repeat(np.cumsum(sizes) - sizes, sizes)
    parent = np.concatenate([np.array(tree.parents) for tree in trees]) + offset
    depth = np.concatenate([np.array(tree.depths) for tree in trees])
    counts = np.fromiter((len(x) for tree in trees for x in tree.features), np.int64, len(depth))
    flat = np.fromiter((f for tree in trees for x in tree.features for f in x), np.int64, int(counts.sum()))
    node = np.repeat(np.arange(len(depth)), counts)
    seen = np.column_stack([np.bincount(node, model[flat % FEATURES, state], len(depth)) for state in range(3)])
    # For each node: its parent's label, then its own.
    pairs = np.full((len(depth), 2, 2), _NEVER)
    pairs[:, 0, 0] = seen[:, NEITHER]
    pairs[:, 1] = seen[:, [PARENT, BOTH]]
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    belief, up = np.zeros((len(depth), 2)), np.zeros((len(depth), 2))
    for level in reversed(levels[1:]):
        # To the parent: for each label of its own, the sum over the child's labels.
        up[level] = np.logaddexp.reduce(pairs[level] + belief[level][:, None, :], axis=2)
        np.add.at(belief, parent[level], up[level])
    belief[levels[0]] += pairs[levels[0], 1]
    for level in levels[1:]:
        # From the parent: what it knows without this child.
        above = belief[parent[level]] - up[level]
        belief[level] += np.logaddexp.reduce(pairs[level] + above[:, :, None], axis=1)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))


def main_text(pages: DataFrame, model: np.ndarray | None = None, key: str = "page_id", page: str = "html") -> DataFrame:
    """The main text of every page, as columns ``key`` and ``text``.

    White space within a block is one space, and so is the gap between blocks; character references are
    decoded. A null or empty page, and one without main text, has an empty text. Rows are kept one for one, repeated
    rows and null keys included. Other columns are left out, so their names cannot clash.
    """
    model = example_model(pages.sparkSession) if model is None else model
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                trees = [page_tree(text or "") for text in part.column(1).to_pylist()]
                main = iter(main_probabilities(trees, model) >= 0.5)
                texts = [" ".join(text for text, wanted in zip(tree.texts, main) if wanted and text) for tree in trees]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    rows = pages.select(pages[key].alias("key"), pages[page].cast("string").alias("page"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(extract, f"key {kind}, text string").withColumnRenamed("key", key)
