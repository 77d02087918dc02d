"""Near-duplicate classes by BagMinHash signatures over word shingles.

A document is the multiset of its shingles, so repeated passages weigh as often as they
occur. Signatures come from Poisson processes over discretised weights: each shingle has one
process for the weight from 0 to 1, one from 1 to 2, from 2 to 4, and so on. Its points carry a
time, a signature component and a place within the weights, and count if the shingle's weight
reaches that place. A component is the earliest time that counts; two documents agree in it
with the probability of their weighted Jaccard similarity. Few points come early enough to matter,
so the work follows the number of shingles plus the signature's length.

Bands of equal components propose candidates, and exact multiset overlap decides. Within a
bucket all documents are compared with its first one, so a bucket of copies takes one comparison
for each copy. Where the others of a bucket are still in several classes, links among them may be
missing. Such buckets are cut into blocks, and each pair of blocks counts its shared shingles as one
matrix product that returns only the links between classes. So no bucket expands into pairs of rows, and no
task holds more than two blocks. A link is lost only where no band of the two documents agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bpe import binary_rows
from candlewick.llm.pieces import mixed, text_chunks
from candlewick.llm.stored import stored, stored_result
from candlewick.llm.words import find_words, shingles
from candlewick.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 6
# Documents in a block, and columns of a block's matrix at a time.
BLOCK_DOCUMENTS, MATRIX_COLUMNS = 256, 8192
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weights(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each row: row, hash and how often it occurs."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))) if len(rows) else np.zeros(0, np.int64)
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """One BagMinHash signature of ``size`` components for each row; rows without shingles stay infinite."""
    result = np.full((n_rows, size), np.inf)
    total = np.bincount(rows, counts, n_rows)
    # One process for each level of weight that the shingle reaches: [0, 1), [1, 2), [2, 4), ...
    levels = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64), 0) + 1
    process = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(process)) - np.repeat(np.cumsum(levels) - levels, levels)
    rows, counts = rows[process], counts[process]
    seeds = mixed(hashes[process] + level.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    # By this time a row has probably filled its signature; the others try again with twice the time.
    limit = np.where(total > 0, size * (np.log(size) + 3) / np.maximum(total, 1), 0)
    while len(rows):
        ids, time, point, block = np.arange(len(rows)), np.zeros(len(rows)), 0, 1
        while len(ids):
            number = np.arange(point + 1, point + block + 1, dtype=np.uint64)
            draw = mixed(seeds[ids][:, None] + number * _STEP)
            gaps = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[ids][:, None]
            gaps[:, 0] += time
            times = np.cumsum(gaps, axis=1)
            row, col = np.nonzero(times <= limit[rows[ids]][:, None])
            own = ids[row]
            other = mixed(draw[row, col] ^ _STEP)
            place = low[own] + ((other >> np.uint64(32)).astype(np.int64) & (width[own] - 1))
            counted = place < counts[own]
            component = (other & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(result, (rows[own][counted], component[counted]), times[row, col][counted])
            more = times[:, -1] <= limit[rows[ids]]
            ids, time, point, block = ids[more], times[more, -1], point + block, min(2 * block, 256)
        open_ = np.isinf(result).any(axis=1) & (total > 0)
        limit = limit * 2
        left = open_[rows]
        rows, counts, seeds, low, width = (x[left] for x in (rows, counts, seeds, low, width))
    return result


def digest(values: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit digest of each row's values in their order; each salt gives another one."""
    place = np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))
    terms = mixed(mixed(values.astype(np.uint64) + np.uint64(salt)) + place.astype(np.uint64) * _STEP)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def sign(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For each document a number of its own, its words' digest, its band keys and its shingles as a sorted set of 32-bit hashes.

    The n-th occurrence of a shingle has a hash of its own, so overlap of these sets is overlap of multisets.
    A text without words has its characters' digest, no bands and no shingles.
    """
    ship_package(docs.sparkSession)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, codes, rows in text_chunks(batch.column(1)):
                words, n = find_words(codes, rows), last - first
                numbers, row_number = np.arange(row_number, row_number + n), row_number + n
                wordless = np.diff(words.rows) == 0
                digests = [
                    pa.array(np.where(wordless, digest(codes, rows, salt), digest(words.hashes, words.rows, salt)).view(np.int64))
                    for salt in (1, 2)
                ]
                hashes, offsets = shingles(words, SHINGLE_WORDS)
                row, distinct, counts = weights(hashes, offsets)
                found = signatures(row, distinct, counts, n, BANDS * BAND_ROWS)
                bits = mixed(found.view(np.uint64)).reshape(n, BANDS, BAND_ROWS)
                bands = np.zeros((n, BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    bands = mixed(bands * _STEP + bits[:, :, k])
                filled = np.diff(offsets) > 0
                ends = np.concatenate(([0], np.cumsum(filled * BANDS))).astype(np.int32)
                nth = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
                single = mixed(np.repeat(distinct, counts) + nth.astype(np.uint64) * _STEP) >> np.uint64(32)
                single = np.sort((np.repeat(row, counts).astype(np.uint64) << np.uint64(32)) | single)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(numbers), batch.column(0).slice(first, n), *digests,
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel().view(np.int64))),
                        binary_rows(single.astype(np.uint32), offsets),
                    ],
                    names=["node", "key", "digest", "digest2", "bands", "shingles"],
                )

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(signed, "node long, key long, digest long, digest2 long, bands array<long>, shingles binary")


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the exact weighted Jaccard similarity to pairs of nodes ``a`` and ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                keys, sizes = [], []
                for column in (2, 3):
                    raw = part.column(column).to_pylist()
                    size = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
                    pair = np.repeat(np.arange(len(raw), dtype=np.uint64), size)
                    keys.append((pair << np.uint64(32)) | np.frombuffer(b"".join(raw), "<u4"))
                    sizes.append(size)
                # Equal hashes within one document are rare; each then counts as often as it meets a partner.
                both = np.sort(np.concatenate(keys), kind="stable")
                shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(32)).astype(np.int64), minlength=part.num_rows)
                similarity = shared / np.maximum(sizes[0] + sizes[1] - shared, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(similarity)], names=["a", "b", "similarity"])

    # Most documents are in no pair; theirs are left behind before any shingles move.
    paired = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = texts.join(paired, "node", "left_semi")
    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(texts.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return sides.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a long, b long, similarity double")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right."""
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    hashes = np.concatenate([*left, *right])
    order = np.argsort(hashes, kind="stable")
    rows, hashes = rows[order], hashes[order]
    column = np.cumsum(np.append(False, hashes[1:] != hashes[:-1])[: len(hashes)])
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + MATRIX_COLUMNS)))
        holds = np.zeros((len(left) + len(right), MATRIX_COLUMNS), np.float32)
        holds[rows[part], column[part] - first] = 1
        shared += holds[: len(left)] @ holds[len(left) :].T
    return shared


def links_in_blocks(members: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` and ``b`` of labels that a link within a bucket of ``members`` connects.

    ``members`` has the columns ``band``, ``bucket``, ``node``, ``label`` and ``n``, the bucket's size.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for column in batch.columns:
                    docs = column[i].values
                    sets = [np.frombuffer(x, "<u4") for x in docs.field("shingles").to_pylist()]
                    sides.append((docs.field("label").to_numpy(), np.fromiter(map(len, sets), np.int64), sets))
                (label_a, size_a, sets_a), (label_b, size_b, sets_b) = sides
                shared = shared_counts(sets_a, sets_b)
                near = shared >= similarity * (size_a[:, None] + size_b[None, :] - shared) - 1e-6
                row, col = np.nonzero(near & (label_a[:, None] != label_b[None, :]))
                # A label is its class's first node, so one link for each pair of labels joins their classes.
                links = np.unique(np.sort(np.column_stack((label_a[row], label_b[col])), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    count = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    blocks = (
        members.withColumn("count", count)
        .withColumn("block", F.pmod(F.hash("node"), F.col("count")))
        .join(nodes.select("node", "shingles"), "node")
        .groupBy("band", "bucket", "block", "count")
        .agg(F.collect_list(F.struct("label", "shingles")).alias("docs"))
    )
    place = ["band", "bucket", "low", "high"]
    left = blocks.withColumn("high", F.explode(F.sequence(F.col("block"), F.col("count") - 1))).withColumnRenamed("block", "low")
    right = blocks.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("block")))).withColumnRenamed("block", "high")
    both = left.select(*place, F.col("docs").alias("left")).join(right.select(*place, F.col("docs").alias("right")), place)
    return both.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected with: columns ``node`` and ``label``.

    Every round takes the smallest label among a node's neighbours and then that label's own
    label, so long chains shrink by half. Only counts of changes reach the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("label").alias("above"))
        step = stored(lower.join(above, "next").select("node", "old", F.least("next", "above").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("label <> old").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``key``, ``class_id``, ``is_first`` and ``n_links``.

    ``class_id`` is the smallest key in the class, ``is_first`` marks the one row that stands for it, and
    ``n_links`` counts the compared pairs of different texts in the class that are alike enough.
    Documents share a class if a chain of such pairs connects them. Pairs with at least ``similarity`` share a band, and
    so are compared, with a probability of 0.999; a pair that does not can still be connected by others. Texts
    whose words are equal are copies. Texts without words, null and empty ones among them, are copies if
    their characters are equal. Documents with equal keys are told apart. A row with a null key joins its class, and is
    first only if all are null; such a class has a number made from its words. Keys are integers. An empty table gives no
    rows. Other columns are left out.
    """
    return stored_result(lambda: classes(docs, similarity, key, text), "near-duplicate-classes")


def classes(docs: DataFrame, similarity: float, key: str, text: str) -> DataFrame:
    signed = stored(sign(docs, key, text), "signatures")
    copies = ["digest", "digest2"]
    # Copies are one node, named by the number of one of them.
    nodes = stored(signed.groupBy(*copies).agg(F.min("node").alias("node")), "nodes")
    bands = signed.select("node", "bands").join(nodes.select("node"), "node", "left_semi")
    buckets = stored(bands.select("node", F.posexplode("bands").alias("band", "bucket")), "bands")
    first = buckets.groupBy("band", "bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(buckets.join(first, ["band", "bucket"]), "buckets")
    others = members.where("node <> first")
    measured = stored(similarities(others.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct(), signed), "similarities")
    links = measured.where(F.col("similarity") >= similarity).select("a", "b")
    labels = connected(links)
    # Buckets whose other documents are not all in one class may hide links among them. Bands often
    # have buckets with the same members, of which one is enough.
    placed = others.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_ = placed.groupBy("band", "bucket").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")
    ).where("low <> high").groupBy("n", "members").agg(F.min(F.struct("band", "bucket")).alias("kept")).select("n", "kept.*")
    undecided = stored(placed.join(open_, ["band", "bucket"]).select("band", "bucket", "node", "label", "n"), "undecided")
    links = stored(links.union(links_in_blocks(undecided, signed, similarity)).distinct(), "links")
    labels = connected(links)
    counts = links.join(labels, links.a == labels.node).groupBy("label").agg(F.count("*").alias("n_links"))
    grouped = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")).join(counts, "label", "left")
    rows = stored(signed.select("node", "key", *copies).join(grouped.drop("node"), copies), "classes")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "node")).alias("first")
    named = rows.groupBy("label").agg(first, F.min(F.xxhash64(*copies)).alias("number"))
    return rows.join(named, "label").select(
        F.col("key").alias(key), F.coalesce("first.key", "number").alias("class_id"), (F.col("node") == F.col("first.node")).alias("is_first"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
