"""Centroid clustering of embeddings with exact integer distances from bit planes.

Components become whole numbers, and bit ``b`` of a vector's 64 components makes one 64-bit
word, its plane ``b``. The dot product of a vector and a centroid is then a weighted sum of the
ones that their planes share, so distances are exact and equal on every machine. Planes take a
quarter of the embeddings' space; they are written once and read in every round. A task
returns sums for each centroid only, so no cluster, however large, is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bpe import binary_rows
from candlewick.llm.stored import stored
from candlewick.session import ship_package

COMPONENTS = 64
SCALE = 64
# Larger whole numbers are held at this bound, since their squared distances do not fit 64 bits.
LARGEST = 1 << 27


def pack_planes(values: np.ndarray) -> np.ndarray:
    """Planes of whole numbers ``(rows, 64)``, lowest bit first; the last one is the sign of two's complement."""
    bits = max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=-1)).bit_length()) + 1
    planes = [np.packbits((values >> bit) & 1 == 1, axis=1).view(np.uint64) for bit in range(bits)]
    return np.concatenate(planes, axis=1)


def plane_weights(count: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(count, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that planes stand for."""
    values = np.zeros((len(planes), COMPONENTS), np.int64)
    for plane, weight in enumerate(plane_weights(planes.shape[1])):
        bits = np.unpackbits(np.ascontiguousarray(planes[:, plane]).view(np.uint8).reshape(-1, 8), axis=1)
        values += weight * bits
    return values


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of every vector on the left with every one on the right, from their planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(plane_weights(left.shape[1])):
        for j, b in enumerate(plane_weights(right.shape[1])):
            total += a * b * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, the first of equally near ones, and the squared distance."""
    own = np.zeros(len(planes), np.int64)
    weights = plane_weights(planes.shape[1])
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            own += a * b * np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
    far = own[:, None] - 2 * dot_products(planes, pack_planes(centroids)) + (centroids * centroids).sum(axis=1)
    cluster = far.argmin(axis=1)
    return cluster, far[np.arange(len(far)), cluster]


def same_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a binary column of planes, taken together by their number of planes: places and planes."""
    raw = column.to_pylist()
    widths = np.fromiter(map(len, raw), np.int64, len(raw)) // 8
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, np.frombuffer(b"".join(raw[i] for i in rows), "<u8").reshape(len(rows), width)


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Vectors of 64 finite components as columns ``key`` and ``planes``; others are left out."""
    ship_package(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            scaled = np.clip(np.floor(flat.reshape(-1, COMPONENTS) * SCALE), -LARGEST, LARGEST)
            planes = pack_planes(scaled.astype(np.int64))
            ends = np.arange(len(planes) + 1) * planes.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), binary_rows(planes.ravel(), ends)], names=["key", "planes"])

    rows = vectors.select(vectors[key].alias("key"), vectors[vector].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.where((F.size("vector") == COMPONENTS) & finite).mapInArrow(pack, f"key {kind}, planes binary")


def first_centroids(planes: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded key hashes are smallest, in the order of their hashes."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    rows = planes.orderBy(F.sha2(text, 256), "planes").limit(k).collect()
    found = [unpack_planes(np.frombuffer(bytes(row.planes), "<u8")[None, :]) for row in rows]
    return np.concatenate(found) if found else np.zeros((0, COMPONENTS), np.int64)


def moved(planes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: each component the floor of its cluster's mean; empty clusters keep theirs."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for batch in batches:
            for _, some in same_width(batch.column(0)):
                cluster, _ = nearest(some, centroids)
                order = np.argsort(cluster, kind="stable")
                filled, first = np.unique(cluster[order], return_index=True)
                values = np.column_stack((unpack_planes(some), np.ones(len(some), np.int64)))
                sums[filled] += np.add.reduceat(values[order], first, axis=0)
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], names=["place", "part"])

    totals = planes.select("planes").mapInArrow(add, "place long, part long").groupBy("place")
    sums = dict(totals.agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect())
    result = centroids.copy()
    for cluster in range(len(centroids)):
        *parts, count = (int(sums.get(cluster * (COMPONENTS + 1) + i) or 0) for i in range(COMPONENTS + 1))
        if count:
            result[cluster] = [part // count for part in parts]
    return result


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` rounds.

    Columns: ``key``; ``cluster``, from 0; ``distance``, squared, between whole components
    ``floor(64 * x)``; ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and over
    all vectors; ``centroid``, the cluster's components.

    Vectors that are null, have another number of components than 64, or hold a null or a value that is
    not finite are left out. Of equally near centroids the first counts. Fewer than ``k`` vectors
    give as many centroids. Repeated rows and keys count as often as they come; a null key is kept. An empty
    table gives no rows. Columns other than ``key`` and ``vector`` are left out, so their names cannot clash.
    Components beyond 2**21 in size are held at that bound.
    """
    spark = vectors.sparkSession
    planes = stored(whole_vectors(vectors, key, vector), "vector-planes")
    kind = planes.schema["key"].dataType.simpleString()
    centroids = first_centroids(planes, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(planes, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, some in same_width(batch.column(1)):
                cluster, distance = nearest(some, centroids)
                columns = [batch.column(0).take(pa.array(rows)), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "cluster", "distance"])

    assigned = stored(planes.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "assigned-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    inertia = {cluster: int(total) for cluster, total in sums}
    largest = (1 << 63) - 1  # sums beyond 64 bits are held at the bound
    described = spark.createDataFrame(
        [(c, min(inertia[c], largest), min(sum(inertia.values()), largest), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
