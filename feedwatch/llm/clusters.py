"""Clusters of vectors around centroids, with boxes that tell which centroids can be near.

The vectors are sorted along a Hilbert curve, so that neighbours in the order are close to
each other, and cut into blocks. Each block keeps the least and the greatest value of every
dimension. The distance from a centroid to that box bounds its distance to every vector in
it; only centroids that can be the nearest to some vector of the block are compared with
its vectors, all at once and exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed
from feedwatch.llm.vectors import integer_vectors, matrix_of, pieces, sent

BLOCK_ROWS = 64
CURVE_BITS = 4  # of each dimension, for the order along the curve

BLOCKS = "ids array<long>, x array<int>, least array<int>, greatest array<int>"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The position along the Hilbert curve of cells (rows of whole numbers under
    ``2 ** bits``), as rows of bytes that sort like the positions (Skilling's transform)."""
    axes = cells.T.astype(np.uint8)
    if not len(axes):
        return np.zeros((len(cells), 0), np.uint8)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint8(2**bit - 1)
        for axis in axes:
            # Where the bit is set, invert the first axis below it; else swap the two there.
            is_set = (axis >> bit) & 1 == 1
            swapped = np.where(is_set, 0, (axes[0] ^ axis) & lower).astype(np.uint8)
            axes[0] ^= np.where(is_set, lower, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, 2**bit - 1, 0).astype(np.uint8)
    axes ^= flips
    return np.packbits(np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)]).T, axis=1)


def zone_maps(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (``id``, ``x``) in blocks along the Hilbert curve, with their boxes."""
    ends = rows.agg(F.coalesce(F.min(F.array_min("x")), F.lit(0)), F.coalesce(F.max(F.array_max("x")), F.lit(0))).first()
    low, span = ends[0], ends[1] - ends[0] + 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, values in pieces(batches, width):
            keys = hilbert_keys((values - low) * 2**CURVE_BITS // span)
            yield piece.append_column("key", pa.array([key.tobytes() for key in keys], pa.binary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, values in pieces(batches, width):
            starts = np.arange(0, len(values), BLOCK_ROWS)
            offsets = np.append(starts, len(values)).astype(np.int32)
            listed = lambda offsets, numbers, kind: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(numbers.ravel(), kind))
            boxes = [listed(np.arange(len(starts) + 1) * width, ends.reduceat(values, starts, axis=0), pa.int32()) for ends in (np.minimum, np.maximum)]
            yield pa.record_batch([listed(offsets, np.asarray(piece.column("id")), pa.int64()), listed(offsets * width, values, pa.int32()), *boxes], ["ids", "x", "least", "greatest"])

    # The id parts rows with the same place on the curve, however many there are.
    ordered = rows.mapInArrow(placed, "id long, x array<int>, key binary").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return checkpointed(ordered.select("id", "x").mapInArrow(cut, BLOCKS))


def possible(least: np.ndarray, greatest: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest to a vector in the box."""
    below, above = least - centroids, centroids - greatest
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    furthest = (np.maximum(np.abs(greatest - centroids), np.abs(centroids - least)) ** 2).sum(1)
    return np.flatnonzero(nearest <= furthest.min())


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and squared distances of each block."""
    for batch in batches:
        boxes = [matrix_of(batch.column(name), centroids.shape[1]) for name in ("least", "greatest")]
        for row, (least, greatest) in enumerate(zip(*boxes, strict=True)):
            ids = np.asarray(batch.column("ids")[row].values)
            values = np.asarray(batch.column("x")[row].values, dtype=np.int64).reshape(len(ids), -1)
            near = possible(least, greatest, centroids)
            products = (values.astype(float) @ centroids[near].T.astype(float)).astype(np.int64)
            distances = (values**2).sum(1)[:, None] + (centroids[near] ** 2).sum(1) - 2 * products
            nearest = distances.argmin(1)
            yield ids, values, near[nearest], distances[np.arange(len(ids)), nearest]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without
    vectors stays."""
    shared = sent(blocks, centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, width = shared.value.shape
        totals, rows = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, values, clusters, _ in _nearest(batches, shared.value):
            np.add.at(totals, clusters, values)
            rows += np.bincount(clusters, minlength=count)
        cluster, dimension = np.indices((count, width), np.int32)
        yield pa.record_batch({"cluster": cluster.ravel(), "dimension": dimension.ravel(), "total": totals.ravel(), "rows": np.repeat(rows, width)})

    parts = blocks.mapInArrow(add, "cluster int, dimension int, total long, rows long").filter("rows > 0")
    moved = centroids.copy()
    for cluster, dimension, total, rows in parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("rows")).collect():
        moved[cluster, dimension] = int(total) // rows
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The cluster of every vector: ``vec_id``, ``cluster``, ``distance`` (squared, to its
    centroid), ``cluster_inertia`` and ``inertia`` (the distances summed over the cluster and
    over all), ``centroid_sha256`` (digest of the centroid's components, joined by commas).

    Components are first turned into whole numbers ``floor(256 * x)``, so everything is
    exact. The first centroids are the vectors whose id, after ``seed`` and a colon, has the
    smallest SHA-256 digests; fewer vectors give fewer clusters. In each round vectors go to
    the nearest centroid, ties to the smaller number, and centroids move to the mean of their
    vectors. Rows take no part if their id, vector or a component is null, a component is not
    finite, or the vector doesn't have ``width`` components or is longer than 2 ** 18. Rows
    with the same id each count. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_column, vector_column).filter(F.size("x") == width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest, "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), width)
    blocks = zone_maps(rows, width)
    for _ in range(rounds):
        before, centroids = centroids, _moved(blocks, centroids)
        if (before == centroids).all():
            break
    shared = sent(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in _nearest(batches, shared.value):
            yield pa.record_batch({"vec_id": ids, "cluster": pa.array(numbers, pa.int32()), "distance": distances})

    assigned = checkpointed(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
