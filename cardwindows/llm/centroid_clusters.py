"""Centroid clustering (k-means) of vectors, exact in integers, with few full distances.

Vectors are turned to their principal axes once.  Each is stored with its
leading turned coordinates and the length of the rest of it.  The distance of
two vectors in the leading coordinates, plus the squared difference of their
rests, is never more than their true distance, and costs a fraction of it.
Only centroids whose bound does not exceed the distance to the likeliest one
are compared in full, in integers, so rounding changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.storage import stored
from cardwindows.llm.vectors import SCALE, as_integers, matrix, moments, usable
from cardwindows.llm.workers import ship_package

CLUSTERS = 40
ROUNDS = 5
SIZE = 64
LEADING = 16
SEED = 2
# Vectors compared with all centroids at once.
BLOCK = 2048
# Share of the squared lengths by which rounding may raise a bound.
SLACK = 1e-9


class Axes:
    """The principal axes of a table of vectors, and the coordinates of vectors along them."""

    def __init__(self, rows: int, total: np.ndarray, products: np.ndarray, leading: int):
        self.mean = total / max(rows, 1)
        spread = products / max(rows, 1) - np.outer(self.mean, self.mean)
        self.turn = np.linalg.eigh(spread)[1][:, ::-1]
        self.leading = leading

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """The leading coordinates of each vector, and as the last column the length of the rest."""
        turned = (vectors - self.mean) @ self.turn
        rest = np.sqrt((turned[:, self.leading :] ** 2).sum(1))
        return np.column_stack([turned[:, : self.leading], rest])


def nearest(vectors: np.ndarray, turned: np.ndarray, centroids: np.ndarray, turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance to it."""
    lengths = (turned**2).sum(1)[:, None] + (turned_centroids**2).sum(1)
    bounds = lengths * (1 - SLACK) - 2 * turned @ turned_centroids.T - SLACK
    guess = bounds.argmin(1)
    distance = ((vectors - centroids[guess]) ** 2).sum(1)
    row, centroid = np.nonzero(bounds <= distance[:, None])
    exact = ((vectors[row] - centroids[centroid]) ** 2).sum(1)
    order = np.lexsort((centroid, exact, row))
    first = order[np.flatnonzero(np.r_[True, np.diff(row[order]) > 0])]
    return centroid[first], exact[first].astype(np.int64)


def _in_blocks(batches, size: int, centroids: np.ndarray, axes: Axes):
    """(batch part, its vectors, clusters, distances) for batches with columns id, v and turned."""
    turned_centroids = axes.coordinates(centroids)
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = matrix(part.column("v"), size)
            turned = part.column("turned").flatten().to_numpy().reshape(len(vectors), -1)
            yield part, vectors, *nearest(vectors, turned, centroids, turned_centroids)


def _moved(table: DataFrame, size: int, centroids: np.ndarray, axes: Axes) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of the vectors nearest to it."""
    count = len(centroids)

    def add_up(batches):
        total = np.zeros((count, size + 1), np.int64)
        for _, vectors, cluster, _ in _in_blocks(batches, size, centroids, axes):
            members = (cluster == np.arange(count)[:, None]).astype(np.float64)
            total += (members @ np.column_stack([vectors, np.ones(len(vectors))])).astype(np.int64)
        cluster, part = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "part": part.ravel(), "x": total.ravel()})

    sums = table.mapInArrow(add_up, "cluster long, part long, x long").groupBy("cluster", "part").agg(F.sum("x").alias("x"))
    total = np.zeros((count, size + 1), np.int64)
    for row in sums.collect():  # clusters x (size + 1) rows
        total[row.cluster, row.part] = row.x
    filled = total[:, size] > 0
    moved = centroids.copy()
    moved[filled] = total[filled, :size] // total[filled, size:]
    return moved


def clusters(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = CLUSTERS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    scale: int = SCALE,
    seed: int = SEED,
    leading: int = LEADING,
) -> DataFrame:
    """The cluster of every vector: id, cluster, distance, cluster_inertia, inertia and centroid.

    Components are scaled and rounded down to integers.  Vectors that are null,
    have another number of components than ``size``, or one that is null or not
    finite, are left out.  The first centroids are the vectors with the smallest
    hashes of ``seed`` and id; with fewer vectors than ``count`` there are fewer
    clusters.  Each of the ``rounds`` moves every centroid to the rounded-down
    mean of the vectors nearest to it; one without vectors stays.  Distances are
    squared; inertias are their sums over the cluster and over all vectors.  Of
    equally near centroids the first counts.  Repeated rows are clustered one by
    one, null ids included.  An empty table gives an empty result.
    """
    ship_package(rows.sparkSession)
    vector = rows[vector_col]
    kept = rows.where(usable(vector) & (F.size(vector) == size)).select(rows[id_col].alias("id"), as_integers(vector, scale).alias("v"))
    axes = Axes(*moments(kept, "v", size), leading)

    def turn(batches):
        for batch in batches:
            turned = axes.coordinates(matrix(batch.column("v"), size))
            width = leading + 1
            offsets = pa.array(np.arange(0, turned.size + 1, width, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(turned.ravel()))], ["id", "v", "turned"])

    kind = kept.schema["id"].dataType.simpleString()
    table = stored(kept.mapInArrow(turn, f"id {kind}, v array<bigint>, turned array<double>"), "turned-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = table.orderBy(rank, "v").limit(count).select("v").collect()
    centroids = np.array([row.v for row in first], np.float64).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(table, size, centroids, axes)

    def assign(batches):
        for part, _, cluster, distance in _in_blocks(batches, size, centroids, axes):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = stored(table.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "vector-clusters")
    inertias = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertias.values())
    facts = [(k, inertias.get(k, 0), total, [int(x) for x in centroid]) for k, centroid in enumerate(centroids)]
    facts = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    # One row per cluster.
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
