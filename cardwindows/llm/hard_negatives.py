"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels that score no higher.

Rows are packed into R-trees by sorting and tiling: slabs along the coordinate
that varies most, each cut along the next ones, down to leaves of neighbouring
vectors.  From the corners of a box follows, coordinate by coordinate, the
interval of inner products that an anchor can have with any vector in it.  A
search passes over boxes outside the wanted scores.  It opens the most promising
leaf first, then growing groups of the next ones, and ends once no leaf can beat
the worst result it holds.

The table is packed once.  Anchors are searched in blocks of limited size, each
against all rows; every task returns its best few, and those are merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.llm.storage import stored
from cardwindows.llm.vectors import SCALE, as_integers, matrix, moments, usable
from cardwindows.llm.workers import ship_package
from cardwindows.session import run_folder

LEAF_ROWS = 64
BOXES_PER_NODE = 16
AXES = 3
ROWS_PER_SLAB = 4096
ANCHORS_AT_ONCE = 8192
# Leaves that a search has opened after each step, as a multiple of those before.
GROWTH = 8


def tiles(vectors: np.ndarray, order: np.ndarray, axes: list[int], rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """``order`` in runs of at most ``rows`` neighbouring vectors: sorted along the first axis, sliced, each slice along the next."""
    if len(order) <= rows:
        return [order] if len(order) else []
    order = order[np.argsort(vectors[order, axes[0]], kind="stable")]
    if len(axes) == 1:
        return [order[start : start + rows] for start in range(0, len(order), rows)]
    leaves = -(-len(order) // rows)
    slices = int(np.ceil(leaves ** (1 / len(axes))))
    step = rows * -(-leaves // slices)
    return [leaf for start in range(0, len(order), step) for leaf in tiles(vectors, order[start : start + step], axes[1:], rows)]


class Tree:
    """An R-tree over vectors: ``levels`` of boxes from the leaves up, each box with its first and last child."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        axes = list(np.argsort(-vectors.var(0), kind="stable")[:AXES])
        leaves = tiles(vectors, np.arange(len(vectors)), axes)
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.cumsum([0] + [len(leaf) for leaf in leaves])
        self.levels = [(starts, np.minimum.reduceat(self.vectors, starts[:-1]), np.maximum.reduceat(self.vectors, starts[:-1]))]
        while len(self.levels[-1][0]) - 1 > BOXES_PER_NODE:
            low, high = self.levels[-1][1:]
            starts = np.r_[np.arange(0, len(low), BOXES_PER_NODE), len(low)]
            self.levels.append((starts, np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])))

    def intervals(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level the smallest and greatest inner product of each anchor with any point of each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for _, low, high in self.levels]


@dataclass
class Wanted:
    """What an anchor looks for: scores from ``low`` to ``high``, and the best found so far as (-score, id)."""

    low: float
    high: float
    found: list[tuple[float, int]]

    def floor(self, count: int) -> float:
        return max(self.low, -self.found[-1][0]) if len(self.found) == count else self.low


def search(tree: Tree, anchor: np.ndarray, allowed: np.ndarray, intervals: list, wanted: list[Wanted], count: int) -> None:
    """Add to each of ``wanted`` the best ``count`` of the ``allowed`` rows of the tree; of equal scores the smaller id is better."""
    least, most = min(w.floor(count) for w in wanted), max(w.high for w in wanted)
    boxes = np.arange(len(intervals[-1][0]))
    for level in range(len(tree.levels) - 1, -1, -1):
        low, high = intervals[level]
        boxes = boxes[(high[boxes] >= least) & (low[boxes] <= most)]
        if level:
            starts = tree.levels[level][0]
            boxes = np.concatenate([np.arange(starts[box], starts[box + 1]) for box in boxes] or [boxes])
    leaves, starts = boxes[np.argsort(-high[boxes], kind="stable")], tree.levels[0][0]
    opened = 0
    while opened < len(leaves):
        # The best leaf alone, then ever more at once: few steps, also where hardly any leaf can be passed over.
        some = leaves[opened : GROWTH * opened + 1]
        opened += len(some)
        some = np.sort(some[high[some] >= min(w.floor(count) for w in wanted)])
        if not len(some):
            return
        # Neighbouring leaves are read as one run of rows.
        runs = [(starts[run[0]], starts[run[-1] + 1]) for run in np.split(some, np.flatnonzero(np.diff(some) > 1) + 1)]
        rows = np.concatenate([np.arange(first, last) for first, last in runs])
        scores = np.concatenate([tree.vectors[first:last] @ anchor for first, last in runs])
        free = allowed[rows]
        rows, scores = rows[free], scores[free]
        for w in wanted:
            hits = np.flatnonzero((scores >= w.floor(count)) & (scores <= w.high))
            if len(hits) > count:
                hits = hits[scores[hits] >= np.partition(scores[hits], -count)[-count]]
            if len(hits):
                w.found = heapq.nsmallest(count, w.found + list(zip((-scores[hits]).tolist(), tree.ids[rows[hits]].tolist())))


def _best(table: DataFrame, size: int, anchors: dict, windows: list[list[tuple]], same_label: bool, count: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): each task's best rows for each anchor's windows.

    ``windows`` lists for each anchor (positive_id, positive_score, low, high).
    """
    shared = table.sparkSession.sparkContext.broadcast((anchors, windows))

    def find(batches):
        anchors, windows = shared.value
        wanted = [[Wanted(low, high, []) for *_, low, high in of_anchor] for of_anchor in windows]
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = Tree(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("v"), size))
            intervals = tree.intervals(anchors["v"])
            for k, of_anchor in enumerate(wanted):
                if of_anchor:
                    same = tree.labels == anchors["label"][k]
                    allowed = same & (tree.ids != anchors["id"][k]) if same_label else ~same
                    search(tree, anchors["v"][k], allowed, [(low[k], high[k]) for low, high in intervals], of_anchor, count)
        rows = [
            (int(anchors["id"][k]), positive, score, row_id, int(-found))
            for k, of_anchor in enumerate(wanted)
            for w, (positive, score, *_) in zip(of_anchor, windows[k])
            for found, row_id in w.found
        ]
        names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        yield pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})

    found = table.select("id", "label", "v").mapInArrow(find, "anchor_id long, positive_id long, positive_score long, id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def packed(rows: DataFrame, anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> tuple[DataFrame, int]:
    """The usable rows as (id, label, v, anchor), stored in slabs along the coordinate that varies most; and the longest vector's size."""
    used = rows.where(rows[id_col].isNotNull() & rows[label_col].isNotNull() & usable(rows[vector_col])).select(
        rows[id_col].cast("long").alias("id"), rows[label_col].cast("long").alias("label"),
        as_integers(rows[vector_col], scale).alias("v"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    one = used.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row")).select("id", "row.*")
    size = one.agg(F.max(F.size("v"))).first()[0] or 1
    count, total, products = moments(one, "v", size)
    widest = int(np.argmax(np.diag(products) - total**2 / max(count, 1)))
    # The id splits vectors that are equal there over several slabs.
    slabs = one.repartitionByRange(max(1, -(-count // ROWS_PER_SLAB)), F.get("v", F.lit(widest)), "id")
    return stored(slabs, "vector-slabs"), size


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``anchor`` says which rows are anchors.  A score is the inner product with
    the anchor, of components scaled and rounded down to integers; of equal
    scores the smaller id comes first.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each, the result has the
    best ``negatives`` rows of other labels that score from ``least_percent``
    per cent of the positive's score up to that score, or as many as there are;
    none for a negative score, where that range is empty.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  Of rows that share an id, the smallest by label
    and vector counts.  Shorter vectors count as filled up with zeros.  An empty
    table gives an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    table, size = packed(rows, anchor, id_col, label_col, vector_col, scale)
    anchors = table.where("anchor")
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    folder = run_folder(spark, "hard-negatives")
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "label", "v").toArrow().combine_chunks()
        ids = part.column("id").to_numpy()
        vectors = matrix(part.column("v").combine_chunks(), size) if len(ids) else np.zeros((0, size))
        facts = {"id": ids, "label": part.column("label").to_numpy(), "v": vectors}
        anything = [[(None, None, -np.inf, np.inf)] for _ in ids]
        windows = {int(i): [] for i in ids}
        # At most ``positives`` rows for each anchor of the block.
        for row in _best(table, size, facts, anything, True, positives).collect():
            windows[row.anchor_id].append((row.id, row.score, -(-least_percent * row.score // 100), row.score))
        found = _best(table, size, facts, [windows[int(i)] for i in ids], False, negatives)
        found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
