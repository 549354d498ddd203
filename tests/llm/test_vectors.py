"""Clustering and hard negatives of vectors against brute force; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwindows.llm import centroid_clusters, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v string, anchor string, cluster string"
NAN, INF = float("nan"), float("inf")


def draw(rows: int, size: int, seed: int) -> list[tuple[int, list[float], int]]:
    """Vectors around a few centres, every third of them the same one, with ties in abundance."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(0, 0.4, (6, size))
    made = [(i, (centres[i % 6] + rnd.normal(0, 0.1, size)).round(2).tolist(), int(rnd.integers(0, 4))) for i in range(rows)]
    return [(i, made[0][1] if i % 3 == 0 else v, label) for i, v, label in made]


ODD = [
    (9001, None, 1), (9002, [], 1), (9003, [0.5] * 3, 1), (9004, [NAN] + [0.1] * 7, 1), (9005, [INF] + [0.1] * 7, 2),
    (9006, [None] + [0.1] * 7, 2), (9007, [0.1] * 8, None), (None, [0.1] * 8, 1),
]


def frame(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(3)


def integers(vector):
    return None if vector is None or any(x is None or not np.isfinite(x) for x in vector) else np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int)


def expected_clusters(rows, count, rounds, size):
    kept = [(i, integers(v)) for i, v, _ in rows if integers(v) is not None and len(v) == size]
    vectors = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"2:{'' if kept[k][0] is None else kept[k][0]}".encode()).hexdigest(), list(kept[k][1])))
    centroids = vectors[first[:count]].copy()
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if left:
            for k in set(nearest):
                centroids[k] = vectors[nearest == k].sum(0) // (nearest == k).sum()
    best = distances.min(1)
    return sorted(
        (str(i), int(k), int(d), int(best[nearest == k].sum()), int(best.sum()), centroids[k].tolist()) for (i, _), k, d in zip(kept, nearest, best)
    )


@pytest.mark.parametrize("count, rows", [(7, 200), (500, 30)])
def test_clusters_equal_brute_force(spark, count, rows):
    made = draw(rows, 8, 5) + ODD + draw(3, 8, 5)
    found = centroid_clusters.clusters(frame(spark, made), count=count, rounds=3, size=8, leading=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected_clusters(made, count, 3, 8)


def expected_negatives(rows, positives, negatives):
    kept = sorted((i, integers(v), label) for i, v, label in rows if i is not None and label is not None and integers(v) is not None)
    vectors = np.zeros((len(kept), 8), int)
    for k, (_, v, _) in enumerate(kept):
        vectors[k, : len(v)] = v
    found = set()
    for k, (anchor, _, label) in enumerate(kept):
        if anchor % 10:
            continue
        scores = vectors @ vectors[k]
        ranked = sorted(range(len(kept)), key=lambda r: (-scores[r], kept[r][0]))
        for p in [r for r in ranked if r != k and kept[r][2] == label][:positives]:
            hard = [r for r in ranked if kept[r][2] != label and 80 * scores[p] <= 100 * scores[r] <= 100 * scores[p]]
            found |= {(anchor, kept[p][0], rank, kept[r][0], int(scores[p]), int(scores[r])) for rank, r in enumerate(hard[:negatives], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SLAB", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    made = draw(1500, 8, 9)
    found = hard_negatives.hard_negatives(frame(spark, made + ODD + made[:20]), F.col("vec_id") % 10 == 0)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) > 500 and set(rows) == expected_negatives(made + ODD, 5, 5)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert centroid_clusters.clusters(empty).collect() == []
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []


def searched(vectors: np.ndarray) -> list[np.ndarray]:
    """Search for the best rows for the first vector, compare them with all scores, and return which rows each step looked at."""
    count = len(vectors)
    tree = hard_negatives.Tree(np.arange(count), np.zeros(count, int), vectors)
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.append(np.arange(count)[key])
            return np.asarray(self)[key]

    anchor = vectors[:1]
    intervals = [(low[0], high[0]) for low, high in tree.intervals(anchor)]
    scores = tree.vectors @ anchor[0]
    middle = float(np.median(scores))
    wanted = [hard_negatives.Wanted(-np.inf, np.inf, []), hard_negatives.Wanted(middle, np.inf, [])]
    hard_negatives.search(tree, anchor[0], np.ones(count, bool).view(Watched), intervals, wanted, 5)
    best = sorted(zip(-scores, tree.ids))[:5]
    assert [w.found for w in wanted] == [best, best]
    low = hard_negatives.Wanted(-np.inf, middle, [])
    hard_negatives.search(tree, anchor[0], np.ones(count, bool), intervals, [low], 5)
    assert low.found == sorted((-s, i) for s, i in zip(scores, tree.ids) if s <= middle)[:5]
    return opened


def test_search_passes_over_most_boxes():
    """Leaves are only opened if they may hold a result: with well-separated vectors few are."""
    rnd = np.random.default_rng(1)
    vectors = np.repeat(rnd.integers(-100, 100, (40, 8)), 64, 0).astype(float) + rnd.integers(0, 3, (2560, 8))
    opened = searched(vectors)
    assert len(opened) < 10 and sum(map(len, opened)) < 10 * hard_negatives.LEAF_ROWS


def test_search_takes_few_steps_where_no_box_can_be_passed_over():
    vectors = np.random.default_rng(2).integers(-20, 20, (4096, 64)).astype(float)
    opened = searched(vectors)
    assert len(opened) < 10 and sum(map(len, opened)) <= 4096
