"""Document quality from a linear support vector machine on naive Bayes features.

A document is the set of its n-grams, over its words and over their shapes.
Each n-gram that occurs is scaled by the log of how much more often it occurs
in good than in bad documents, and a linear model is fitted to the hinge loss by
dual coordinate descent.  A logistic curve turns its margin into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwindows.llm.labels import labelled_texts
from cardwindows.llm.workers import ship_package

TRAINING_DOCUMENTS = 4_000
SIZE = 1 << 18
# Words whose codes a worker remembers.
MAX_WORDS = 500_000
SHAPES = (re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), re.compile(r"[^\W\d_]+"), re.compile(r"\d+"))


def shape(word: str) -> str:
    """A word with its letters as a (any in lower case) or A (none), digits as 0, and repeated signs once."""
    for pattern, sign in zip(SHAPES, "aA0"):
        word = pattern.sub(sign, word)
    return re.sub(r"(\W)\1+", r"\1\1", word)[:8]


class Grams:
    """N-grams of texts as places in a table of ``SIZE`` weights."""

    def __init__(self):
        self.known: dict[str, tuple[int, int]] = {}

    def places(self, text: str) -> np.ndarray:
        """The distinct places of a text's n-grams, in order.

        Single words, and one to three shapes in a row; a word that repeats the
        one before it has a shape of its own.
        """
        words = text.split()
        if not words:
            return np.zeros(0, np.int64)
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxh64_intdigest(word.lower()), xxh64_intdigest(shape(word), 1)
        codes = np.array([known[word] for word in words], np.uint64)
        if len(known) > MAX_WORDS:
            known.clear()
        word, form = codes.T
        form = np.where(np.append(False, word[1:] == word[:-1]), np.uint64(1), form)
        odd = np.uint64(0x9E3779B97F4A7C15)
        two = form[:-1] * odd + form[1:]
        three = two[:-1] * odd + form[2:]
        grams = np.concatenate([word, form * odd, two * odd, three * odd])
        return np.unique((grams ^ (grams >> np.uint64(32))) % np.uint64(SIZE)).astype(np.int64)


def log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each n-gram's share among the n-grams of good documents over that of the others, smoothed by 1."""
    shares = []
    for kind in (True, False):
        chosen = [row for row, is_good in zip(rows, good) if is_good == kind]
        counts = 1.0 + np.bincount(np.concatenate([*chosen, np.zeros(0, np.int64)]), minlength=SIZE)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 7) -> np.ndarray:
    """Weights of least hinge loss, by dual coordinate descent: one dual variable per document, between 0 and ``cost``.

    Documents of the smaller class cost more, so that both weigh the same.
    """
    weights, duals = np.zeros(SIZE + 1), np.zeros(len(rows))
    share = np.array([np.mean(signs == sign) for sign in signs])
    limits, norms = cost / (2 * share), np.array([1 + v @ v for v in values])
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + weights[SIZE]) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[SIZE] += step
                duals[i] = dual
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margin to probability, by Newton's method.

    Targets stay a little off 0 and 1, as few examples prove no certainty.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = (inputs * (chance * (1 - chance) + 1e-9)[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve = curve + np.linalg.solve(bend, inputs.T @ (target - chance) - 1e-3 * curve)
    return float(curve[0]), float(curve[1])


@dataclass
class Classifier:
    """A trained model; ``weights`` has the bias last."""

    weights: np.ndarray
    slope: float
    offset: float
    grams: Grams = field(default_factory=Grams)

    def score(self, text: str) -> float:
        """Probability of a text being good."""
        places = self.grams.places(text)
        margin = self.weights[places].sum() / max(1.0, len(places)) ** 0.5 + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def train(texts: list[str], good: np.ndarray) -> Classifier:
    """Fit the classifier; with one class only, every text gets that class's share of 1."""
    if good.all() or not good.any():
        return Classifier(np.zeros(SIZE + 1), 0.0, 0.0 if not len(good) else 30.0 if good.all() else -30.0)
    grams = Grams()
    rows = [grams.places(text) for text in texts]
    ratios = log_ratios(rows, good)
    values = [ratios[row] / max(1.0, len(row)) ** 0.5 for row in rows]
    signs = np.where(good, 1.0, -1.0)
    # The curve is fitted on margins of documents that the model has not seen.
    half = np.arange(len(rows)) % 2 == 0
    margins = np.zeros(len(rows))
    for part in (half, ~half):
        seen = np.flatnonzero(part)
        trial = fit_hinge([rows[i] for i in seen], [values[i] for i in seen], signs[seen])
        for i in np.flatnonzero(~part):
            margins[i] = trial[rows[i]] @ values[i] + trial[SIZE]
    weights = fit_hinge(rows, values, signs)
    return Classifier(np.append(weights[:SIZE] * ratios, weights[SIZE]), *fit_curve(margins, good))


def quality_scores(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Score every document: (id, score), the probability of label 1.

    ``labelled`` has (id, label) of documents to learn from, of which at most
    ``training_documents`` are used.  Null and empty texts have no n-grams and
    get the score of the model's bias; without labels every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = labelled_texts(docs, labelled, id_col, text_col, label_col, training_documents)
    model = spark.sparkContext.broadcast(train(sample["text"].tolist(), sample["label"].to_numpy() == 1))  # 2 MB

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [model.value.score(text or "") for text in batch["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
