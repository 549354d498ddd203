"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged toxic or not.  A word's own features give its score, and
the chain adds scores for pairs of neighbouring tags; forward-backward passes
turn both into the probability of each word being toxic.  Long texts are
tagged in sequences of ``STEPS`` words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.labels import labelled_texts
from cardwindows.llm.workers import ship_package

TRAINING_DOCUMENTS = 4_000
STEPS = 64
# Words whose scores a worker remembers.
MAX_WORDS = 500_000
# Scores beyond this hardly change a probability.
CERTAIN = 30.0


def traits(word: str) -> list[str]:
    """What the model sees of a word: itself, its beginnings and its end, in lower case without outer punctuation."""
    core = word.strip(punctuation).lower()
    return ["", "=" + core, *[core[:n] + "~" for n in range(3, 7) if len(core) > n], "~" + core[-3:]]


def toxic_words(texts: list[str], toxic: list[int], least: int = 5, share: float = 0.02, ratio: float = 20.0) -> set[str]:
    """Words that mark toxic documents, to label words where only documents have labels.

    One of a word's traits must be found in toxic documents at least ``least``
    times and ``share`` times their number, and there ``ratio`` times as often
    per document as in others.  Copies of a text count once.
    """
    counts = Counter(), Counter()
    for text, label in dict(zip(texts, toxic)).items():
        counts[bool(label)].update(set(text.split()))
    totals: tuple[Counter, Counter] = Counter(), Counter()
    for total, words in zip(totals, counts):
        for word, n in words.items():
            for trait in traits(word):
                total[trait] += n
    good, bad = (max(1, sum(bool(x) == kind for x in toxic)) for kind in (False, True))
    clean, found = totals
    marks = {t for t, n in found.items() if n >= max(least, share * bad) and n / bad > ratio * (clean[t] + 0.5) / good}
    # Word parts of three letters are too common to mark a word; whole words may have any length.
    marks = {t for t in marks if (any(map(str.isalpha, t)) if t.startswith("=") else len(t) > 4)}
    return {word for word in counts[True] if not marks.isdisjoint(traits(word))}


@dataclass
class Chain:
    """A trained model: a weight per trait, and a score per pair of neighbouring tags (0 clean, 1 toxic)."""

    weights: dict[str, float]
    pairs: np.ndarray

    def score(self, word: str) -> float:
        return sum(self.weights.get(trait, 0.0) for trait in traits(word))


def marginals(scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the probability of each word being toxic, and the expected number of each pair of tags.

    ``scores`` has a column per sequence and a row per step; places after the
    end of a sequence hold minus infinity, which makes them clean.
    """
    own, link = np.exp(np.minimum(scores, CERTAIN)), np.exp(pairs)
    toxic = np.empty_like(own)  # forward probability of tag 1
    toxic[0] = own[0] / (1 + own[0])
    for t in range(1, len(own)):
        one = toxic[t - 1]
        up = (link[0, 1] + one * (link[1, 1] - link[0, 1])) * own[t]
        toxic[t] = up / (up + link[0, 0] + one * (link[1, 0] - link[0, 0]))
    single, both = np.empty_like(own), np.zeros((2, 2))
    single[-1] = toxic[-1]
    later = np.full(own.shape[1], 0.5)  # share of tag 1 in the backward messages
    for t in range(len(own) - 2, -1, -1):
        zero, one = 1 - later, later * own[t + 1]
        before = np.array([1 - toxic[t], toxic[t]])
        joint = before[:, None] * link[:, :, None] * np.array([zero, one])[None]
        joint /= joint.sum((0, 1))
        both += joint.sum(2)
        single[t] = joint[1].sum(0)
        down = link[0, 0] * zero + link[0, 1] * one
        up = link[1, 0] * zero + link[1, 1] * one
        later = up / (up + down)
    return single, both


def train(texts: list[str], toxic: set[str], labels: list[int], rounds: int = 50, clean_share: int = 6, seed: int = 7) -> Chain:
    """Fit the chain by gradient ascent on the conditional likelihood of the tags.

    Words of ``toxic`` are toxic in documents with a label.  Uses every
    sequence with such a word, and ``clean_share`` times as many others.
    """
    marked, others = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        for at in range(0, len(words), STEPS):
            part = words[at : at + STEPS]
            (marked if label and not toxic.isdisjoint(part) else others).append((part, label))
    if not marked:
        return Chain({"": -CERTAIN}, np.zeros((2, 2)))
    draw = np.random.default_rng(seed).permutation(len(others))[: max(500, clean_share * len(marked))]
    used = [*marked, *(others[k] for k in draw)]
    # Only traits of toxic words get weights; all other words share the first trait, which every word has.
    names = {t: k for k, t in enumerate(sorted({t for word in toxic for t in traits(word)}))}
    numbers = {word: k for k, word in enumerate(sorted({w for part, _ in used for w in part}))}
    owned = [[names[t] for t in traits(word) if t in names] for word in numbers]
    of_word, of_trait = np.repeat(np.arange(len(owned)), [len(x) for x in owned]), np.concatenate(owned)
    places, target = np.full((STEPS, len(used)), len(numbers)), np.zeros((STEPS, len(used)))
    for k, (part, label) in enumerate(used):
        places[: len(part), k] = [numbers[word] for word in part]
        target[: len(part), k] = [bool(label) and word in toxic for word in part]
    tags = target.astype(int)
    pair_target = np.bincount((2 * tags[:-1] + tags[1:]).ravel(), minlength=4).reshape(2, 2)
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    steps, pair_steps = np.full(len(names), 1e-3), np.full((2, 2), 1e-3)
    for _ in range(rounds):  # each step shrinks with the gradients seen so far
        scores = np.append(np.bincount(of_word, weights[of_trait], len(numbers)), -np.inf)
        single, both = marginals(scores[places], pairs)
        missing = np.bincount(places.ravel(), (target - single).ravel(), len(numbers) + 1)
        gradient = np.bincount(of_trait, missing[of_word], len(names)) - 0.01 * weights
        pair_gradient = pair_target - both - 0.01 * pairs
        steps += gradient**2
        pair_steps += pair_gradient**2
        weights += gradient / np.sqrt(steps)
        pairs += pair_gradient / np.sqrt(pair_steps)
    return Chain(dict(zip(names, weights.tolist())), pairs)


class Tagger:
    """Scores texts with a chain, remembering the scores of words."""

    def __init__(self, chain: Chain):
        self.chain, self.known = chain, {}

    def probabilities(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the probability of each of its words being toxic."""
        split = [text.split() for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known = {}
        known = self.known
        for word in set().union(*split).difference(known):
            known[word] = self.chain.score(word)
        rows = [-(-len(words) // STEPS) for words in split]
        padded = np.full(sum(rows) * STEPS, -np.inf)
        starts = (np.cumsum(rows) - rows) * STEPS
        for start, words in zip(starts, split):
            padded[start : start + len(words)] = list(map(known.__getitem__, words))
        if len(padded):
            padded = marginals(np.ascontiguousarray(padded.reshape(-1, STEPS).T), self.chain.pairs)[0].T.ravel()
        return [padded[start : start + len(words)] for start, words in zip(starts, split)]


def spans(text: str, chances: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Start and end of each run of words that are toxic with at least the given probability."""
    found: list[tuple[int, int]] = []
    if (chances >= least).any():
        previous = False
        for word, chance in zip(re.finditer(r"\S+", text), chances):
            if chance >= least:
                found.append((found.pop()[0], word.end()) if previous else word.span())
            previous = chance >= least
    return found


def toxic_spans(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS, least: float = 0.5,
) -> DataFrame:
    """Score every document and mark what is toxic in it: (id, score, spans).

    ``labelled`` has (id, label) of documents to learn from, of which at most
    ``training_documents`` are used.  ``score`` is the probability of the word
    most likely to be toxic; ``spans`` are character offsets of the runs of
    words whose probability is at least ``least``.  Null and empty texts score
    0 and have no spans.  Without toxic examples everything scores 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = labelled_texts(docs, labelled, id_col, text_col, label_col, training_documents)
    texts, marks = sample["text"].tolist(), sample["label"].tolist()
    chain = spark.sparkContext.broadcast(train(texts, toxic_words(texts, marks), marks))  # the traits of a few thousand words

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(chain.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                texts = [text or "" for text in rows["text"]]
                chances = tagger.probabilities(texts)
                yield pd.DataFrame({
                    "id": rows["id"].array,
                    "score": [float(c.max(initial=0.0)) for c in chances],
                    "spans": [[{"start": a, "end": b} for a, b in spans(t, c, least)] for t, c in zip(texts, chances)],
                })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInPandas(score, f"id {docs.schema[id_col].dataType.simpleString()}, score double, spans array<struct<start: int, end: int>>")
    return scored.withColumnRenamed("id", id_col)
