"""Suffix arrays and passage removal against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import zstandard

from cardwindows.llm import repeated_passages
from cardwindows.llm.suffix_order import suffix_arrays

SCHEMA = "doc_id long, text string, id string, number string, mark string, print string"


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcd"])
def test_suffix_arrays_equal_sorting(letters):
    rnd = random.Random(2)
    for _ in range(60):
        texts = [bytes(rnd.choice(letters) for _ in range(rnd.randint(0, 40))) for _ in range(rnd.randint(1, 8))] + [b"ab" * 9]
        symbols = np.concatenate([np.r_[np.frombuffer(t, np.uint8).astype(np.int64) + 1, 0] for t in texts])
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        order = suffix_arrays(symbols, bounds)
        for k, text in enumerate(texts):
            assert (order[bounds[k] : bounds[k + 1]] - bounds[k]).tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])


def expected(rows, length):
    """(id, bytes, spans, rest) of every row, by looking each string up among those of earlier documents."""
    data = [((1 << 63) - 1 if i is None else i, i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for number, _, text in data:
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            first[string] = min(number, first.get(string, number))
    found = []
    for number, i, text in data:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < number:
                gone[at + 1 : at + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()
        found.append((str(i), len(text), edges, np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()))
    return sorted(found)


@pytest.mark.parametrize("max_holders", [5000, 3])
def test_removal_equals_brute_force(spark, max_holders):
    rnd = random.Random(6)
    words = lambda n: " ".join(rnd.choice(["alpha", "beta", "gämma", "漢字", "eps", "zeta"]) + str(rnd.randint(0, 300)) for _ in range(n))
    notice = words(25)
    texts = [words(rnd.randint(1, 150)) for _ in range(40)]
    # A third of all rows hold one passage in ever new surroundings.
    texts += [f"{words(rnd.randint(0, 30))} {notice} {words(rnd.randint(0, 30))}" for _ in range(30)]
    texts += texts[:5] * 2 + [texts[3][20:], texts[4].replace("beta", "Beta", 1), None, "", "x" * 49, "x" * 50, "x" * 700, "xy" * 300, "x" * 60 + "y", words(20_000)]
    texts += [texts[50] + texts[51], "漢" * 17, "字漢" * 40, "漢" * 40]
    numbers = list(range(0, 3 * len(texts), 3))
    rnd.shuffle(numbers)
    rows = list(zip(numbers, texts)) + [(numbers[0], texts[0]), (numbers[1], texts[9]), (None, texts[7]), (None, texts[7])]
    docs = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(3)
    found = repeated_passages.without_repeats(docs, max_holders=max_holders)
    assert found.columns == ["doc_id", "n_bytes", "spans", "kept"]
    got = sorted((str(r.doc_id), r.n_bytes, [[s.start, s.end] for s in r.spans], bytes(r.kept)) for r in found.collect())
    assert got == expected(rows, 50)


def test_contexts_take_no_more_space_than_the_texts(spark, monkeypatch):
    rnd = random.Random(9)
    passages = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(120)) for _ in range(200)]
    rows = [(i, "".join(rnd.sample(passages, 20))) for i in range(60)]
    sizes, find = [], repeated_passages._runs_of_few

    def measured(contexts, length):
        sizes.append(contexts.count() * 72)
        return find(contexts, length)

    monkeypatch.setattr(repeated_passages, "_runs_of_few", measured)
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, [[s.start, s.end] for s in r.spans], bytes(r.kept)) for r in found) == expected(rows, 50)
    packed = sum(len(zstandard.compress(text.encode())) for _, text in rows)
    # Parts are not quite equal.
    assert sum(sizes) > 2 * packed and max(sizes) < 1.5 * packed


@pytest.mark.parametrize("sorted_together", [48, 2])
def test_first_holders_equal_a_dictionary(monkeypatch, sorted_together):
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", sorted_together)
    rnd = random.Random(8)
    stem = bytes(rnd.choice(b"abcdef") for _ in range(60))
    contexts = {bytes(rnd.choice(b"abc") for _ in range(rnd.randint(0, 12))) + stem[rnd.randint(0, 6) :] + bytes(rnd.choice(b"abc") for _ in range(rnd.randint(0, 9))) for _ in range(80)}
    contexts = sorted(contexts | {b"a" * 55, b"a" * 70, b"ab" * 30})
    numbers = np.array(rnd.sample(range(1000), len(contexts)))
    first = {}
    for context, number in zip(contexts, numbers.tolist()):
        for at in range(len(context) - 49):
            first[context[at : at + 50]] = min(number, first.get(context[at : at + 50], number))
    found, begins = repeated_passages.first_holders(contexts, numbers, 50)
    for k, context in enumerate(contexts):
        assert [first[context[at : at + 50]] for at in range(len(context) - 49)] == found[begins[k] : begins[k] + len(context) - 49].tolist()


def test_a_shared_piece_is_sorted_as_one_symbol(monkeypatch):
    rnd = random.Random(11)
    letters = lambda n: bytes(rnd.choice(b"abcdefgh") for _ in range(n))
    # Pairs of passages that go apart after 56 bytes.
    stems = [letters(56) for _ in range(50)]
    contexts = [stem + other + letters(11) for stem in stems for other in (b"x", b"y")]
    sizes, order = [], repeated_passages.suffix_arrays
    monkeypatch.setattr(repeated_passages, "suffix_arrays", lambda symbols, bounds: sizes.append(len(symbols)) or order(symbols, bounds))
    found, begins = repeated_passages.first_holders(contexts, np.arange(100), 50)
    for k in range(100):
        assert found[begins[k] : begins[k] + 19].tolist() == [k - k % 2] * 7 + [k] * 12
    assert 0 < sum(sizes) < sum(map(len, contexts))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh"])
def test_strings_of_a_run_share_the_first_place_of_their_mark(letters):
    rnd = random.Random(12)
    data = np.frombuffer(bytes(rnd.choice(letters) for _ in range(400)) + b"ab" * 60, np.uint8)
    bounds = np.array([0, 130, 170, 170, len(data)])
    runs = list(zip(*(values.tolist() for values in repeated_passages.marks(data, bounds, 50, 32, placed=True))))
    mark_of = {}
    strings = []
    for mark, start, size, place in runs:
        piece = data[place : place + 32].tobytes()
        assert mark_of.setdefault(piece, mark) == mark
        for at in range(start, start + size):
            strings.append(at)
            assert data[at : at + 50].tobytes().find(piece) == place - at
    assert strings == [at for a, b in zip(bounds, bounds[1:]) for at in range(a, b - 49)]


def test_an_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
