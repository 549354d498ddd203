"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a word ends, for each of its prefixes, in one certain token.
That token is the only one that ends there and is compatible with the last
token of the prefix before it.  An automaton with suffix links lists the tokens
ending at each position, so a word of any length is encoded in one pass, and
following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwindows.llm.units import UnitEncoder
from cardwindows.llm.workers import ship_package

# How byte-level tokenisers split a text into words.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NEVER = float("inf")
# Token pairs whose compatibility a worker remembers.
MAX_PAIRS = 1 << 19
# Texts up to this length are encoded together.
SHORT = 64
TOGETHER = 1 << 16
# A byte that no UTF-8 text holds.
GAP = b"\xff"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def token_bytes(definition: dict) -> list[bytes]:
    """What each token id of a byte-level tokenizer file stands for."""
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    vocabulary = definition["model"]["vocab"]
    added = {token["content"]: token["id"] for token in definition.get("added_tokens") or []}
    content = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
    for token, i in vocabulary.items():
        content[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    for token, i in added.items():
        content[i] = token.encode()
    return content


class BytePairs:
    """A byte-level BPE vocabulary read from a tokenizer file.

    Supports files without normaliser, prefix space or post-processing, as
    plain byte-level BPE has none; others raise ``ValueError``.
    """

    def __init__(self, definition: dict):
        model, pre = definition["model"], definition.get("pre_tokenizer") or {}
        plain = model["type"] == "BPE" and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
        added = definition.get("added_tokens") or []
        if not plain or definition.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE is supported")
        vocabulary = model["vocab"]
        size = max(vocabulary.values()) + 1
        self.merged: dict[tuple[int, int], int] = {}  # rank of merging a pair
        self.made_of: dict[int, tuple[int, int, int]] = {}  # token: rank, left part, right part
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            parts = vocabulary[left], vocabulary[right]
            self.merged[parts] = rank
            self.made_of.setdefault(vocabulary[left + right], (rank, *parts))
        self.added = {t["content"]: t["id"] for t in added}
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.content = token_bytes(definition)
        # Tokens that no merge can make never appear in an encoding.
        self._make_automaton({self.content[i]: i for token, i in vocabulary.items() if len(token) == 1 or i in self.made_of}, size)
        self.parts = np.full((3, size), -1)  # ``made_of`` as an array; -1 for single bytes
        for token, made in self.made_of.items():
            self.parts[:, token] = made
        pairs = np.array([(left * size + right, rank) for (left, right), rank in self.merged.items()], np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.seen_pairs = np.full(MAX_PAIRS, -1)  # twice the pair, plus 1 if compatible
        self.fits: dict[int, bool] = {}  # the same for words that are encoded alone
        self.word = lru_cache(1 << 17)(self._word)

    def _make_automaton(self, tokens: dict[bytes, int], size: int) -> None:
        """States are the prefixes of tokens: after any text, the longest one that the text ends with.

        ``longest`` has the longest token that ends in a state, and ``shorter``
        the next shorter one that ends where a token does.
        """
        prefixes = sorted({token[:k] for token in tokens for k in range(len(token) + 1)} | {b""}, key=len)
        number = {prefix: i for i, prefix in enumerate(prefixes)}
        longer: list[list[int]] = [[] for _ in prefixes]
        for i, prefix in enumerate(prefixes[1:], 1):
            longer[number[prefix[:-1]]].append(i)
        following = np.zeros((len(prefixes), 256), np.int32)
        suffix = [0] * len(prefixes)
        self.longest, self.shorter, self.lengths = np.full(len(prefixes), -1), np.full(size, -1), np.zeros(size, np.int64)
        for i, prefix in enumerate(prefixes):
            if i:
                following[i] = following[suffix[i]]
                self.longest[i] = self.longest[suffix[i]]
            if prefix in tokens:
                token = tokens[prefix]
                self.shorter[token], self.longest[i], self.lengths[token] = self.longest[i], token, len(prefix)
            for child in longer[i]:
                byte = prefixes[child][-1]
                suffix[child] = int(following[i, byte])
                following[i, byte] = child
        self.following = following.reshape(-1)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay side by side when their joined text is encoded.

        Undoes the merges inside both, latest first, and looks at the two parts
        that touch the border: they must never have been the next pair to merge.
        """
        left_ends = right_ends = NEVER  # rank of the merge that uses up each part
        while True:
            rank = self.merged.get((left, right), NEVER)
            if rank < left_ends and rank <= right_ends and rank is not NEVER:
                return False
            made_left, made_right = self.made_of.get(left), self.made_of.get(right)
            if made_left and (not made_right or made_left[0] >= made_right[0]):
                left_ends, _, left = made_left
            elif made_right:
                right_ends, right, _ = made_right
            else:
                return True

    def _word(self, word: str) -> list[int]:
        """Token ids of one word."""
        text = word.encode()
        following, longest, shorter, lengths = map(memoryview, (self.following, self.longest, self.shorter, self.lengths))
        last = [-1] * (len(text) + 1)  # last token of each prefix
        fits, tokens, state = self.fits, len(lengths), 0
        for end, byte in enumerate(text, 1):
            state = following[256 * state + byte]
            token = longest[state]
            while start := end - lengths[token]:
                pair = last[start] * tokens + token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= MAX_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self._compatible(last[start], token)
                if fit:
                    break
                token = shorter[token]
            last[end] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= lengths[last[at]]
        return ids[::-1]

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_compatible`` for arrays of tokens."""
        never = np.iinfo(np.int64).max
        fit, open_ = np.ones(len(left), bool), np.arange(len(left))
        left_ends, right_ends = np.full(len(left), never), np.full(len(left), never)
        while len(open_) and len(self.pair_keys):
            pair = left * len(self.lengths) + right
            place = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[place] == pair, self.pair_ranks[place], never)
            merges = (rank < left_ends) & (rank <= right_ends)
            fit[open_[merges]] = False
            made_left, made_right = self.parts[0, left], self.parts[0, right]
            undo_left = made_left >= made_right
            left_ends, right_ends = np.where(undo_left, made_left, left_ends), np.where(undo_left, right_ends, made_right)
            left, right = np.where(undo_left, self.parts[2, left], left), np.where(undo_left, right, self.parts[1, right])
            more = ~merges & (np.maximum(made_left, made_right) >= 0)
            open_, left, right, left_ends, right_ends = (x[more] for x in (open_, left, right, left_ends, right_ends))
        return fit

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compatibility of token pairs, remembered for pairs seen before."""
        pair = left * len(self.lengths) + right
        place = (pair * 0x9E3779B1 >> 13) % MAX_PAIRS
        seen = self.seen_pairs[place]
        new = np.flatnonzero(seen >> 1 != pair)
        if len(new):
            distinct, first, again = np.unique(pair[new], return_index=True, return_inverse=True)
            chosen = new[first]
            known = 2 * distinct + self._all_compatible(left[chosen], right[chosen])
            self.seen_pairs[place[chosen]] = known
            seen[new] = known[again]
        return (seen & 1).astype(bool)

    def _all_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and the number of ids up to the end of each word.

        The words advance together: step n stores the last token of every
        prefix of n bytes.
        """
        text = np.frombuffer(GAP.join([*words, b""]), np.uint8)
        ends = np.flatnonzero(text == GAP[0])
        begins = np.append(0, ends[:-1] + 1)
        last = np.full(len(text) + 1, -1)  # last token of each prefix; -1 where a word begins
        sizes = ends - begins
        stop = begins[np.argsort(-sizes, kind="stable")]  # longest words first
        going = np.cumsum(np.bincount(sizes)[::-1])[::-1].tolist()  # number of words with at least n bytes
        state = np.zeros(len(words), np.int64)
        for count in going[1:]:
            state = self.following[256 * state[:count] + text[stop[:count]]].astype(np.int64)
            stop = stop[:count] + 1
            tokens, open_ = self.longest[state], np.arange(count)
            while len(open_):
                token = tokens[open_]
                before = last[stop[open_] - self.lengths[token]]
                fit = before < 0
                inner = np.flatnonzero(~fit)
                fit[inner] = self._all_fit(before[inner], token[inner])
                open_ = open_[~fit]
                tokens[open_] = self.shorter[tokens[open_]]
            last[stop] = tokens
        used = np.zeros(len(last), bool)
        at = ends[last[ends] >= 0]
        while len(at):
            used[at] = True
            at = at - self.lengths[last[at]]
            at = at[last[at] >= 0]
        return last[used], np.cumsum(used)[ends]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of many texts, each packed as unsigned 32-bit integers."""
        packed = [b""] * len(texts)
        for low in range(0, len(texts), TOGETHER):
            words: list[bytes] = []
            chosen, upto = [], []  # texts encoded together, and the number of words up to the end of each
            for k, text in enumerate(texts[low : low + TOGETHER], low):
                if len(text) > SHORT or not text:
                    packed[k] = array("I", self.encode(text)).tobytes()
                    continue
                if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
                    words.append(text.encode())
                elif self.added_split and self.added_split.search(text):
                    packed[k] = array("I", self.encode(text)).tobytes()
                    continue
                else:
                    words += [word.encode() for word in SPLIT.findall(text)]
                chosen.append(k)
                upto.append(len(words))
            if chosen:
                ids, counts = self._all_words(words)
                ids, stops = ids.astype("<u4").tobytes(), (4 * counts[np.array(upto) - 1]).tolist()
                for k, start, stop in zip(chosen, [0, *stops], stops):
                    packed[k] = ids[start:stop]
        return packed

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of added tokens give their ids."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.word(text)
        ids: list[int] = []
        for piece in self.added_split.split(text) if self.added_split else [text]:
            if piece in self.added:
                ids.append(self.added[piece])
            else:
                for word in SPLIT.findall(piece):
                    ids += self.word(word)
        return ids


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer file's JSON, read by Spark from any store that it can read."""
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(2)
def _encoder(definition: str) -> UnitEncoder:
    return UnitEncoder(BytePairs(json.loads(definition)).encode_all)


@lru_cache(2)
def _contents(definition: str) -> list[bytes]:
    return token_bytes(json.loads(definition))


def _texts(lists: pa.ListArray, content: list[bytes]) -> pa.Array:
    whole = (b"".join(map(content.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else None for x in lists)
    return pa.array([None if x is None else x.decode("utf-8", "replace") for x in whole], pa.string())


def encode(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Token ids of a text column as ``array<int>``; null counts as empty, and empty texts give no ids.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file.
    """
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))  # a few MB

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoder(definition.value).encode(texts)

    # Spark may repeat a deterministic function for each use of its result.
    return ids.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column | str, tokenizer: str) -> Column:
    """Text of a column of token ids; null stays null, and bytes that are not UTF-8 become replacement characters."""
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _texts(lists, _contents(definition.value))

    return text(ids)


def encode_and_decode(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Both ``encode`` and ``decode`` of its result, as a struct (ids, decoded), by one worker for each task."""
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def coded(texts: pa.Array) -> pa.Array:
        ids = _encoder(definition.value).encode(texts)
        return pa.StructArray.from_arrays([ids, _texts(ids, _contents(definition.value))], ["ids", "decoded"])

    return coded.asNondeterministic()(text)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and give both as digests.

    (id, n_tokens, ids_sha256, decoded_sha256): the first digest is of the ids
    in decimal joined by commas, the second of the decoded text.  Null texts
    count as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col), encode_and_decode(spark, F.col(text_col), tokenizer).alias("coded"))
    rows = rows.select(id_col, "coded.ids", "coded.decoded")
    return rows.select(
        id_col, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
