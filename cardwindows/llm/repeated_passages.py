"""Removal of passages that stand in an earlier document, byte for byte, however they are placed there.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Suffix arrays find these strings: sorted suffixes
that begin with the same string are neighbours.

One suffix array of the whole corpus would be one task's work, so strings are
dealt out first, such that equal ones meet.  Among the short pieces of
``PIECE`` bytes in a string, the one with the smallest hash is its mark.  Equal
strings have the same mark wherever they stand, and the strings around one mark
overlap, so they travel as one context of little more than ``length`` bytes.
Only marks that several different texts hold are looked at, and the contexts of
one mark are sorted together.  Marks that very many texts hold are too much for
one task: the strings of their distinct contexts are compared in a shuffle.

The larger a corpus, the more of its marks are shared, until the contexts take
several times the space of the texts.  Marks are therefore worked off in parts,
each with contexts of about the size of the compressed texts.

Copies of a whole text are judged once.  Each later copy goes altogether.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.llm.storage import discard, stored
from cardwindows.llm.suffix_order import ranges, suffix_arrays
from cardwindows.llm.workers import ship_package

LENGTH = 50
PIECE = 16
# Longer pieces tell the contexts of one mark apart, and so make smaller groups to sort.
LONG_PIECE = 32
# Stands for such a piece among bytes, which are numbered from 2 on.
PIECE_SYMBOL = 258
# Distinct contexts of a group up to which its suffixes are sorted side by side with other groups'.
SORTED_TOGETHER = 48
# Bytes hashed at once.
BLOCK = 1 << 16
# Texts with the same mark whose contexts are sorted in one task.
MAX_HOLDERS = 5000
# Bytes that a context takes in a shuffle.
CONTEXT_BYTES = 72
# Bytes sorted at once.
SORTED_BYTES = 1 << 22
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Bytes that are hashed as one number.
WORD = 8


def binary_column(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of an Arrow column, one after the other, and where each begins (and the last ends)."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def packed_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with each text compressed, for the way through a shuffle."""

    def pack(batches):
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            packed = pa.array([packer.compress(text.as_buffer()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], batch.schema.names)

    return rows.mapInArrow(pack, rows.schema)


def unpacked(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Compressed texts as :func:`binary_column` gives them."""
    unpacker = zstandard.ZstdDecompressor()
    texts = [unpacker.decompress(text.as_buffer()) for text in column]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(text) for text in texts])


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def marks(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, piece: int = PIECE, placed: bool = False) -> tuple[np.ndarray, ...]:
    """(mark, start, strings): runs of neighbouring strings of ``length`` bytes that have the same mark.

    ``bounds`` says where texts begin and end; no string reaches over an end.
    ``piece`` is a power of two, and no less than ``WORD``.  With ``placed``, the
    strings of a run also share the place where their mark first stands, which is
    given as a fourth array.
    """
    width = length - piece + 1
    found = []
    for first in range(0, len(data) - length + 1, BLOCK):
        block = data[first : first + BLOCK + length - 1]
        hashes = np.ndarray(len(block) - WORD + 1, "<u8", np.ascontiguousarray(block), strides=(1,)) * FACTOR
        size = WORD
        while size < piece:
            hashes ^= hashes >> np.uint64(32)
            hashes = hashes[:-size] * FACTOR + hashes[size:]
            size *= 2
        hashes ^= hashes >> np.uint64(32)
        hashes *= FACTOR
        hashes ^= hashes >> np.uint64(29)
        mark = smallest_ahead(hashes, width)
        inside = np.ones(len(mark), bool)
        ends = bounds[np.searchsorted(bounds, first, "right") : np.searchsorted(bounds, first + len(mark) + length)] - first
        crossing = (ends[:, None] - np.arange(1, length)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(mark))]] = False
        new = np.r_[True, (mark[1:] != mark[:-1]) | (inside[1:] != inside[:-1])]
        if placed:
            new[1:] |= hashes[: len(mark) - 1] == mark[:-1]
        starts = np.flatnonzero(new)
        # Repetitive text can keep one mark for long; its runs are cut to bounded ones.
        sizes = np.diff(np.r_[starts, len(mark)])
        parts = -(-sizes // width)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        sizes = np.minimum(np.repeat(sizes, parts) - number * width, width)
        starts = np.repeat(starts, parts) + number * width
        kept = inside[starts]
        starts, sizes = starts[kept], sizes[kept]
        found.append([mark[starts].view(np.int64), starts + first, sizes])
        if placed:
            place, left = starts.copy(), np.arange(len(starts))
            while len(left := left[hashes[place[left]] != mark[starts[left]]]):
                place[left] += 1
            found[-1].append(place + first)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * (3 + placed)


# What a row of the search for shared marks says.
ONE_TEXT, SEVERAL_TEXTS, KNOWN = 0, 1, 2
TEXT_KEY = ["print", "check"]


def _shared_marks(rows: DataFrame, length: int) -> DataFrame:
    """(mark, print) for every mark that different texts hold, ``print`` being a text's hash.

    Marks that different texts of one batch hold are known to be shared.  They
    need not meet those of other batches, which are only told about them, so a
    mark that is everywhere gathers one row for each batch and not for each text.
    """

    def find(batches):
        for batch in batches:
            data, bounds = binary_column(batch.column("text"))
            mark, start, _ = marks(data, bounds, length)
            text = batch.column("print").to_numpy()[np.searchsorted(bounds, start, "right") - 1]
            order = np.lexsort((text, mark))
            mark, text = mark[order], text[order]
            once = np.r_[True, (np.diff(mark) != 0) | (np.diff(text) != 0)][: len(mark)]
            mark, text = mark[once], text[once]
            first = np.flatnonzero(np.r_[True, np.diff(mark) != 0][: len(mark)])
            holders = np.diff(np.r_[first, len(mark)])
            known = np.repeat(holders > 1, holders)
            told = mark[first[holders > 1]]
            parts = [(mark[~known], text[~known], ONE_TEXT), (told, told, SEVERAL_TEXTS), (text[known], mark[known], KNOWN)]
            yield pa.RecordBatch.from_pydict({
                "key": np.concatenate([key for key, _, _ in parts]),
                "other": np.concatenate([other for _, other, _ in parts]),
                "kind": np.repeat(np.array([kind for *_, kind in parts], np.int8), [len(key) for key, _, _ in parts]),
            })

    found = rows.select("print", "text").mapInArrow(find, "key long, other long, kind byte")
    # Sorted by one number only, which is fast. A text's hash that equals a mark would only make that mark shared.
    of_key = Window.partitionBy("key")
    shared = (F.max("kind").over(of_key) > ONE_TEXT) | (F.min("other").over(of_key) != F.max("other").over(of_key))
    found = found.withColumn("shared", shared).where(F.col("shared") & (F.col("kind") != SEVERAL_TEXTS))
    known = F.col("kind") == KNOWN
    return stored(found.select(
        F.when(known, F.col("other")).otherwise(F.col("key")).alias("mark"), F.when(known, F.col("key")).otherwise(F.col("other")).alias("print")
    ), "shared-marks")


def _texts(rows: DataFrame, length: int, max_holders: int) -> DataFrame:
    """Each distinct text's key, a number for it, its first document, and its shared marks: those of few texts and the crowded ones."""
    held = _shared_marks(rows, length)
    crowds = held.groupBy("mark").agg(F.count("*").alias("holders")).where(F.col("holders") > max_holders)
    crowds = stored(crowds.select("mark", F.lit(True).alias("crowd")), "crowded-marks")
    lists = held.join(crowds, "mark", "left").groupBy("print").agg(
        F.collect_set(F.when(F.col("crowd").isNull(), F.col("mark"))).alias("few"), F.collect_set(F.when(F.col("crowd"), F.col("mark"))).alias("crowded")
    )
    firsts = rows.groupBy(*TEXT_KEY).agg(F.min("number").alias("first_number"))
    texts = stored(firsts.join(lists, "print", "left").withColumn("uid", F.monotonically_increasing_id()), "distinct-texts")
    discard(held)
    discard(crowds)
    return texts


def _placed(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Every document with its compressed text; the first of each text also with the places of its shared marks.

    Texts are searched for marks here once, however many parts the marks are worked off in.
    """
    places = "struct<mark: array<bigint>, start: array<int>, strings: array<smallint>>"

    def locate(batches):
        for batch in batches:
            few, crowded = batch.column("few"), batch.column("crowded")
            sizes = [marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for marks in (few, crowded)]
            listed = np.flatnonzero(sizes[0] + sizes[1])
            data, bounds = unpacked(batch.column("text").take(pa.array(listed)))
            mark, start, strings = marks(data, bounds, length)
            holder = np.searchsorted(bounds, start, "right") - 1
            start, holder = start - bounds[holder], listed[holder]
            # Marks are looked up together with their text; a rare mix-up only adds a context.
            turn = lambda marks, holders: marks.view(np.uint64) + holders.astype(np.uint64) * FACTOR
            columns = []
            for lists, size in zip((few, crowded), sizes):
                kept = np.flatnonzero(np.isin(turn(mark, holder), turn(lists.flatten().to_numpy(), np.repeat(np.arange(len(size)), size))))
                offsets = pa.array(np.r_[0, np.cumsum(np.bincount(holder[kept], minlength=len(size)))], pa.int32())
                values = mark[kept], start[kept].astype(np.int32), strings[kept].astype(np.int16)
                columns.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values], ["mark", "start", "strings"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], batch.schema.names)

    first = F.col("number") == F.col("first_number")
    found = packed_texts(rows).join(texts, TEXT_KEY).select(
        "id", "number", "uid", "first_number", "text", *[F.when(first, F.col(which)).alias(which) for which in ("few", "crowded")]
    )
    kind = found.schema["id"].dataType.simpleString()
    schema = f"id {kind}, number long, uid long, first_number long, text binary, few {places}, crowded {places}"
    return stored(found.mapInArrow(locate, schema), "placed-texts")


def _contexts(firsts: DataFrame, which: str, length: int, part: int, parts: int) -> DataFrame:
    """(uid, number, mark, start, context) for one of ``parts`` parts of the marks in column ``which``."""

    def cut_out(batches):
        for batch in batches:
            data, bounds = unpacked(batch.column("text"))
            mark, start, strings = (batch.column(name) for name in ("mark", "start", "strings"))
            holder = np.repeat(np.arange(len(mark)), mark.value_lengths().to_numpy(zero_copy_only=False))
            mark, start, strings = (values.flatten().to_numpy() for values in (mark, start, strings))
            kept = np.flatnonzero(mark % parts == part)
            start, holder, sizes = start[kept].astype(np.int64), holder[kept], strings[kept].astype(np.int64) + length - 1
            offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            context = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(start + bounds[holder], sizes)])])
            keys = [batch.column(name).take(pa.array(holder)) for name in ("uid", "number")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(mark[kept]), pa.array(start), context], ["uid", "number", "mark", "start", "context"])

    found = firsts.select("uid", "number", "text", f"{which}.*").where(F.size("mark") > 0)
    return found.mapInArrow(cut_out, "uid long, number long, mark long, start long, context binary")


def equal_strings(contexts: list[bytes], at: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of all contexts, equal ones of a group one after the other: (context, place in it, whether another string begins).

    Contexts of one group stand together in the list.  All their strings hold the
    same long piece, which begins at ``at`` in each context.  It is sorted as one
    symbol, as only what surrounds it can differ.
    """
    contexts = [context[:a] + context[a + LONG_PIECE - 1 :] for context, a in zip(contexts, at.tolist())]
    length -= LONG_PIECE - 1
    sizes = np.array([len(c) + 1 for c in contexts])
    begins = np.r_[0, np.cumsum(sizes)]
    # Each context ends in a 1, each group in a 0.
    symbols = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(2)
    symbols[begins[:-1] + at] = PIECE_SYMBOL
    last = np.r_[np.diff(groups) != 0, True]
    symbols[begins[1:] - 1] = np.where(last, 0, 1)
    order = suffix_arrays(symbols, np.r_[0, begins[1:][last]])
    owner = np.repeat(np.arange(len(contexts)), sizes)
    order = order[order + length < begins[owner[order] + 1]]
    strings = np.lib.stride_tricks.sliding_window_view(symbols, length)
    new = np.r_[True, groups[owner[order[1:]]] != groups[owner[order[:-1]]]]
    for start in range(1, len(order), BLOCK):
        part = slice(start, start + BLOCK)
        new[part] |= (strings[order[part]] != strings[order[start - 1 : start - 1 + len(order[part])]]).any(1)
    return owner[order], order - begins[owner[order]], new


def first_holders(contexts: list[bytes], numbers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of each of the different ``contexts`` the smallest number of those that hold it.

    The result has an entry for every byte of every context; the second array
    says where those of each context begin.  Contexts are told apart by longer
    pieces first.  Strings whose piece stands in one surrounding only are alike
    wherever they are.  The others are sorted as suffixes, or, in groups with very
    many surroundings, which would hold up all others, by their own bytes.
    """
    bounds = np.cumsum([0] + [len(c) for c in contexts])
    data = np.frombuffer(b"".join(contexts), np.uint8)
    found = np.repeat(numbers, np.diff(bounds))
    mark, start, strings, place = marks(data, bounds, length, LONG_PIECE, placed=True)
    order = np.argsort(mark, kind="stable")
    mark, start, strings, place = mark[order], start[order], strings[order], place[order]
    again = np.r_[False, mark[1:] == mark[:-1]]
    kept = again | np.r_[again[1:], False]
    mark, start, strings, place = mark[kept], start[kept], strings[kept], place[kept]
    if not len(mark):
        return found, bounds
    distinct: dict[tuple[int, bytes], int] = {}
    long_pieces: dict[bytes, int] = {}
    joined = data.tobytes()
    ends = start + strings + length - 1
    which = np.array([distinct.setdefault((m, joined[a:b]), len(distinct)) for m, a, b in zip(mark.tolist(), start.tolist(), ends.tolist())])
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, found[start])
    pieces = [piece for _, piece in distinct]
    sizes = np.array([len(piece) for piece in pieces]) - length + 1
    begins = np.cumsum(sizes) - sizes
    holder = np.repeat(smallest, sizes)
    inside = np.empty(len(distinct), np.int64)
    inside[which] = place - start
    group = np.array([long_pieces.setdefault(piece[a : a + LONG_PIECE], len(long_pieces)) for piece, a in zip(pieces, inside.tolist())])
    members = np.bincount(group)
    some = np.flatnonzero((members[group] > 1) & (members[group] <= SORTED_TOGETHER))
    if len(some):
        some = some[np.argsort(group[some], kind="stable")]
        owner, at, new = equal_strings([pieces[k] for k in some], inside[some], group[some], length)
        place, runs = begins[some[owner]] + at, np.flatnonzero(new)
        holder[place] = np.repeat(np.minimum.reduceat(holder[place], runs), np.diff(np.r_[runs, len(place)]))
    many = np.flatnonzero(members[group] > SORTED_TOGETHER)
    if len(many):
        place = ranges(begins[many], sizes[many])
        own = np.frombuffer(b"".join(pieces[k] for k in many), np.uint8)
        starts = ranges(np.cumsum(sizes[many] + length - 1) - sizes[many] - length + 1, sizes[many])
        strings_of = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(own, length)[starts]).view(f"V{length}").ravel()
        _, same = np.unique(strings_of, return_inverse=True)
        least = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, holder[place])
        holder[place] = least[same]
    found[ranges(start, strings)] = holder[ranges(begins[which], strings)]
    return found, bounds


def _sorted_runs(contexts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """(uid, first, last): runs of strings that an earlier document holds, for contexts sorted by mark."""
    distinct: dict[bytes, int] = {}
    which = np.array([distinct.setdefault(context, len(distinct)) for context in contexts.column("context").to_pylist()])
    numbers = contexts.column("number").to_numpy()
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, numbers)
    found, begins = first_holders(list(distinct), smallest, length)
    strings = (np.diff(begins) - length + 1)[which]
    owner = np.repeat(np.arange(len(which)), strings)
    earlier = found[ranges(begins[which], strings)] < numbers[owner]
    edge = np.r_[True, np.diff(owner) != 0, True]
    first = np.flatnonzero(earlier & (edge[:-1] | ~np.r_[False, earlier[:-1]]))
    last = np.flatnonzero(earlier & (edge[1:] | ~np.r_[earlier[1:], False]))
    at = contexts.column("start").to_numpy()[owner] + np.arange(len(owner)) - (np.cumsum(strings) - strings)[owner]
    uid = contexts.column("uid").take(pa.array(owner[first]))
    return pa.RecordBatch.from_arrays([uid, pa.array(at[first]), pa.array(at[last])], ["uid", "first", "last"])


def _runs_of_few(contexts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings around marks whose contexts fit in one task, from suffix arrays."""

    def sort(batches):
        pending = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if pending is None else [pending, batch]).combine_chunks()
            if not len(table):
                continue
            mark = table.column("mark").to_numpy()
            # The last mark may go on in the next batch.
            ends = np.r_[0, np.flatnonzero(np.diff(mark)) + 1]
            weights = np.r_[0, np.cumsum(np.diff(binary_column(table.column("context").chunk(0))[1]))]
            first = 0
            while first < len(ends) - 1:
                last = max(first + 1, int(np.searchsorted(weights[ends], weights[ends[first]] + SORTED_BYTES, "right")) - 1)
                yield _sorted_runs(table.slice(ends[first], ends[last] - ends[first]).to_batches()[0], length)
                first = last
            pending = table.slice(ends[-1]).to_batches()[0]
        if pending is not None:
            yield _sorted_runs(pending, length)

    return contexts.repartition("mark").sortWithinPartitions("mark").mapInArrow(sort, "uid long, first long, last long")


def _runs_of_crowds(contexts: DataFrame, length: int) -> DataFrame:
    """The same for marks that very many texts hold: strings of distinct contexts are compared in a shuffle."""
    distinct = contexts.groupBy("mark", "context").agg(F.min("number").alias("number"))
    strings = distinct.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("context") - length)))
    strings = strings.select("mark", F.xxhash64("context").alias("of"), "at", "number", F.substring("context", F.col("at") + 1, F.lit(length)).alias("string"))
    firsts = strings.groupBy("mark", "string").agg(F.min("number").alias("holder"))
    held = strings.join(firsts, ["mark", "string"]).groupBy("mark", "of").agg(F.collect_list(F.struct("at", "holder")).alias("holders"))
    placed = contexts.select("uid", "number", "mark", "start", F.xxhash64("context").alias("of")).join(held, ["mark", "of"])
    earlier = placed.select("uid", "start", F.explode(F.filter("holders", lambda h: h["holder"] < F.col("number"))).alias("h"))
    return earlier.select("uid", (F.col("start") + F.col("h.at")).alias("first"), (F.col("start") + F.col("h.at")).alias("last"))


def _runs(placed: DataFrame, length: int) -> DataFrame:
    """Runs of strings that an earlier document holds, as (uid, first, last), found for one part of the marks after the other."""
    firsts = placed.where(F.col("number") == F.col("first_number"))
    listed = firsts.where(F.size("few.mark") + F.size("crowded.mark") > 0)
    contexts, size = listed.select(F.sum(F.size("few.mark") + F.size("crowded.mark")), F.sum(F.length("text"))).first()
    parts = -(-contexts * CONTEXT_BYTES // size) if contexts else 1

    def runs(part: int) -> DataFrame:
        few, crowded = (_contexts(firsts, which, length, part, parts) for which in ("few", "crowded"))
        return stored(_runs_of_few(few, length).unionByName(_runs_of_crowds(crowded, length)), "repeated-runs")

    return reduce(DataFrame.unionByName, [runs(part) for part in range(parts)])


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Every document without what an earlier one holds: id, ``n_bytes``, ``spans`` and ``kept``.

    Texts are taken as UTF-8; a null text is empty.  A byte is removed when a
    string of ``length`` bytes around it also starts in a document with a smaller
    id, judged on the texts as given.  ``spans`` are the removed runs as (first
    byte, byte after the last), and ``kept`` is the rest, as bytes: a run may begin
    or end within a character.  Documents that share an id do not affect each
    other, and those without an id come after all others.  Texts shorter than
    ``length`` stay as they are, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    number = F.coalesce(docs[id_col].cast("long"), F.lit((1 << 63) - 1))
    # Two hashes tell texts apart.
    rows = docs.select(
        docs[id_col].alias("id"), number.alias("number"), F.xxhash64(text).alias("print"), F.xxhash64(F.lit(1), text).alias("check"), text.alias("text")
    )
    texts = _texts(rows, length, max_holders)
    placed = _placed(rows, texts, length)
    discard(texts)
    runs = _runs(placed, length).groupBy("uid").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def remove(batches):
        for batch in batches:
            data, bounds = unpacked(batch.column("text"))
            copies = (batch.column("number").to_numpy() > batch.column("first_number").to_numpy()) & (np.diff(bounds) >= length)
            spans, kept = [], []
            for k, copy in enumerate(copies):
                own = data[bounds[k] : bounds[k + 1]]
                firsts, lasts = (batch.column(name)[k].values for name in ("firsts", "lasts"))
                gone = np.full(len(own), copy)
                if firsts is not None and not copy:
                    change = np.zeros(len(own) + 1, np.int32)
                    np.add.at(change, firsts.to_numpy(), 1)
                    np.add.at(change, lasts.to_numpy() + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(own[~gone].tobytes())
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(bounds)), pa.array(spans, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = placed.drop("few", "crowded").join(runs, "uid", "left").mapInArrow(remove, f"id {kind}, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary")
    return found.withColumnRenamed("id", id_col)
