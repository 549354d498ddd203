"""Token ids as binary files with a constant-time index from document key to position.

A shard is three files: ``.ids`` holds the ids of its documents one after
another as little-endian unsigned integers, of 2 bytes if the vocabulary allows
and else of 4; ``.keys`` has their keys in the same order, and ``.index`` a minimal
perfect hash of the keys.  The manifest, a Parquet table, lists the shards in key
order, each with its last key and the bytes of an id.  A lookup finds the shard by
that key, hashes the key to its slot, compares the fingerprint stored there, and
reads the slot's range of ``.ids``.  Files of failed task attempts are not in the
manifest and are never read.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwindows.llm.bpe import read_definition
from cardwindows.llm.units import split_units
from cardwindows.llm.workers import ship_package

END_ID = 2
SHARD_TOKENS = 1 << 24
# Text that is encoded at once.
BLOCK_BYTES = 8 << 20
MANIFEST = "file string, last_key {key}, id_bytes int, documents long, tokens long, part int, shard int"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Another well-spread hash for each level."""
    x = hashes.view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: each gets its own slot from 0 to n - 1.

    Level by level, keys that are alone at their place of a bit array settle
    there, and the others go on to the next level; the slot is the number of
    set bits before the place.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, before = [], 0
        for taken in levels:
            self.ranks.append(before + np.cumsum(taken) - taken)
            before += int(taken.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            place = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for keys that were not indexed any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        for level, (taken, ranks) in enumerate(zip(self.levels, self.ranks)):
            open_ = np.flatnonzero(found < 0)
            place = (_mixed(keys[open_], level) % np.uint64(len(taken))).astype(np.int64)
            found[open_] = np.where(taken[place], ranks[place], -1)
        return found


class Shard:
    """Keyed access to one shard's ids."""

    def __init__(self, path: str, id_bytes: int):
        self.system, self.path = store(path)
        self.id_bytes = id_bytes
        with self.system.open_input_file(self.path + ".index") as source:
            saved = np.load(io.BytesIO(source.read()))
        self.starts, self.lengths, self.fingerprints = saved["starts"], saved["lengths"], saved["fingerprints"]
        self.hash = PerfectHash([np.unpackbits(saved[f"level{k}"], count=n).view(bool) for k, n in enumerate(saved["sizes"])])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the ids of each key hash; length -1 where the shard lacks the key."""
        slots = self.hash.slots(hashes)
        known = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(hashes)) if len(self.starts) else np.zeros(len(hashes), bool)
        return np.where(known, self.starts[slots], 0), np.where(known, self.lengths[slots], -1)

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start``, as 32-bit integers."""
        with self.system.open_input_file(self.path + ".ids") as source:
            held = source.read_at(self.id_bytes * length, self.id_bytes * start)
        return np.frombuffer(held, f"<u{self.id_bytes}").astype("<u4")


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (_mixed(hashes, 63) >> np.uint64(32)).astype(np.uint32)


def _write_shard(path: str, payload: list[bytes], hashes: list[np.ndarray], keys: list[pa.Array], lengths: list[np.ndarray]) -> None:
    system, base = store(path)
    hashed, sizes = np.concatenate(hashes), np.concatenate(lengths)
    starts = np.cumsum(sizes) - sizes
    # A key that occurs again leads to its first document.
    distinct, first = np.unique(hashed, return_index=True)
    mph = PerfectHash.build(distinct)
    slots = np.argsort(mph.slots(distinct))
    index = io.BytesIO()
    np.savez(index, sizes=[len(x) for x in mph.levels], **{f"level{k}": np.packbits(x) for k, x in enumerate(mph.levels)},
             starts=starts[first][slots], lengths=sizes[first][slots], fingerprints=_fingerprints(distinct)[slots])
    table = pa.table({"key": pa.concat_arrays(keys), "hash": hashed, "length": sizes})
    with system.open_output_stream(base + ".keys") as out, pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    for kind, parts in ((".ids", payload), (".index", [index.getvalue()])):
        with system.open_output_stream(base + kind) as out:
            for part in parts:
                out.write(part)


class LibraryEncoder:
    """Encodes texts with the tokenizers library; the file must be plain byte-level BPE.

    The distinct units of a block of texts (see :mod:`cardwindows.llm.units`)
    are encoded as one long text and told apart by the spaces that they begin
    with.  The units of the block before are remembered, and no others.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        for token, i in self.tokenizer.get_vocab().items():
            self.begins[i] = token[0] == "Ġ"
        self.known = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _units(self, units: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of all units, each with a space before it, and where in them each unit starts and ends."""
        spaced = pc.or_(pc.match_substring(units, " "), pc.equal(pc.binary_length(units), 0)).to_numpy(zero_copy_only=False)
        simple, others = np.flatnonzero(~spaced), np.flatnonzero(spaced)
        ids, bounds, held = [], np.zeros((len(units), 2), np.int64), 0
        for at in range(0, len(simple), 4096):
            some = simple[at : at + 4096]
            found = self._ids([" " + " ".join(units.take(pa.array(some)).to_pylist())])[0]
            starts = np.flatnonzero(self.begins[found])
            bounds[some, 0], bounds[some, 1] = held + starts, held + np.append(starts[1:], len(found))
            ids.append(found)
            held += len(found)
        for k, found in zip(others, self._ids([" " + unit for unit in units.take(pa.array(others)).to_pylist()]), strict=True):
            bounds[k] = held, held + len(found)
            ids.append(found)
            held += len(found)
        return ids, bounds

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null counts as empty."""
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        parts = split_units(texts)
        offsets, values = parts.offsets.to_numpy() - parts.offsets[0].as_py(), parts.flatten()
        first = offsets[:-1]  # the first unit of a text has no space before it
        heads = self._ids(values.take(pa.array(first)).to_pylist())
        leads = np.zeros(len(values), bool)
        leads[first] = True
        coded = pc.if_else(pa.array(leads), pa.scalar(None, values.type), values).dictionary_encode()
        unit_ids, borders = self._known_or_new(coded.dictionary)
        borders = np.append(borders, borders[-1] + np.cumsum([len(x) for x in heads]))
        which = pc.fill_null(coded.indices, 0).to_numpy().astype(np.int64)
        which[first] = len(coded.dictionary) + np.arange(len(first))
        ids, ends = _gathered(np.concatenate([unit_ids, *heads]), borders[which], borders[which + 1])
        return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(ids, pa.int32()))

    def _known_or_new(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct units, one after another, and the borders between them."""
        known, ids, borders = self.known
        place = pc.index_in(units, value_set=known)
        new = np.flatnonzero(place.is_null().to_numpy(zero_copy_only=False))
        place = pc.fill_null(place, 0).to_numpy()
        bounds = np.zeros((len(units), 2), np.int64)
        if len(known):
            bounds[:, 0], bounds[:, 1] = borders[place], borders[place + 1]
        found, bounds[new] = self._units(units.take(pa.array(new)))
        bounds[new] += len(ids)
        ids, borders = _gathered(np.concatenate([ids, *found]), bounds[:, 0], bounds[:, 1])
        self.known = units, ids, borders
        return ids, borders


def _gathered(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given ranges of ``values`` one after another, and the borders between them."""
    borders = np.append(0, np.cumsum(ends - starts))
    return values[np.repeat(starts - borders[:-1], ends - starts) + np.arange(borders[-1])], borders


@lru_cache(2)
def _encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


def _blocks(rows: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in runs of up to ``most`` bytes of text; a longer text is a run of its own."""
    size = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(rows):
        upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield rows.slice(at, upto - at)
        at = upto


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every text, end it with ``end_id``, and write the ids in ascending key order.

    ``folder`` must be new, and reachable for all executors.  Returns the
    manifest.  Null texts count as empty, and a null key comes first.  A task
    holds one shard at a time, of ``shard_tokens`` ids and one more block of
    texts.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))
    system, base = store(folder)
    system.create_dir(base, recursive=True)
    schema = MANIFEST.format(key=docs.schema[id_col].dataType.simpleString())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, done = TaskContext.get().partitionId(), 0
        payload, hashes, keys, lengths = [], [], [], []

        def close() -> pa.RecordBatch:
            name = f"{part:05d}-{done:05d}-{uuid.uuid4().hex}"
            _write_shard(f"{folder}/{name}", payload, hashes, keys, lengths)
            numbers = (id_bytes, sum(map(len, hashes)), int(sum(x.sum() for x in lengths)), part, done)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            columns = [pa.array([name]), keys[-1].slice(len(keys[-1]) - 1), *(pa.array([n], t) for n, t in zip(numbers, types))]
            for held in (payload, hashes, keys, lengths):
                held.clear()
            return pa.RecordBatch.from_arrays(columns, ["file", "last_key", "id_bytes", "documents", "tokens", "part", "shard"])

        encoder = _encoder(definition.value)
        id_bytes = 2 if max(len(encoder.begins), end_id + 1) <= 1 << 16 else 4
        held = 0
        for batch in batches:
            for rows in _blocks(batch, min(BLOCK_BYTES, shard_tokens)):
                ids = encoder.encode(rows["text"])
                ends = ids.offsets.to_numpy()[1:]
                flat = np.insert(ids.values.to_numpy(), ends, end_id)
                payload.append(flat.astype(f"<u{id_bytes}").tobytes())
                hashes.append(rows["hash"].to_numpy())
                keys.append(rows["key"])
                lengths.append(np.diff(ends, prepend=0).astype(np.int64) + 1)
                held += len(flat)
                if held >= shard_tokens:
                    yield close()
                    done, held = done + 1, 0
        if hashes:
            yield close()

    rows = docs.select(F.col(id_col).alias("key"), F.xxhash64(id_col).alias("hash"), F.col(text_col).alias("text"))
    written = rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, schema)
    written.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in key order, each with ``start``: the number of ids in all shards before it."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(spark: SparkSession, folder: str, key_type: str = "bigint") -> DataFrame:
    """Every document as the files have it: (key, start, n_tokens, ids_crc32).

    Each key is looked up in its shard's index; documents that repeat a key
    are read at their own place.  ``start`` counts ids from the first shard.
    """
    ship_package(spark)
    shards = read_manifest(spark, folder).select("file", "id_bytes", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(f"{folder}/{row['file']}", row["id_bytes"])
                with shard.system.open_input_stream(shard.path + ".keys") as source:
                    keys = pa.ipc.open_stream(source).read_all().combine_chunks()
                starts, lengths = shard.find(keys["hash"].to_numpy())
                own = np.cumsum(keys["length"].to_numpy()) - keys["length"].to_numpy()
                again = np.ones(len(own), bool)
                again[np.unique(keys["hash"].to_numpy(), return_index=True)[1]] = False
                starts, lengths = np.where(again, own, starts), np.where(again, keys["length"].to_numpy(), lengths)
                payload = memoryview(shard.read(0, int(lengths.sum())).tobytes())
                sums = [zlib.crc32(payload[4 * s : 4 * (s + n)]) for s, n in zip(starts.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys["key"].combine_chunks() if isinstance(keys["key"], pa.ChunkedArray) else keys["key"], pa.array(starts + row["start"]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    tasks = max(1, min(shards.count(), 100_000))
    return shards.repartition(tasks, "file").mapInArrow(read, f"key {key_type}, start long, n_tokens long, ids_crc32 long")


@lru_cache(2)
def _shards(folder: str) -> tuple[pa.Table, int, np.ndarray]:
    """The manifest's rows in key order, how many shards end with a null key, and the last keys of the others."""
    system, base = store(folder)
    shards = pq.read_table(f"{base}/manifest", filesystem=system).sort_by([("part", "ascending"), ("shard", "ascending")])
    last = shards["last_key"]
    return shards, last.null_count, last.drop_null().to_numpy()


def find_documents(wanted: DataFrame, folder: str, key_col: str = "key") -> DataFrame:
    """The ids of the documents with the given keys: (key, ids); null ids where no document has the key.

    Keys must have the type they were written with.  The last keys of the
    shards lead to the one shard that can hold a key, and its index to the
    place; only the wanted ids are read.  Repeated keys are answered each time,
    with the first document of that key.  Each worker holds the manifest, one
    small row for every ``shard_tokens`` ids.
    """
    ship_package(wanted.sparkSession)
    key_type = wanted.schema[key_col].dataType.simpleString()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, nulls, last = _shards(folder)
        for batch in batches:
            keys = batch["key"]
            place = np.zeros(len(keys), np.int64)  # null keys stand in the first shard
            known = keys.is_valid().to_numpy(zero_copy_only=False)
            place[known] = nulls + np.searchsorted(last, keys.drop_null().to_numpy(zero_copy_only=False))
            at = pa.array(place, mask=place >= len(shards))
            found = [shards[name].combine_chunks().take(at) for name in ("file", "id_bytes")]
            yield pa.RecordBatch.from_arrays([keys, batch["hash"], *found], ["key", "hash", "file", "id_bytes"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, opened = None, None
        for batch in batches:
            ids = []
            for key_hash, file, id_bytes in zip(*(batch[name].to_pylist() for name in ("hash", "file", "id_bytes"))):
                if file != opened:
                    shard, opened = file and Shard(f"{folder}/{file}", id_bytes), file
                start, length = shard.find(np.array([key_hash])) if shard else ([0], [-1])
                ids.append(shard.read(int(start[0]), int(length[0])).astype(np.int32) if length[0] >= 0 else None)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])

    keys = wanted.select(F.col(key_col).alias("key"), F.xxhash64(key_col).alias("hash"))
    routed = keys.mapInArrow(route, f"key {key_type}, hash long, file string, id_bytes int")
    # By shard and key, so that a task opens few shards and one shard's keys can be spread over tasks.
    return routed.repartitionByRange("file", "hash").sortWithinPartitions("file").mapInArrow(fetch, f"key {key_type}, ids array<int>")
