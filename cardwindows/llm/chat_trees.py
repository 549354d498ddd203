"""Format conversations as token sequences in which shared beginnings appear once.

Conversations that start with the same turns are branches of one tree.  Sorted
by their turns they come in depth-first order, so each one only adds the tokens
that the conversation before it does not share.  A token's position id counts
the tokens of its own conversation before it, and the attention intervals name
the parts of the sequence that hold them.

Turns look like ``<turn>role``, a line break, the text, ``</turn>`` and another
line break.  Inside texts, a backslash is put after the ``<`` of anything that
could be read as such a mark, which ``unescape`` takes out again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.bpe import read_definition
from cardwindows.llm.workers import ship_package

# A sequence ends when it has this many tokens or conversations.
SEQUENCE_TOKENS = 32_768
SEQUENCE_CONVERSATIONS = 1_024
# Turns whose hashes put conversations in order; later ones are compared but not sorted by.
SORTED_TURNS = 16

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SEQUENCES = pa.schema([
    ("sequence", pa.string()), ("place", pa.int32()), ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("start", pa.int32()),
    ("ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("attends_to", pa.list_(SPAN)), ("loss", pa.list_(SPAN)),
])
SEQUENCES_DDL = (
    "sequence string, place int, conv_id long, n_turns long, start int, ids array<int>, position_ids array<int>, "
    "attends_to array<struct<start: int, end: int>>, loss array<struct<start: int, end: int>>"
)
TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any string that the template uses as a mark."""
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@lru_cache(2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # in a text they are ordinary characters
    return tokenizer


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans in order, neighbours joined, empty ones left out."""
    joined: list[dict] = []
    for start, end in spans:
        if joined and joined[-1]["end"] == start:
            joined[-1]["end"] = end
        elif start < end:
            joined.append({"start": start, "end": end})
    return joined


class Sequence:
    """The sequence being written: its length and the turns of the latest conversation."""

    def __init__(self, name: str):
        self.name, self.length, self.conversations = name, 0, 0
        self.path: list[tuple[tuple[str, str], int, int]] = []  # turn, start, end

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns of a conversation the latest one has too."""
        count = 0
        while count < min(len(turns), len(self.path)) and self.path[count][0] == turns[count]:
            count += 1
        return count

    def add(self, conv_id: int, turns: list[tuple[str, str]], encode, loss_role: str) -> dict:
        kept = self.shared(turns)
        del self.path[kept:]
        before = [(start, end) for _, start, end in self.path]
        position, begin = sum(end - start for start, end in before), self.length
        pieces = [p for role, text in turns[kept:] for p in (f"<turn>{escape_role(role)}\n", escape(text), "</turn>\n")]
        encoded = [e.ids for e in encode(pieces, add_special_tokens=False)] if pieces else []
        loss = []
        for k, turn in enumerate(turns[kept:]):
            head, text, tail = map(len, encoded[3 * k : 3 * k + 3])
            if turn[0] == loss_role:
                loss.append({"start": self.length + head, "end": self.length + head + text})
            self.path.append((turn, self.length, self.length + head + text + tail))
            self.length += head + text + tail
        self.conversations += 1
        return {
            "sequence": self.name, "place": self.conversations, "conv_id": conv_id, "n_turns": len(turns), "start": begin,
            "ids": [i for ids in encoded for i in ids], "position_ids": list(range(position, position + self.length - begin)),
            "attends_to": _merged(before), "loss": loss,
        }


def chat_sequences(
    turns: DataFrame, tokenizer: str, loss_role: str = "assistant",
    max_tokens: int = SEQUENCE_TOKENS, max_conversations: int = SEQUENCE_CONVERSATIONS,
) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), with the tokens it adds to its sequence.

    ``start`` and all spans count tokens from the beginning of the sequence;
    ``loss`` covers the texts of ``loss_role`` among the added tokens.  Rows are
    taken by turn, equal turns by role and text, null turns first; a null role
    or text counts as empty.  A conversation equal to the one before it adds
    nothing.  Sequences end at ``max_tokens`` or ``max_conversations``, so a
    beginning that very many conversations share is repeated once in each; a
    longer conversation has a sequence of its own.
    """
    spark = turns.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform(F.slice("turns", 1, SORTED_TURNS), lambda t: F.hex(F.xxhash64(t["role"], t["text"])).alias("hash"))
    ordered = whole.withColumn("path", F.array_join(path, "/")).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, number = _tokenizer(definition.value).encode_batch_fast, TaskContext.get().partitionId(), 0
        sequence = Sequence(f"{part}-0")
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for row in batch.slice(at, 500).to_pylist():
                    said = [(t["role"], t["text"]) for t in row["turns"]]
                    added = sum(len(text) for _, text in said[sequence.shared(said):]) // 3
                    if sequence.length and (sequence.length + added > max_tokens or sequence.conversations >= max_conversations):
                        number += 1
                        sequence = Sequence(f"{part}-{number}")
                    rows.append(sequence.add(row["conv_id"], said, encode, loss_role))
                yield pa.RecordBatch.from_pylist(rows, SEQUENCES)

    return ordered.select("conv_id", "turns").mapInArrow(write, SEQUENCES_DDL)


def read_conversations(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """Rebuild every conversation from the output of ``chat_sequences`` and give digests of it.

    (conv_id, n_turns, turns_sha256 of role, line break, text and line break of
    every turn, loss_chars and loss_sha256 of the texts under the loss mask,
    formatted_chars).
    """
    spark = sequences.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer))
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(definition.value).decode
        name, ids, masked = None, np.zeros(0, np.int32), np.zeros(0, bool)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["sequence"] != name:
                    name, ids, masked = row["sequence"], np.zeros(0, np.int32), np.zeros(0, bool)
                if row["ids"]:
                    ids = np.append(ids, np.array(row["ids"], np.int32))
                    masked = np.append(masked, np.zeros(len(row["ids"]), bool))
                    for span in row["loss"]:
                        masked[span["start"] : span["end"]] = True
                own = [*row["attends_to"], {"start": row["start"], "end": row["start"] + len(row["ids"])}]
                mine = np.concatenate([ids[s["start"] : s["end"]] for s in own])
                under = np.concatenate([masked[s["start"] : s["end"]] for s in own])
                cuts = np.flatnonzero(np.diff(under)) + 1
                pieces = [decode(p.tolist(), skip_special_tokens=False) for p in np.split(mine, cuts)]
                loss = "".join(unescape(p) for p, at in zip(pieces, [0, *cuts]) if len(under) and under[at])
                formatted = "".join(pieces)
                said = [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]
                digest = sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
                rows.append({"conv_id": row["conv_id"], "n_turns": len(said), "turns_sha256": digest, "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": len(formatted)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = sequences.repartition("sequence").sortWithinPartitions("sequence", "place")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
