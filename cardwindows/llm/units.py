"""Tokenise texts unit by unit, encoding each distinct unit once.

Byte-level tokenisers never let a token cross the border before an ASCII space
that a visible character follows.  A text can therefore be cut there, and each
unit has the same ids wherever it stands.  Most units of a corpus repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BORDER = re.compile(r" (?=\S)")
# Spaces that end a text or come before other white space are no borders.
LONGER_RUN = r" (?:[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]|$)"
# Units that a worker remembers between batches.
MAX_UNITS = 150_000
# Longer units (characters) are not remembered: texts without spaces would fill the memory with them.
MAX_UNIT = 64
# Texts encoded at once.
BLOCK = 1000


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, without the spaces at which it was cut; a null or empty text is one empty unit."""
    texts = pc.fill_null(texts, "")
    longer = pc.match_substring_regex(texts, LONGER_RUN).to_numpy(zero_copy_only=False)
    plain, others = np.flatnonzero(~longer), np.flatnonzero(longer)
    if not len(others):
        return pc.split_pattern(texts, " ")
    cut = pa.array([BORDER.split(text) for text in texts.take(pa.array(others)).to_pylist()], pa.list_(pa.string()))
    both = pa.concat_arrays([pc.split_pattern(texts.take(pa.array(plain)), " "), cut])
    return both.take(pa.array(np.argsort(np.concatenate([plain, others]))))


class UnitEncoder:
    """Encodes texts with ``encode_units``: strings in, and the ids of each out as packed unsigned 32-bit integers."""

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]], max_units: int = MAX_UNITS):
        self.encode_units = encode_units
        self.max_units = max_units
        self.known: dict[str, bytes] = {}  # by unit, without the space that it starts with

    def _ids_of(self, units: list[str]) -> list[bytes]:
        new = [unit for unit in units if unit not in self.known]
        if len(self.known) + len(new) > self.max_units:  # keep what this batch uses
            self.known = {unit: self.known[unit] for unit in units if unit in self.known}
        coded = dict(zip(new, self.encode_units([" " + unit for unit in new])))
        self.known.update((unit, ids) for unit, ids in coded.items() if len(unit) <= MAX_UNIT)
        return [coded[unit] if unit in coded else self.known[unit] for unit in units]

    def _encode_parts(self, parts: pa.ListArray) -> pa.ListArray:
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        first, values = offsets[:-1], parts.flatten()
        heads = self.encode_units(values.take(pa.array(first)).to_pylist())
        coded = values.dictionary_encode()
        units = self._ids_of(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy().astype(np.int64)
        which[first] = len(units) + np.arange(len(first))  # the first part starts without a space
        packed = units + heads
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        flat, starts = np.frombuffer(b"".join(packed), "<i4"), np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(starts[which] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends)[offsets], pa.int32()), pa.array(ids, pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, as lists of 32-bit integers; null counts as empty."""
        blocks = [self._encode_block(texts[k : k + BLOCK]) for k in range(0, len(texts), BLOCK)]
        ids = pa.concat_arrays(blocks) if blocks else pa.array([], pa.list_(pa.int32()))
        del blocks
        pa.default_memory_pool().release_unused()  # the other workers of the executor need it
        return ids

    def _encode_block(self, texts: pa.Array) -> pa.ListArray:
        return self._encode_parts(split_units(texts))
