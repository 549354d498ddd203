"""Near-duplicates by SimHash, searched with a generalised pigeonhole rule.

The 64 bits are grouped into partitions, correlated bits together.  If the
thresholds of the partitions add up to ``distance - partitions + 1``, two
fingerprints within ``distance`` bits must be within the threshold of at least
one partition.  The thresholds need not be equal: dynamic programming picks
those with the fewest expected candidates.  Each fingerprint is indexed by its
partitions' values, probes the values within the threshold of each, and every
candidate is verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.components import components
from cardwindows.llm.storage import first_row, stored, whole_row
from cardwindows.llm.workers import ship_package

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Hashes whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer: each bit is the majority of the shingles' XXH64 bits.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[start : start + BLOCK].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int) -> DataFrame:
    """``docs`` with the column ``print``, the fingerprint of each text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("print", simhash(text_col))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set, for all i and j."""

    def count(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy().astype(">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        i, j = np.indices((BITS, BITS))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel().astype("int64"), "rows": rows})

    sums = prints.select("print").mapInPandas(count, "i int, j int, n long, rows long").groupBy("i", "j")
    found = sums.agg(F.sum("n").alias("n"), F.sum("rows").alias("rows")).collect()  # 64 x 64 rows
    both = np.zeros((BITS, BITS))
    for row in found:
        both[row.i, row.j] = row.n
    return (found[0]["rows"] if found else 0), both


def group_bits(rows: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Split the bits into partitions of nearly equal size, each bit joining those it is most correlated with."""
    share = both.diagonal() / max(rows, 1)
    covariance = both / max(rows, 1) - np.outer(share, share)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(covariance / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for k in range(partitions):
        group = [max(sorted(free), key=lambda b: sum(related[b, c] for c in free if c != b))]
        free.discard(group[0])
        while len(group) < BITS // partitions + (k < BITS % partitions):
            group.append(max(sorted(free), key=lambda b: sum(related[b, c] for c in group)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def partition_costs(rows: int, both: np.ndarray, bits: list[int], distance: int) -> list[float]:
    """Expected work of a partition for thresholds -1 (not used), 0, 1, ... ``distance``.

    Counts the probes, and the candidates if bits differ independently with
    the frequencies seen in the data.
    """
    rows = max(rows, 1)
    within = np.zeros(distance + 1)
    within[0] = 1.0
    for b in bits:
        one = both[b, b] / rows
        differ = 2 * one * (1 - one)
        within[1:] = within[1:] * (1 - differ) + within[:-1] * differ
        within[0] *= 1 - differ
    probes = np.cumsum([comb(len(bits), t) for t in range(distance + 1)])
    return [0.0, *(rows * probes + rows * rows * np.cumsum(within))]


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost whose steps (threshold + 1) add up to ``distance`` + 1."""
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * (distance + 1)
    for cost in costs:
        best = [
            min(
                ((best[total - step][0] + cost[step], [*best[total - step][1], step - 1]) for step in range(total + 1) if best[total - step]),
                default=None,
            )
            for total in range(distance + 2)
        ]
    return best[distance + 1]


def search_plan(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest partitions and thresholds over all partition counts: (bits, threshold) of those in use."""
    plans = []
    for partitions in range(1, distance + 2):
        groups = group_bits(rows, both, partitions)
        cost, thresholds = allocate([partition_costs(rows, both, g, distance) for g in groups], distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans)[1]


def _signed(bits) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of the ``node`` of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has (print, node) with each fingerprint once.
    """
    plan = search_plan(*bit_counts(prints), distance)
    value = lambda k: F.col("print").bitwiseAND(F.lit(_signed(plan[k][0])))
    index = prints.select("print", "node", F.explode(F.array(*[F.struct(F.lit(k).alias("part"), value(k).alias("value")) for k in range(len(plan))])).alias("key"))
    flips = [
        F.struct(F.lit(k).alias("part"), value(k).bitwiseXOR(F.lit(_signed(flip))).alias("value"))
        for k, (bits, threshold) in enumerate(plan) for n in range(threshold + 1) for flip in combinations(bits, n)
    ]
    probes = prints.select("print", "node", F.explode(F.array(*flips)).alias("key"))
    a, b = probes.select("key.*", F.col("print").alias("p"), F.col("node").alias("a")), index.select("key.*", F.col("print").alias("q"), F.col("node").alias("b"))
    return a.join(b, ["part", "value"]).where((F.col("p") < F.col("q")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= distance)).select("a", "b")


def _labelled(docs: DataFrame, distance: int) -> DataFrame:
    """``docs`` (number, id, print, ...) with ``first``, the row that stays of each near-duplicate group."""
    nodes = stored(docs.groupBy("print").agg(first_row().alias("row")).withColumn("node", F.col("print")), "fingerprints")
    roots = components(near_pairs(nodes, distance)).withColumnRenamed("node", "linked")
    grouped = stored(
        nodes.join(roots, F.col("node") == F.col("linked"), "left").select("node", "row", F.coalesce("root", "node").alias("root")), "near-groups"
    )
    firsts = grouped.groupBy("root").agg(F.min("row").alias("first"))
    labels = stored(grouped.join(firsts, "root").select(F.col("node").alias("of"), "first"), "near-labels")
    return docs.join(labels, F.col("print") == F.col("of")).drop("of")


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """For every document its near-duplicate group: (id, fingerprint in hex, component_id).

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id that links lead to.  Null
    and empty texts have fingerprint 0 and are linked like any other, and so are
    rows without an id; a group without any id has a null ``component_id``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(with_fingerprints(rows, "text", shingle_words).select("number", "id", "print"), "document-fingerprints")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return _labelled(prints, distance).select(F.col("id").alias(id_col), digits.alias("fingerprint"), F.col("first.id").alias("component_id"))


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group exactly one row stays.

    It is one with the smallest id; a null id loses to any other.  The rows are
    stored with their numbers, as reading ``docs`` twice may number them differently.
    """
    rows = docs.select(whole_row(docs), F.monotonically_increasing_id().alias("number"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    numbered = stored(with_fingerprints(rows, "text", shingle_words).drop("text"), "numbered-rows")
    dropped = _labelled(numbered.select("number", "id", "print"), distance).where("number <> first.number")
    dropped = stored(dropped.select(F.col("number").alias("dropped")), "near-copies")
    return numbered.join(dropped, F.col("number") == F.col("dropped"), "left_anti").select("row.*")
