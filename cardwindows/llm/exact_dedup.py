"""Exact deduplication: a Bloom filter finds the texts that may repeat, and only those are shuffled.

Pass one counts, over all documents, how often each bit of a Bloom filter is
set; the bits set more than once form the filter of repeated texts.  Pass two
tests every document against it.  A text whose bits are not all in the filter
is certainly unique and passes straight through; the others are grouped by
their exact SHA-256, which also clears the filter's false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.storage import first_row, stored, whole_row

SPACES = r"[\x20\x09-\x0D]+"
BITS_PER_DOCUMENT = 16
# 2^28 bits are 4.2 million words of 64 bits: under 200 MB as a broadcast hash table.
MAX_FILTER_BITS = 1 << 28


def text_sha256(text: Column) -> Column:
    """Hex digest of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


def _bits(sha: Column, size: int) -> list[Column]:
    """The two filter positions of a text; ``size`` is a power of two."""
    return [F.xxhash64(F.lit(seed), sha).bitwiseAND(F.lit(size - 1)) for seed in (1, 2)]


def repeated_bits(texts: DataFrame, size: int) -> DataFrame:
    """The filter of repeated texts as 64-bit words: (word, bits), at most ``size`` / 64 rows.

    What is shuffled is one count per task and bit position, never a document.
    """
    return (
        texts.select(F.explode(F.array(*_bits(F.col("sha"), size))).alias("bit"))
        .groupBy("bit")
        .count()
        .where("count > 1")
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits"))
    )


def _may_repeat(rows: DataFrame, bloom: DataFrame, size: int) -> DataFrame:
    """``rows`` with a boolean ``may_repeat``: whether all bits of the text are in the filter."""
    hits = []
    for k, bit in enumerate(_bits(F.col("sha"), size)):
        words = F.broadcast(bloom.select(F.col("word").alias(f"word{k}"), F.col("bits").alias(f"bits{k}")))
        rows = rows.withColumn(f"bit{k}", bit)
        rows = rows.join(words, F.shiftright(f"bit{k}", 6) == F.col(f"word{k}"), "left")
        hits.append(F.expr(f"coalesce(getbit(bits{k}, cast(bit{k} & 63 AS int)), 0) = 1"))
    return rows.withColumn("may_repeat", hits[0] & hits[1]).drop("bit0", "bit1", "word0", "word1", "bits0", "bits1")


def _with_groups(rows: DataFrame, texts: DataFrame, bits_per_document: int, max_filter_bits: int) -> DataFrame:
    """``rows`` (number, id, sha, ...) with ``keep_id``, ``group_size`` and ``kept``; ``texts`` holds (number, id, sha) of all of them."""
    wanted = max(1 << 10, texts.count() * bits_per_document)
    size = min(max_filter_bits, 1 << (wanted - 1).bit_length())
    bloom = stored(repeated_bits(texts, size), "bloom")
    groups = stored(
        _may_repeat(texts, bloom, size)
        .where("may_repeat")
        .groupBy("sha")
        .agg(first_row().alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("sha", F.col("first.id").alias("keep_id"), F.col("first.number").alias("keep_number"), "group_size"),
        "text-groups",
    )
    tested = _may_repeat(rows, bloom, size)
    alone = tested.where("not may_repeat").withColumns({"keep_id": F.col("id"), "keep_number": F.col("number"), "group_size": F.lit(1).cast("long")})
    # The groups grow with the corpus, so they are never broadcast; a group may hold a large share of the
    # rows, which Spark splits in a merge join of two plain scans.
    together = (
        tested.where("may_repeat")
        .join(groups.hint("merge"), "sha", "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
        .withColumn("keep_number", F.coalesce("keep_number", "number"))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
    )
    return alone.unionByName(together).withColumn("kept", F.col("number") == F.col("keep_number"))


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_document: int = BITS_PER_DOCUMENT,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """For every document its group of equal texts: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after each run of white space became one
    space.  Exactly one row of a group stays: one with the smallest id, where a
    null id loses to any other.  Null and empty texts are equal to each other.
    An empty table gives an empty result.

    The filter never grows past ``max_filter_bits``; a corpus too large for it
    sends more unique texts through the shuffle, with the same result.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).alias("id"), text_sha256(F.col(text_col)).alias("sha")), "text-hashes")
    found = _with_groups(texts, texts, bits_per_document, max_filter_bits)
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_document: int = BITS_PER_DOCUMENT,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; the rules are those of ``copy_groups``.

    The rows are stored with their numbers, as reading ``docs`` twice may number them differently.
    """
    numbered = docs.select(whole_row(docs), F.monotonically_increasing_id().alias("number"), docs[id_col].alias("id"), text_sha256(docs[text_col]).alias("sha"))
    rows = stored(numbered, "numbered-rows")
    return _with_groups(rows, rows.select("number", "id", "sha"), bits_per_document, max_filter_bits).where("kept").select("row.*")
