"""Quality rules: per-text counts, and lines that too many documents of a host share.

Lines are compared by the hash of their host and normalised form.  A line is
boilerplate when more of a host's documents hold it than the limits allow; it
is removed, and documents that lose most of their text with it are rejected.
For lines of several words the limit is a number of documents, whatever the
size of the host.  Shorter lines, such as a common heading, recur by chance in
a large host, and must also be in a share of its documents.

Tables of lines grow with the corpus, so they are merge-joined at every size.

Copies of a document share all their lines without any being boilerplate, and
finding copies is the work of deduplication.  A line therefore only counts as
boilerplate if it stands in many documents that differ in their own text, which
is what is left of them without any shared line.  Blocks of several lines are
so judged like single ones.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.storage import stored, whole_row

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LINE_DOCUMENTS = 20
MAX_LINE_SHARE = 0.01
# Lines with fewer words are short.
LINE_WORDS = 3
MIN_REMAINING_SHARE = 0.3
# Gives another order of hashes, and so other smallest and greatest ones.
MASK = 0x2545F4914F6CDD1D
SKETCH = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_hash(line: Column, host: Column) -> Column:
    """Hash of a host and its line in lower case, without outer spaces and with each number as one 0."""
    return F.xxhash64(host, F.regexp_replace(F.lower(F.trim(line)), r"\d+", "0"))


def text_counts(texts: DataFrame) -> DataFrame:
    """Add the counts of column ``text`` (not null), ``lines``, its lines that hold a word, and their ``line_words``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    equal to an earlier one) and n_repeat_words (words inside a window of three
    words that occurs twice or more in the text).  A line that begins or ends
    with other white space than spaces has an empty string there in ``line_words``.
    """
    # Windows are sorted by hash, so that equal ones are neighbours: n log n for texts of any length.
    # Numbers sort much faster than structs.  Half of the hash and the position make one number, which
    # leaves few windows that may be repeated; whole hashes tell which of them are.
    return (
        texts.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
        .withColumn("line_words", F.transform("lines", lambda line: F.split(F.trim(line), r"[\x20\x09-\x0D]+")))
        .withColumn("words", F.array_remove(F.flatten("line_words"), ""))
        .withColumn("halves", F.expr("""
            sort_array(transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)),
                i -> xxhash64(words[i], words[i + 1], words[i + 2]) & -4294967296L | i))"""))
        .withColumn("likely", F.expr("""
            transform(
                filter(halves, (x, k) -> coalesce(shiftright(x, 32) = shiftright(get(halves, k - 1), 32), false)
                    OR coalesce(shiftright(x, 32) = shiftright(get(halves, k + 1), 32), false)),
                x -> int(x & 2147483647L))"""))
        .withColumn("windows", F.expr("""
            sort_array(transform(likely, i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i)))"""))
        .withColumn("repeated", F.expr("""
            sort_array(transform(
                filter(windows, (w, k) -> coalesce(w.h = get(windows, k - 1).h, false)
                    OR coalesce(w.h = get(windows, k + 1).h, false)),
                w -> w.i))"""))
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            # A repeated window covers three words, or those before the next repeated window.
            "n_repeat_words": F.expr("""
                aggregate(transform(repeated, (p, k) -> least(3, coalesce(get(repeated, k + 1) - p, 3))),
                    0L, (total, n) -> total + n)"""),
        })
        .drop("words", "halves", "likely", "windows", "repeated")
    )


def _parsed(docs: DataFrame, text_col: str, host_col: str, keep: dict[str, Column]) -> DataFrame:
    """One stored row per document: a row number, ``keep``, host, counts, and its lines as hashes.

    Each line has its hash, its length, whether it is short, whether it is the
    first of its kind in the document, and a sketch: the smallest and greatest
    hashes of all its pairs of words, in two orders.  Texts with nearly the same
    words share most of these.
    """
    texts = docs.select(
        *[column.alias(name) for name, column in keep.items()],
        docs[host_col].alias("host"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    counted = (
        text_counts(texts)
        .withColumn("chars", F.length("text"))
        .withColumn("hashes", F.transform("lines", lambda line: line_hash(line, F.col("host"))))
        .withColumn("pairs", F.expr("transform(line_words, w -> transform(w, (x, i) -> xxhash64(x, get(w, i + 1))))"))
        .withColumn("turned", F.expr(f"transform(pairs, p -> transform(p, h -> h ^ {MASK}L))"))
        # Sketches are made here, line by line: Spark would put a column of them in here whole, once for each line.
        .withColumn("sorted", F.expr(f"""
            sort_array(transform(hashes, (h, k) -> struct(h AS line, k AS k, length(lines[k]) AS chars,
                size(pairs[k]) < {LINE_WORDS} AS short,
                array(array_min(pairs[k]), ~array_max(pairs[k]), array_min(turned[k]), ~array_max(turned[k])) AS sketch)))"""))
        .withColumn("lines", F.expr("""
            transform(sorted, (x, j) -> struct(x.line AS line, x.chars AS chars, x.short AS short, x.sketch AS sketch,
                coalesce(get(sorted, j - 1).line <> x.line, true) AS first))"""))
        .withColumn("uid", F.monotonically_increasing_id())
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return stored(
        counted.select("uid", *keep, "host", *COUNTS, failed.alias("base_failed"), "chars", "lines"), "text-counts"
    )


def _shared_lines(parsed: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The lines that at least ``min_documents`` of their host's documents hold, and where they stand.

    The first table is (host, line, short, n), the second (uid, line, chars, first) for every place.
    """
    lines = parsed.select("host", F.explode("lines").alias("x")).where("x.first").select("host", "x.line", "x.short")
    common = lines.groupBy("host", "line", "short").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    shared = stored(common, "shared-lines")
    places = parsed.select("uid", F.explode("lines").alias("x")).select("uid", "x.line", "x.chars", "x.first")
    return shared, stored(places.join(shared.select("line").hint("merge"), "line"), "shared-places")


def boilerplate_lines(
    parsed: DataFrame, shared: DataFrame, places: DataFrame, min_documents: int, max_share: float, min_remaining: float
) -> DataFrame:
    """Hashes of the lines above the limits, as (line).

    At least ``min_documents`` of the host's documents hold such a line, more
    than ``max_share`` of them if it is short, and at least ``min_documents`` of
    those that hold it differ in their own text.  Documents with less than ``min_remaining`` of own text are
    copies of each other as far as can be told, and do not count there.
    """
    hosts = parsed.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("documents"))
    holders = places.groupBy("uid").agg(F.collect_list(F.when(F.col("first"), F.col("line"))).alias("shared"), F.sum("chars").alias("shared_chars"))
    # Of each line only the hash and the sketch are shuffled.
    own = (
        parsed.select(
            "uid", "chars", F.expr("aggregate(lines, 0L, (total, x) -> total + x.chars)").alias("line_chars"),
            F.col("lines.line").alias("hashes"), F.col("lines.sketch").alias("sketches"),
        )
        .join(holders.hint("merge"), "uid")
        .where(F.col("line_chars") - F.col("shared_chars") >= min_remaining * F.col("chars"))
        .withColumn("own", F.expr("filter(sketches, (x, i) -> NOT array_contains(shared, hashes[i]))"))
    )
    least = [F.expr(f"array_min(transform(own, x -> x[{k}]))") for k in range(SKETCH)]
    # Two of the smallest hashes in common make two texts alike; of texts that are alike the first one counts.
    alike = [F.xxhash64(F.lit(f"{a} {b}"), least[a], least[b]) for a, b in combinations(range(SKETCH), 2)]
    different = (
        own.select("uid", "shared", F.array(*alike).alias("alike"))
        .select("uid", "alike", F.explode("shared").alias("line"))
        .select("uid", "line", F.explode("alike").alias("value"))
        .groupBy("line", "value").agg(F.min("uid").alias("uid"))
        .groupBy("line", "uid").count().where(F.col("count") == len(alike))
        .groupBy("line").agg(F.count("*").alias("different"))
        .where(F.col("different") >= min_documents)
    )
    return (
        shared.join(hosts, F.col("host").eqNullSafe(F.col("of")))
        .where(~F.col("short") | (F.col("n") > max_share * F.col("documents")))
        .join(different, "line")
        .select("line")
    )


def _judged(parsed: DataFrame, min_documents: int, max_share: float, min_remaining: float) -> DataFrame:
    """``parsed`` without its lines, with the hashes of its boilerplate lines in ``gone``, and ``kept``."""
    shared, places = _shared_lines(parsed, min_documents)
    common = stored(boilerplate_lines(parsed, shared, places, min_documents, max_share, min_remaining), "boilerplate")
    # Boilerplate is shared, so its places are known; the lines of the documents need not be read again.
    gone = places.join(common.hint("merge"), "line").groupBy("uid").agg(
        F.collect_list(F.when(F.col("first"), F.col("line"))).alias("gone"), F.sum("chars").alias("removed")
    )
    return (
        parsed.drop("lines").join(gone.hint("merge"), "uid", "left")
        .withColumn("gone", F.coalesce("gone", F.array().cast("array<bigint>")))
        .withColumn("removed", F.coalesce("removed", F.lit(0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("chars") - F.col("removed") >= min_remaining * F.col("chars")))
    )


def quality_report(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_line_documents: int = MIN_LINE_DOCUMENTS,
    max_line_share: float = MAX_LINE_SHARE,
    min_remaining_share: float = MIN_REMAINING_SHARE,
) -> DataFrame:
    """One row per document: id, its counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or when repeated
    windows cover more than half of its words; null and empty texts fail.
    Others are kept unless less than ``min_remaining_share`` of the text is
    left once boilerplate lines are gone.  Documents with a null host form a
    host of their own.  Repeated rows are judged one by one, each with the
    same result.  An empty table gives an empty result.
    """
    parsed = _parsed(docs, text_col, host_col, {"id": docs[id_col]})
    judged = _judged(parsed, min_line_documents, max_line_share, min_remaining_share)
    return judged.select(F.col("id").alias(id_col), *COUNTS, "base_failed", "kept")


def clean(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    min_line_documents: int = MIN_LINE_DOCUMENTS,
    max_line_share: float = MAX_LINE_SHARE,
    min_remaining_share: float = MIN_REMAINING_SHARE,
) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, their texts without boilerplate lines."""
    parsed = _parsed(docs, text_col, host_col, {"row": whole_row(docs)})
    judged = _judged(parsed, min_line_documents, max_line_share, min_remaining_share).where("kept")
    text = F.col(f"row.`{text_col}`")
    lines = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(F.col("gone"), line_hash(line, F.col("host"))))
    text = F.when(F.size("gone") == 0, text).otherwise(F.array_join(lines, "\n"))
    return judged.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
