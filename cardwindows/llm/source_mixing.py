"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwindows.llm.storage import stored, whole_row

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are spread over this many random slots to find where its sample ends.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: the words to take from each.

    Words are shared by weight; a source stops at ``max_epochs`` times its
    size, and what it cannot take is shared again by weight among the others
    until none is above its limit.  The fixed point is found directly: with
    the sources ordered by limit per unit of weight, those that fill up form a
    prefix, and the others share the rest.  One row per source is ordered in
    one task.  A source with no weight gets nothing; if all sources are full
    the mix is smaller than asked.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    order = Window.orderBy("level", "source_key")
    upto, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sources.withColumns({"limit": limit, "share": weight})
        .withColumn("level", F.when(F.col("share") > 0, F.col("limit") / F.col("share")).otherwise(F.lit(float("inf"))))
        .withColumn("left", F.lit(float(total)) - F.coalesce(F.sum(F.when(F.col("share") > 0, F.col("limit"))).over(upto), F.lit(0.0)))
        .withColumn("weights_left", F.sum("share").over(rest))
        .withColumn("water", F.when(F.col("weights_left") > 0, F.col("left") / F.col("weights_left")))
    )
    # The first source that does not fill up sets the water level for itself and all after it.
    level = F.min(F.when(F.col("water") <= F.col("level"), F.struct("level", "source_key", "water"))).over(
        Window.partitionBy()
    )
    return (
        ranked.withColumn("open", level)
        .withColumn("target", F.when(F.col("share") <= 0, 0.0).otherwise(
            F.least(F.col("limit"), F.coalesce(F.col("open.water") * F.col("share"), F.col("limit")))))
        .drop("limit", "share", "level", "left", "weights_left", "water", "open")
    )


def _drawn(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, *others: Column) -> DataFrame:
    """(source_key, size, slot, draw, ...): a seeded hash orders the documents of a source; equal rows share a place."""
    draw = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    return docs.select(*others, docs[source_col].alias("source_key"), word_count(docs[text_col]).alias("size"), draw.alias("draw")).withColumn(
        "slot", F.pmod("draw", F.lit(SLOTS)).cast("int")
    )


def _source_plan(sizes: DataFrame, weights, share_of_total: float, max_epochs: float) -> DataFrame:
    """For each source (of): source_size, target, whole repetitions, and the place up to which documents are taken once more."""
    slots = stored(sizes.groupBy("source_key", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    totals = slots.groupBy("source_key").agg(F.sum("slot_size").alias("source_size"))
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    plan = (
        water_fill(weights(totals), float(total) * share_of_total, max_epochs)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("extra", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
    )
    plan = stored(plan, "mix-targets").withColumnRenamed("source_key", "of")
    # The slot in which the sample of a source ends, and the words it still takes there.
    running = Window.partitionBy("source_key").orderBy("slot")
    ends = (
        slots.join(plan.select("of", "extra"), F.col("source_key").eqNullSafe(F.col("of")))
        .withColumn("before", F.sum("slot_size").over(running) - F.col("slot_size"))
        .where("before <= extra AND before + slot_size > extra")
        .select(F.col("source_key").alias("ending"), F.col("slot").alias("end_slot"), F.expr("extra - before").alias("end_words"))
    )
    ends = stored(ends, "mix-ends")
    # In that slot, the document at which the target is reached is taken if that comes nearer to it.
    place = Window.partitionBy("ending").orderBy("draw")
    last = (
        sizes.join(ends, F.col("source_key").eqNullSafe(F.col("ending")) & (F.col("slot") == F.col("end_slot")))
        .groupBy("ending", "draw", "end_words").agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(place))
        .where("2 * upto - size <= 2 * end_words")
        .groupBy(F.col("ending").alias("last_of")).agg(F.max("draw").alias("end_draw"))
    )
    return stored(
        plan.join(ends, F.col("of").eqNullSafe(F.col("ending")), "left")
        .join(last, F.col("of").eqNullSafe(F.col("last_of")) & F.col("end_slot").isNotNull(), "left")
        .select("of", "source_size", "target", "repeats", F.coalesce("end_slot", F.lit(SLOTS)).alias("end_slot"), "end_draw"),
        "mix-plan",
    )


def _with_times(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn`` with the plan of its source and ``times``: how often each document is taken."""
    again = (F.col("slot") < F.col("end_slot")) | ((F.col("slot") == F.col("end_slot")) & (F.col("draw") <= F.col("end_draw")))
    joined = drawn.join(plan, F.col("source_key").eqNullSafe(F.col("of")))
    return joined.withColumn("times", (F.col("repeats") + F.when(again, 1).otherwise(0)).cast("int"))


def cycle_weights(cycle: tuple[float, ...] = (3, 1, 2)):
    """Weights by rank: sources in code point order, null last, take the values of ``cycle`` in turn."""

    def weigh(sizes: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(F.col("source_key").asc_nulls_last()))
        return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.pmod(rank - 1, F.lit(len(cycle))) + 1).cast("int")))

    return weigh


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=cycle_weights(),
    share_of_total: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How many words the mix takes from every document: (id, size, source_size, target, taken).

    ``weights`` adds a column ``weight`` to a table of (source_key,
    source_size).  The mix aims at ``share_of_total`` of all words.  Each
    document of a source is taken as many whole times as the target allows; a
    seeded random part of the source is taken once more.  Documents stay
    whole: the last one of that part is taken if this brings the source nearer
    to its target, so it misses it by half a document at most.  Rows that repeat
    an id and its text are taken together.  Null texts have size 0 and add
    nothing; a null source is a source of its own; an empty table gives an empty
    plan.  Reruns agree whatever the partitioning.
    """
    drawn = stored(_drawn(docs, id_col, text_col, source_col, seed, docs[id_col].alias("id")), "mix-sizes")
    taken = (F.col("times") * F.col("size")).cast("long").alias("taken")
    return _with_times(drawn, _source_plan(drawn, weights, share_of_total, max_epochs)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=cycle_weights(),
    share_of_total: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, unchanged, each as often as ``mixing_plan`` takes it.

    Sizes alone decide; the texts are only read again to be repeated.
    Documents without words are left out.
    """
    sizes = stored(_drawn(docs, id_col, text_col, source_col, seed), "mix-sizes")
    plan = _source_plan(sizes, weights, share_of_total, max_epochs)
    rows = _with_times(_drawn(docs, id_col, text_col, source_col, seed, whole_row(docs)), plan).where("size > 0 AND times > 0")
    copies = rows.select("row", F.explode(F.sequence(F.lit(1), "times")))
    return copies.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
