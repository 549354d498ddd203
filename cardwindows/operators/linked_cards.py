"""The card index over groups of cards that belong together through shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.config import DEFAULT_SPEC, TOTAL_TYPE, IndexSpec
from cardwindows.operators.index import card_index, valid_transactions
from cardwindows.session import materialize, remove_materialized


def account_links(txns: DataFrame) -> DataFrame:
    """(low, high): each card with the smallest card of each of its accounts; unknown accounts (null, 0) link nothing."""
    held = valid_transactions(txns).where("account_id <> 0").select("account_id", "pan").distinct()
    smallest = held.groupBy("account_id").agg(F.min("pan").alias("low"))
    return held.join(smallest, "account_id").where("low < pan").select("low", F.col("pan").alias("high")).distinct()


def _relinked(links: DataFrame) -> DataFrame:
    """One round: cards hand their larger neighbours, then their smaller ones, to the smallest card that they know."""
    both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    known = both.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
    larger = both.where("low < high").join(known, "low").select(F.col("least").alias("low"), "high").distinct()
    known = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(known, "high").where("least < low").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return smaller.unionByName(known.select(F.col("least").alias("low"), "high")).distinct()


def card_groups(txns: DataFrame) -> DataFrame:
    """(pan, group_pan, cards) for every card that is linked to another one, directly or over others.

    ``group_pan`` is the smallest card of the group, and ``cards`` their number.
    Rounds go on until no link changes; their number grows with the logarithm
    of the longest chain.  Each is written to the shared checkpoint folder.
    """
    mark = (F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)")))
    links = materialize(account_links(txns), "card-links")
    before, now = None, links.agg(*mark).first()
    while now != before:
        following = materialize(_relinked(links), "card-links")
        remove_materialized(links)
        links, before, now = following, now, following.agg(*mark).first()
    sizes = links.groupBy("low").agg((F.count("*") + 1).alias("cards"))
    members = links.unionByName(sizes.select("low", F.col("low").alias("high")))
    return members.join(sizes, "low").select(F.col("high").alias("pan"), F.col("low").alias("group_pan"), "cards")


def linked_cards_index(txns: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Totals per group of linked cards and window; a card without links is a group of its own.

    Sums the card index, so a hot card brings one row per window to the join.
    """
    grouped = card_index(txns, spec).join(card_groups(txns), "pan", "left")
    return (
        grouped.groupBy(F.coalesce("group_pan", "pan").alias("group_pan"), "window_start", "window_end")
        .agg(
            F.coalesce(F.max("cards"), F.lit(1)).cast("bigint").alias("cards"),
            F.sum("txn_amount").cast(TOTAL_TYPE).alias("txn_amount"),
            F.sum("txn_count").alias("txn_count"),
        )
    )
