"""Intermediate tables of the corpus operators, and row handling they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwindows.session import materialize, remove_materialized


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read from there.

    Later steps read the written columns instead of computing them again, and
    a lost executor costs no more than the tasks that it was running.
    """
    return materialize(df, name)


def discard(table: DataFrame) -> None:
    """Remove a table that :func:`stored` wrote, once nothing reads it any more."""
    remove_materialized(table)


def first_row() -> Column:
    """Aggregate: the row that stays of a group, as (no_id, id, number): smallest ``id``, nulls last, then ``number``."""
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number"))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")
