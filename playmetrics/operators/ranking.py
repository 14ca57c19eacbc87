"""Ranking, top-k and arg-max helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_cols: Sequence[str], order_col: str, k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``order_col`` descending within each partition and keep rank <= k.

    Ties share a rank and leave gaps (SQL ``rank()``), so a group can keep more
    than ``k`` rows. Null partition values form their own group. Filtering
    directly on the rank lets Spark insert a partial per-partition top-k
    (``WindowGroupLimit``) before the shuffle, so a huge group never reaches one
    task whole.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_by_count(count: str | Column, value: str | Column) -> Column:
    """Aggregate giving the struct ``(-count, value)`` of the most frequent value.

    The minimum of the struct holds the highest count; ties go to the smallest
    value, compared by code point. Read the winner with ``.value`` and its
    count with ``-.neg_count``.
    """
    count = F.col(count) if isinstance(count, str) else count
    value = F.col(value) if isinstance(value, str) else value
    return F.min(F.struct((-count).alias("neg_count"), value.alias("value")))


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: Sequence[bool]) -> DataFrame:
    """Sort by ``cols``; ascending keys put nulls last, descending keys too."""
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()
             for c, asc in zip(cols, ascending)]
    return df.orderBy(*order)


def first_per_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    ascending: Sequence[bool]) -> DataFrame:
    """The first row of each group in the given order (ties broken by the order only).

    Unlike ``dropDuplicates`` this honours the order. Filtering on
    ``row_number() == 1`` lets Spark keep a partial top-1 per partition before
    the shuffle.
    """
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last()
             for c, asc in zip(cols, ascending)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
