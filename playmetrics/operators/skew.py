"""Equi-joins that split hot keys of the large side.

When one key holds a large share of the rows (a hit track, a heavy account),
a plain shuffle join sends all its rows to one task. ``salted_join`` spreads each
hot key's rows over ``salts`` partitions by a hash of the row, while the other
side's rows for that key are copied once per salt. Other keys join as usual.
Null keys, which outer joins keep, are spread in the same way.

A key is hot when it holds at least ``hot_share`` of the rows, so at most about
``1 / hot_share`` keys can be hot: the list sent back to the driver and
into the plan is bounded whatever the data size. Hot keys come from frequent-items
summaries, which one pass fills for any number of key columns without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def hot_keys(df: DataFrame, *keys: str, hot_share: float = HOT_SHARE) -> dict[str, list]:
    """For each column of ``keys`` the non-null values holding at least ``hot_share`` of the rows.

    Reads ``df`` once. No hot value is missed; one just below the bound may be listed too, as
    the summaries overestimate counts by up to a twentieth of it.
    """
    tracked = 1 << math.ceil(math.log2(40 / hot_share))
    summaries = [F.expr(f"approx_top_k(`{key}`, {math.ceil(2 / hot_share)}, {tracked})").alias(key) for key in keys]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *summaries).first()
    return {key: [x["item"] for x in row[key] if x["item"] is not None and x["count"] >= hot_share * row["_rows"]]
            for key in keys}


def salted_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot_share: float = HOT_SHARE, salts: int = SALTS, hot: list | None = None) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` split ``salts`` ways.

    ``hot`` may name the hot keys up front (for instance found together with those
    of another join), saving the extra pass.
    """
    if hot is None:
        hot = hot_keys(large, key, hot_share=hot_share)[key]
    if not hot and how == "inner":
        return large.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    # Rows without a key match nothing, but an outer join keeps them: they are spread as well.
    spread = is_hot | F.col(key).isNull()
    salted_large = large.withColumn("_salt", F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(0))
    zero = F.lit(0).cast("long")
    copies = F.when(is_hot, F.sequence(zero, F.lit(salts - 1).cast("long"))).otherwise(F.array(zero))
    salted_small = small.withColumn("_salt", F.explode(copies))
    return salted_large.join(salted_small, [key, "_salt"], how).drop("_salt")
