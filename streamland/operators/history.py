"""Versions of each key's attributes over time, carried forward message by message.

A window function per key would put a busy key into one task. Here the rows are
numbered in order and cut into blocks of ``BLOCK_ROWS``, so such a key spans many
blocks. Each block carries values forward on its own, and a small table with one
row per block and key hands on what the blocks before knew. Only rows at which a
block's own values change meet that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamland.operators.ordering import rank_within_groups, with_global_index

BLOCK_ROWS = 50_000


def attribute_history(
    rows: DataFrame,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
    time_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per version of a key's attributes.

    After each row a key's state is the last non-null value of each attribute
    so far. A version starts at the key's first row and wherever the state
    changes. ``order`` is the order of a key's rows; copies of a row change
    nothing. Returns the key, version (from 1), the attributes, valid_from
    (``time_col`` of the version's first row) and valid_to (that of the next
    version; null for the last). Rows without a key are left out.
    """
    used = list(dict.fromkeys([key, *order, time_col, *attributes]))
    indexed = with_global_index(rows.where(F.col(key).isNotNull()).select(*used), [key, *order], "_idx")
    indexed = indexed.withColumn("_block", F.floor(F.col("_idx") / F.lit(block_rows)))

    parts = indexed.groupBy("_block", key).agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("_idx"))).alias(f"_known_{a}") for a in attributes]
    )
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = parts.select(
        "_block",
        key,
        F.struct(*[F.last(f"_known_{a}", ignorenulls=True).over(earlier).alias(a) for a in attributes]).alias("_before"),
        (F.count(F.lit(1)).over(earlier) > 0).alias("_continued"),
    )

    inside = Window.partitionBy("_block", key).orderBy("_idx")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    own = F.struct(*[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in attributes])
    stated = indexed.select("_block", "_idx", key, F.col(time_col).alias("valid_from"), own.alias("_own"))
    changes = stated.withColumn("_last", F.lag("_own").over(inside)).where(~F.col("_own").eqNullSafe(F.col("_last")))

    # Between two changes of a block's own values the state stays as it is, whatever was handed on.
    def state(values: str) -> Column:
        return F.struct(*[F.coalesce(F.col(f"{values}.{a}"), F.col(f"_before.{a}")).alias(a) for a in attributes])

    previous = F.when(F.col("_last").isNotNull(), state("_last")).when(F.col("_continued"), F.col("_before"))
    carried = changes.join(handed_on, ["_block", key]).withColumn("_state", state("_own"))
    starts = carried.where(~F.col("_state").eqNullSafe(previous))

    versions = rank_within_groups(starts.select(key, F.col("_idx").alias("_at"), "valid_from", "_state"), [key], ["_at"], "_rank")
    following = versions.select(key, (F.col("_rank") - 1).alias("_rank"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [key, "_rank"], "left").select(
        key, (F.col("_rank") + 1).alias("version"), "_state.*", "valid_from", "valid_to"
    )
