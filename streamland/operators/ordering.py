"""Positions in a total order without a single-partition window.

``row_number()`` over an unpartitioned window - or over a window whose one
partition holds a third of the data - runs in one task. These operators
number rows with a range-partitioned sort instead: every task sorts one key
range, a small per-partition count table turns local positions into global
ones, and a rank inside a group is its global position minus the group's
first position. The sorted rows are checkpointed to the shared checkpoint
folder first, so the counting job and the numbering job see the same
partitions even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamland.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "idx") -> DataFrame:
    """Add ``index_col``: 0-based position of each row in ``order``.

    ``order`` must be a total order (unique over the rows) for the result to
    be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    staged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    # One row per partition: bounded by the partition count, not the data.
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_base") + local)
        .drop("_base", "_pos")
    )


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    size_col: str | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_col``: 0-based position of each row inside its group, by ``order``.

    Same result as ``row_number() over (partition by group order by order) - 1``,
    but a hot group is spread over many tasks. The first position of each
    group is found per (partition, group) - a table no larger than the number
    of partitions plus groups - and joined back on (partition, group), so even
    that join has no hot key.

    ``size_col`` adds the number of rows of the group, and ``facts`` the other
    columns of a table with at most one row per group (null without one). Both
    travel with the first positions.
    """
    indexed = with_global_index(df, [*group, *order], "_idx")
    per_part = indexed.groupBy("_pid", *group).agg(F.min("_idx").alias("_pfirst"), F.count(F.lit(1)).alias("_rows"))
    sizes = [F.sum("_rows").alias(size_col)] if size_col else []
    first = per_part.groupBy(*group).agg(F.min("_pfirst").alias("_first"), *sizes)
    if facts is not None:
        first = join_null_safe(first, facts, list(group), "left")
    per_part = join_null_safe(per_part, first, list(group)).drop("_pfirst", "_rows")
    out = join_null_safe(indexed, per_part, ["_pid", *group])
    return out.withColumn(rank_col, F.col("_idx") - F.col("_first")).drop("_idx", "_first", "_pid")


def with_next(df: DataFrame, key: str, value_cols: Sequence[str], suffix: str = "_next") -> DataFrame:
    """Add the values of the next row in ``key`` order (null for the last row).

    An equi-join of each row's position with the position after it: both
    sides are spread evenly by position.
    """
    indexed = with_global_index(df, [key], "_idx").drop("_pid")
    nxt = indexed.select(
        (F.col("_idx") - 1).alias("_idx"), *[F.col(c).alias(c + suffix) for c in value_cols]
    )
    return indexed.join(nxt, "_idx", "left").drop("_idx")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keys appear once in the result."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
