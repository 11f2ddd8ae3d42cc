"""Which rows reached a running job after their window had been flushed.

Lateness follows from the order of arrival alone: a row's clock is the
largest event time among rows that arrived before it. So the result does not
depend on how a stream was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamland.operators.batching import WINDOW

DELAY_SECONDS = 60


def with_clock(arrivals: DataFrame, arrived: str, block: Column, time_col: str = "msg_time") -> DataFrame:
    """Add ``clock``: the largest ``time_col`` among rows with a smaller ``arrived``.

    ``block`` is a coarser step of ``arrived`` in the same order, such as its
    day. The running maximum is taken inside each block, and over one row per
    block, so no task sees the whole history. The first rows, and rows whose
    ``arrived`` is null, have no clock.
    """
    known = arrivals.where(F.col(arrived).isNotNull())
    steps = known.groupBy(F.col(arrived).alias("_at"), block.alias("_block")).agg(F.max(time_col).alias("_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("_block").agg(F.max("_max").alias("_max")).select(
        "_block", F.max("_max").over(earlier).alias("_earlier")
    )
    inside = Window.partitionBy("_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    clocks = steps.withColumn("_inside", F.max("_max").over(inside)).join(blocks, "_block").select(
        "_at", F.greatest("_inside", "_earlier").alias("clock")
    )
    return arrivals.join(clocks, F.col(arrived) == F.col("_at"), "left").drop("_at")


def late_per_window(
    clocked: DataFrame, width: str = WINDOW, delay_seconds: int = DELAY_SECONDS, time_col: str = "msg_time"
) -> DataFrame:
    """Windows that got late rows: all rows, late rows and the longest overrun.

    A row is late when its ``clock`` is ``delay_seconds`` or more past the end
    of its window. ``max_overrun_ms`` is the largest distance from window end
    to clock among late rows, in whole milliseconds.
    """
    w = F.window(time_col, width)
    past_end = F.unix_micros("clock") - F.unix_micros("_window.end")
    rows = clocked.withColumn("_window", w).select(F.col("_window.start").alias("window_start"), past_end.alias("_past"))
    late = F.col("_past") >= F.lit(delay_seconds * 1_000_000)
    return (
        rows.groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("envelopes"),
            F.count_if(late).alias("late"),
            F.floor(F.max("_past") / F.lit(1000)).cast("bigint").alias("max_overrun_ms"),
        )
        .where(F.col("late") > 0)
    )
