"""Count-or-time batching of a table: tumbling windows cut into batches of ``n``.

The router collects envelopes into epoch-aligned tumbling windows and fires
a batch every ``n`` rows; the remainder fires when the window ends. On a
table this is: rank rows inside their window (and optional keys) by arrival
order, ``batch_no = rank div n``. Counting is per window and key, never
shared between windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamland.operators.ordering import rank_within_groups

BATCH_ROWS = 100
WINDOW = "10 seconds"
ARRIVAL = ("msg_time", "part_no", "msg_offset", "topic")


def tumbling_window_start(ts: Column, width: str = WINDOW) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    return F.window(ts, width).start


def count_batches(
    df: DataFrame,
    n: int = BATCH_ROWS,
    width: str = WINDOW,
    keys: Sequence[str] = (),
    order: Sequence[str] = ARRIVAL,
    time_col: str = "msg_time",
) -> DataFrame:
    """Add ``window_start``, ``seq_in_window`` (0-based) and ``batch_no``.

    Ranking uses a range-partitioned sort, so a burst that fills one window
    with a large share of all rows is still spread over many tasks.
    """
    w = df.withColumn("window_start", tumbling_window_start(F.col(time_col), width))
    ranked = rank_within_groups(w, [*keys, "window_start"], list(order), "seq_in_window")
    return ranked.withColumn("batch_no", F.floor(F.col("seq_in_window") / F.lit(n)).cast("int"))


def batch_summary(batched: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per batch: rows and the position of its first row."""
    # min_by over numbers keeps fixed-width buffers, so this plans as a hash
    # aggregate rather than a sort of every row.
    return batched.groupBy(*keys, "window_start", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.min_by("part_no", "seq_in_window").alias("first_part_no"),
        F.min_by("msg_offset", "seq_in_window").alias("first_msg_offset"),
    )


def collect_batches(batched: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """One row per batch with ``items``: its rows as structs, in arrival order.

    A batch holds at most ``n`` rows, so each list is bounded.
    """
    items = F.array_sort(F.collect_list(F.struct("seq_in_window", *item_cols)))
    out = batched.groupBy("window_start", "batch_no").agg(items.alias("_items"))
    return out.select(
        "window_start",
        "batch_no",
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in item_cols])).alias("items"),
    )
