"""Number the rows of a stream in batches per window, many tasks to a window.

Every micro-batch is sorted by range, so a window that a burst fills is spread
over tasks. From one micro-batch to the next go only a counter per open window,
the rows of its unfinished batch (always fewer than a batch) and the latest
time seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.operators.batching import ARRIVAL, tumbling_window_start
from streamland.operators.ordering import rank_within_groups
from streamland.streaming.writes import carried, carry, overwrite_batch

ROWS = "topic STRING, part_no INT, msg_offset BIGINT, msg_time TIMESTAMP"
# The row without a window holds the latest time seen, in microseconds.
COUNTERS = "window_start TIMESTAMP, numbered BIGINT"


def number_rows(
    rows: DataFrame,
    counted: str,
    batch_id: int,
    path: str,
    state_path: str,
    n: int = 100,
    window_seconds: int = 10,
    delay_seconds: int = 60,
) -> None:
    """Number a micro-batch of message positions and write the batches that are full or whose window has ended.

    Rows where the boolean column ``counted`` is false only tell the time.

    A window ends when a message ``delay_seconds`` beyond its end has been
    read. Its last batch is then written, in the same micro-batch. Rows that
    arrive later are written as late, without a number. Writes the columns of
    ``rows`` with window_start, seq_in_window, batch_no and kind ('batched' or
    'late'). Rows without a time belong to no window and are left out.
    """
    spark = rows.sparkSession
    pending = carried(spark, f"{state_path}/pending", batch_id, ROWS)
    counters = carried(spark, f"{state_path}/counters", batch_id, COUNTERS)
    before = counters.where("window_start IS NULL").agg(F.max("numbered")).first()[0]
    latest = rows.agg(F.max(F.unix_micros("msg_time"))).first()[0]
    after = max((at for at in (before, latest) if at is not None), default=None)

    def ended(clock: int | None):
        end = F.unix_micros("window_start") + (window_seconds + delay_seconds) * 1_000_000
        return F.lit(False) if clock is None else end <= clock

    width = f"{window_seconds} seconds"
    rows = rows.where(F.col(counted) & F.col("msg_time").isNotNull()).drop(counted)
    rows = rows.withColumn("window_start", tumbling_window_start(F.col("msg_time"), width))
    pending = pending.withColumn("window_start", tumbling_window_start(F.col("msg_time"), width))
    late = rows.where(ended(before)).select(
        "*", F.lit(None).cast("int").alias("seq_in_window"), F.lit(None).cast("int").alias("batch_no"), F.lit("late").alias("kind")
    )
    ranked = rank_within_groups(
        rows.where(~ended(before)).unionByName(pending), ["window_start"], ARRIVAL, "rank", "size",
        counters.where("window_start IS NOT NULL"),
    ).persist()
    try:
        first = F.coalesce("numbered", F.lit(0))
        ready = F.when(ended(after), F.col("size")).otherwise(F.col("size") - F.col("size") % n)
        sequence = (first + F.col("rank")).cast("int")
        done = ranked.where(F.col("rank") < ready).select(
            *rows.columns, sequence.alias("seq_in_window"), F.floor(sequence / n).cast("int").alias("batch_no"), F.lit("batched").alias("kind")
        )
        overwrite_batch(done.unionByName(late), path, batch_id)
        carry(ranked.where(F.col("rank") >= ready).select("topic", "part_no", "msg_offset", "msg_time"), f"{state_path}/pending", batch_id)
        now = ranked.groupBy("window_start").agg(F.max(first + ready).alias("numbered"))
        kept = counters.where("window_start IS NOT NULL").unionByName(now).where(~ended(after))
        clock = spark.createDataFrame([(None, after)], COUNTERS)
        kept = kept.groupBy("window_start").agg(F.max("numbered").alias("numbered")).unionByName(clock)
        carry(kept, f"{state_path}/counters", batch_id)
    finally:
        ranked.unpersist()
