"""Drop copies of topic messages on a stream, remembering ranges of offsets.

Offsets of a topic partition arrive nearly without gaps, so what a stream has
read is a few ranges however many messages there were. The ranges are carried
from one micro-batch to the next as a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamland.sources.topics import MESSAGE_KEY
from streamland.streaming.writes import carried, carry

RANGES = "topic STRING, part_no INT, first BIGINT, last BIGINT"
BLOCK = 10_000
_PARTITION = ["topic", "part_no"]


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that touch. Given ranges must not overlap.

    A range adds one at its start and takes it away behind its end. Where two
    touch these cancel out, so only the ends of the joined ranges are sorted.
    """
    edges = ranges.select(*_PARTITION, F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")),
    )))
    left = edges.groupBy(*_PARTITION, "at").agg(F.sum("change").alias("change")).where("change != 0")
    behind = F.lead("at").over(Window.partitionBy(*_PARTITION).orderBy("at"))
    return left.select(*_PARTITION, F.col("at").alias("first"), (behind - 1).alias("last"), "change").where("change > 0").drop("change")


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages outside the ranges.

    Only ranges between the lowest and highest offset of ``messages`` matter,
    which are few or none while a topic is read in order. They are cut into
    blocks of offsets, so that a busy topic partition is compared in many tasks.
    """
    extent = messages.groupBy(*_PARTITION).agg(F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"))
    near = ranges.join(extent, _PARTITION).where("first <= high AND last >= low")
    blocks = f"explode(sequence(greatest(first, low) div {BLOCK}, least(last, high) div {BLOCK})) AS block"
    near = near.selectExpr(*_PARTITION, "first", "last", blocks)
    positions = messages.select(*MESSAGE_KEY).withColumn("block", F.expr(f"msg_offset div {BLOCK}"))
    copies = positions.join(near, [*_PARTITION, "block"]).where("msg_offset BETWEEN first AND last")
    copies = copies.select(*MESSAGE_KEY).distinct()
    # Most micro-batches hold no copies; their texts need not be shuffled.
    return messages if copies.isEmpty() else messages.join(copies, list(MESSAGE_KEY), "left_anti").select(messages.columns)


def new_messages(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """Messages of a micro-batch that no earlier one had, each once; remembers them for the next.

    The result is persisted. A replayed micro-batch starts from the same
    ranges and gets the same messages.
    """
    ranges = carried(batch.sparkSession, seen_path, batch_id, RANGES)
    every = batch.distinct().persist()
    new = unseen(every, ranges).persist()
    positions = new.select(*_PARTITION, F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last")).distinct()
    carry(merged_ranges(ranges.unionByName(positions)), seen_path, batch_id)
    if new is not every:
        every.unpersist()
    return new
