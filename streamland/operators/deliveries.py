"""Activity events, each once, from messages that may deliver them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.functions.times import utc_date_of_millis
from streamland.operators.activity import ATTRIBUTES, arrival_order, distinct_activity

EVENT = ("uuid", *ATTRIBUTES, "rectime")


def delivered_events(activity: DataFrame) -> DataFrame:
    """One row per event: its first delivery, its fields, ``deliveries`` and ``event_day``.

    Messages with equal fields, nulls included, deliver one event. Without
    ``rectime`` nothing tells a repeat from a new event, so each such message
    counts as its own. Deliveries are counted inside each task first, so an
    event sent millions of times is no large group.
    """
    alone = F.when(F.col("rectime").isNull(), F.struct("source", "part_no", "msg_offset"))
    messages = distinct_activity(activity.drop("topic"))
    events = messages.groupBy(*EVENT, alone.alias("_alone")).agg(
        F.min(arrival_order()).alias("_first"), F.count(F.lit(1)).alias("deliveries")
    )
    return events.select(
        *[F.col(f"_first.{c}").alias(c) for c in ("source", "part_no", "msg_offset", "msg_time")],
        *EVENT,
        "deliveries",
        utc_date_of_millis(F.col("rectime")).alias("event_day"),
    )
