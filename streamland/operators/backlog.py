"""Times at which a reader was behind, from when each message came and was read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamland.operators.ordering import join_null_safe
from streamland.session import checkpoint_dir

GRACE_SECONDS = 60


def running_total(df: DataFrame, keys: Sequence[str], part: str, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the key's rows up to this one, in ``order``.

    ``part`` cuts each key's rows into consecutive parts. Only a part is
    sorted in one task; what came before it is added from one row per part.
    """
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    up_to_here = Window.partitionBy(*keys, part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    parts = df.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    local = df.withColumn("_local", F.sum(value).over(up_to_here))
    joined = join_null_safe(local, parts, [*keys, part])
    return joined.withColumn(total, F.col("_before") + F.col("_local")).drop("_before", "_local")


def backlog_incidents(reads: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """One row per topic partition and unbroken time with overdue messages.

    ``reads`` has one row per message: topic, part_no, msg_time and recv_time.
    A message is overdue from ``grace_seconds`` after msg_time until it is
    read. Gives started_at, ended_at, messages (how many were overdue),
    peak_waiting (the most at one instant) and max_wait_ms.
    """
    checkpoint_dir(reads.sparkSession)
    keys = ["topic", "part_no"]
    due = F.col("msg_time") + F.make_dt_interval(secs=F.lit(grace_seconds))
    wait = F.expr("(unix_micros(recv_time) - unix_micros(msg_time)) div 1000")

    def instant(at: Column, opened: int, change: int, wait_ms: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(opened).alias("opened"), F.lit(change).alias("change"), wait_ms.alias("wait_ms"))

    ends = F.array(instant(due, 1, 1, wait), instant(F.col("recv_time"), 0, -1, F.lit(None).cast("bigint")))
    instants = (
        reads.where(F.col("recv_time") > due)
        .select(*keys, F.inline(ends))
        .groupBy(*keys, "at")
        .agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"), F.max("wait_ms").alias("wait_ms"))
        .withColumn("hour", F.expr("unix_seconds(at) div 3600"))
    )
    waiting = running_total(instants, keys, "hour", "at", "change", "waiting")
    # An incident ends at the instant after which nothing is overdue.
    waiting = waiting.withColumn("ends", (F.col("waiting") == 0).cast("int")).checkpoint()
    numbered = running_total(waiting, keys, "hour", "at", "ends", "ended")
    return numbered.groupBy(*keys, (F.col("ended") - F.col("ends")).alias("_incident")).agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.sum("opened").alias("messages"),
        F.max("waiting").alias("peak_waiting"),
        F.max("wait_ms").alias("max_wait_ms"),
    ).drop("_incident")
