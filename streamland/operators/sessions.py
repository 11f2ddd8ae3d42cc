"""Sessions of use: each user's events cut where they pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MS = 30 * 60 * 1000


def activity_sessions(activity: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per session: uuid, start_ms, end_ms, moments and packages.

    A session ends where the next ``rectime`` of the user is more than
    ``pause_ms`` later. ``moments`` counts distinct times and ``packages``
    distinct known ``pkg`` values, so messages may repeat and arrive in any
    order. Messages without ``rectime`` belong to no session.

    Times are first reduced to slots as long as the pause. A slot can't hold a
    pause, so only its first and last time matter afterwards: the busiest user
    sorts 48 rows a day, however many messages they send.
    """
    timed = activity.where(F.col("rectime").isNotNull())
    # Integer division rounds towards zero, so times before 1970 get slots of their own.
    slots = timed.groupBy(
        "uuid", (F.col("rectime") < 0).alias("_early"), F.expr(f"rectime div {pause_ms}").alias("_slot")
    ).agg(
        F.min("rectime").alias("_first"),
        F.max("rectime").alias("_last"),
        F.count_distinct("rectime").alias("_moments"),
        F.collect_set("pkg").alias("_packages"),
    )
    in_order = Window.partitionBy("uuid").orderBy("_first")
    # Times at both ends of BIGINT are further apart than a BIGINT can say.
    pause = F.try_subtract("_first", F.lag("_last").over(in_order))
    opens = F.coalesce(pause > pause_ms, F.lit(True))
    numbered = slots.withColumn("_opens", opens.cast("bigint")).withColumn(
        "_session", F.sum("_opens").over(in_order)
    )
    return numbered.groupBy("uuid", "_session").agg(
        F.min("_first").alias("start_ms"),
        F.max("_last").alias("end_ms"),
        F.sum("_moments").alias("moments"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_packages")))).cast("bigint").alias("packages"),
    ).drop("_session")
