"""Activity messages: decode, reject, union and order.

An activity message is a JSON object ``{"uuid", "pkg", "channel",
"bdModel", "rectime"}``. The profiler reads two topics of them; ``source``
tells them apart (0 for the main topic, 1 for the mirrored one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamland.functions.json import int_value, object_fields, string_value
from streamland.functions.times import utc_day_of_millis
from streamland.operators.barrier import computed_once

ATTRIBUTES = ("pkg", "channel", "bdModel")
ACTIVITY_COLUMNS = (
    "source",
    "topic",
    "part_no",
    "msg_offset",
    "msg_time",
    "uuid",
    "pkg",
    "channel",
    "bdModel",
    "rectime",
)


def decode_activity(raw: DataFrame, source: int = 0) -> DataFrame:
    """Type every message: string attributes, BIGINT ``rectime``, a status.

    ``status`` is null for a usable message, else the first reason it is not:
    'null value', 'malformed' (not a JSON object) or 'no uuid'. Text is kept
    exactly as sent: no trimming or case folding.
    """
    parsed = raw.select(
        F.lit(source).cast("int").alias("source"),
        "topic",
        "part_no",
        "msg_offset",
        "msg_time",
        F.col("value").isNull().alias("_null"),
        object_fields(F.col("value"), ("uuid", *ATTRIBUTES, "rectime")).alias("_j"),
    )
    j = F.col("_j")
    typed = parsed.select(
        "source",
        "topic",
        "part_no",
        "msg_offset",
        "msg_time",
        "_null",
        j.isNull().alias("_malformed"),
        string_value(j["uuid"]).alias("uuid"),
        *[string_value(j[a]).alias(a) for a in ATTRIBUTES],
        int_value(j["rectime"], "bigint").alias("rectime"),
    )
    status = (
        F.when(F.col("_null"), "null value")
        .when(F.col("_malformed"), "malformed")
        .when(F.col("uuid").isNull(), "no uuid")
    )
    return computed_once(typed.withColumn("status", status).drop("_null", "_malformed"))


def usable(decoded: DataFrame) -> DataFrame:
    """Messages the profiler can use, without the status column."""
    return decoded.where(F.col("status").isNull()).select(*ACTIVITY_COLUMNS)


def activity_from_topics(main: DataFrame, mirror: DataFrame) -> DataFrame:
    """Usable messages of both topics in one frame, repeats between them kept.

    Copies inside one dump are *not* removed here: operators that only take
    latest values, minima or sets are unaffected by exact copies, and skipping
    the de-duplication saves a shuffle of every message. Counting operators
    call ``distinct_activity`` first.
    """
    return usable(decode_activity(main, 0)).unionByName(usable(decode_activity(mirror, 1)))


def distinct_activity(activity: DataFrame) -> DataFrame:
    """One row per (source, message); exact copies in a dump collapse."""
    return activity.distinct()


def arrival_order() -> Column:
    """The order messages arrived in: (msg_time, source, part_no, msg_offset)."""
    return F.struct("msg_time", "source", "part_no", "msg_offset")


def with_event_day(activity: DataFrame) -> DataFrame:
    """Add ``day``: UTC 'yyyy-MM-dd' of ``rectime`` (null without rectime)."""
    return activity.withColumn("day", utc_day_of_millis(F.col("rectime")))


def latest_non_null(c: str, order: Column) -> Column:
    """Aggregate: value of ``c`` in the last row, by ``order``, where it is not null.

    Rows with a null value get a null ordering, which ``max_by`` skips, so
    each attribute is resolved independently.
    """
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))
