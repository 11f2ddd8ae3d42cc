"""Per-user profiles: aggregate activity, merge with stored rows, upsert.

A profile is keyed by ``rowkey`` = md5 hex of the exact uuid text and holds
the latest non-null attributes, a registration time and the set of active
days. Stored attributes are replaced by the new ones; the stored
registration time wins when present; day sets are united.

Aggregates are grouped by ``uuid`` and hashed afterwards: the hash is then
computed once per user instead of once per message, and the partial
(map-side) aggregation collapses a hot device to one row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamland.functions.lists import join_set, list_members
from streamland.functions.times import utc_date
from streamland.operators.activity import (
    ATTRIBUTES,
    arrival_order,
    latest_non_null,
    with_event_day,
)
from streamland.sources.profiles import PROFILE_FIELDS

PROFILE_COLUMNS = ("rowkey",) + PROFILE_FIELDS


def aggregate_activity(activity: DataFrame) -> DataFrame:
    """One row per uuid: latest attributes, first rectime and the day set.

    Columns: rowkey, uuid, pkg, channel, bdModel, first_seen (BIGINT),
    day_set (ARRAY<STRING>, unsorted).
    """
    order = arrival_order()
    agg = with_event_day(activity).groupBy("uuid").agg(
        *[latest_non_null(a, order).alias(a) for a in ATTRIBUTES],
        F.min("rectime").alias("first_seen"),
        F.collect_set("day").alias("day_set"),
    )
    return agg.select(F.md5(F.col("uuid")).alias("rowkey"), "uuid", *ATTRIBUTES, "first_seen", "day_set")


def profile_aggregate(activity: DataFrame) -> DataFrame:
    """Aggregate with the day set sorted and comma-joined as ``days``."""
    agg = aggregate_activity(activity)
    return agg.select(
        "rowkey", "uuid", *ATTRIBUTES, "first_seen", join_set(F.col("day_set")).alias("days")
    )


def _merged_columns(new: str, stored: str) -> list[Column]:
    """Profile fields of a merged row from aggregate ``new`` and stored ``stored``."""
    return [
        F.col(f"{new}.uuid").alias("uuid"),
        *[F.col(f"{new}.{a}").alias(a) for a in ATTRIBUTES],
        F.coalesce(
            F.col(f"{stored}.registerTime"), F.col(f"{new}.first_seen").cast("string")
        ).alias("registerTime"),
        join_set(
            F.concat(F.col(f"{new}.day_set"), list_members(F.col(f"{stored}.activeDates")))
        ).alias("activeDates"),
    ]


def merge_profiles(agg: DataFrame, stored_flat: DataFrame) -> DataFrame:
    """Changed rows only: each aggregated user merged with its stored row.

    A left join on rowkey; both sides grow with users, so Spark plans a
    sort-merge join on unique keys (no broadcast, no skew).
    """
    stored = stored_flat.select("rowkey", "registerTime", "activeDates").alias("s")
    joined = agg.alias("n").join(stored, F.col("n.rowkey") == F.col("s.rowkey"), "left")
    return joined.select(F.col("n.rowkey").alias("rowkey"), *_merged_columns("n", "s"))


def upserted_profiles(agg: DataFrame, stored_flat: DataFrame) -> DataFrame:
    """The whole table after the upsert, in one full outer join.

    Rows with activity are merged; stored rows without activity are kept
    exactly as stored. Equivalent to anti-joining the stored table with the
    changes and adding the changes, with one shuffle of the stored table
    instead of two.
    """
    joined = agg.alias("n").join(
        stored_flat.alias("s"), F.col("n.rowkey") == F.col("s.rowkey"), "full_outer"
    )
    touched = F.col("n.rowkey").isNotNull()
    merged = dict(zip(PROFILE_FIELDS, _merged_columns("n", "s")))
    return joined.select(
        F.coalesce(F.col("n.rowkey"), F.col("s.rowkey")).alias("rowkey"),
        *[
            F.when(touched, merged[f]).otherwise(F.col(f"s.{f}")).alias(f)
            for f in PROFILE_FIELDS
        ],
    )


def replay_daily(activity: DataFrame, stored_flat: DataFrame) -> DataFrame:
    """The table after merging each UTC day of ``msg_time`` in turn.

    Day-by-day upserts reduce to one aggregation, so the replay is a single
    job, not one job per day:

    * attributes come from the user's last day with messages (a day whose
      messages carry no value of an attribute sets it to null);
    * the registration time is the stored one, else the minimum rectime of
      the first day that has any rectime;
    * active days are the union over all days and the stored members.
    """
    order = arrival_order()
    act = with_event_day(activity).withColumn("msg_day", utc_date(F.col("msg_time")))
    agg = act.groupBy("uuid").agg(
        *[
            F.max_by(F.col(a), F.struct("msg_day", F.col(a).isNotNull(), order)).alias(a)
            for a in ATTRIBUTES
        ],
        F.min(F.when(F.col("rectime").isNotNull(), F.struct("msg_day", "rectime")))[
            "rectime"
        ].alias("first_seen"),
        F.collect_set("day").alias("day_set"),
    )
    agg = agg.select(F.md5(F.col("uuid")).alias("rowkey"), "uuid", *ATTRIBUTES, "first_seen", "day_set")
    return upserted_profiles(agg, stored_flat)


def daily_changes(activity: DataFrame, stored_flat: DataFrame) -> DataFrame:
    """Per UTC day of arrival: profiles the daily merge creates, changes, leaves equal.

    Each user is first reduced to one row per day with messages; a window
    over those few rows per user (ordered by day) rebuilds the state after
    every day, and the state before it is the previous row, or the stored row
    on the user's first day. A hot device adds rows only per day, not per
    message.
    """
    order = arrival_order()
    act = with_event_day(activity).withColumn("msg_day", utc_date(F.col("msg_time")))
    per_day = act.groupBy("uuid", "msg_day").agg(
        *[latest_non_null(a, order).alias(a) for a in ATTRIBUTES],
        F.min("rectime").alias("day_min"),
        F.collect_set("day").alias("day_set"),
    ).withColumn("rowkey", F.md5(F.col("uuid")))
    stored = stored_flat.select(
        "rowkey",
        F.lit(True).alias("s_exists"),
        *[F.col(f).alias(f"s_{f}") for f in PROFILE_FIELDS],
    )
    j = per_day.join(stored, "rowkey", "left")
    upto = Window.partitionBy("rowkey").orderBy("msg_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_day = Window.partitionBy("rowkey").orderBy("msg_day")
    state = j.select(
        "rowkey",
        "msg_day",
        F.coalesce(F.col("s_exists"), F.lit(False)).alias("s_exists"),
        *[F.col(f"s_{f}") for f in PROFILE_FIELDS],
        F.col("uuid"),
        *[F.col(a) for a in ATTRIBUTES],
        F.coalesce(
            F.col("s_registerTime"),
            F.first("day_min", ignorenulls=True).over(upto).cast("string"),
        ).alias("registerTime"),
        join_set(
            F.concat(
                F.flatten(F.collect_list("day_set").over(upto)),
                list_members(F.col("s_activeDates")),
            )
        ).alias("activeDates"),
        F.row_number().over(by_day).alias("_n"),
    )
    prev = {f: F.lag(F.col(f)).over(by_day) for f in PROFILE_FIELDS}
    first = F.col("_n") == 1
    before = {f: F.when(first, F.col(f"s_{f}")).otherwise(prev[f]) for f in PROFILE_FIELDS}
    existed = F.when(first, F.col("s_exists")).otherwise(F.lit(True))
    differs = F.lit(False)
    for f in PROFILE_FIELDS:
        differs = differs | ~F.col(f).eqNullSafe(before[f])
    flagged = state.select(
        "msg_day", existed.alias("existed"), differs.alias("differs")
    )
    return flagged.groupBy(F.col("msg_day").alias("day")).agg(
        F.count_if(~F.col("existed")).alias("created"),
        F.count_if(F.col("existed") & F.col("differs")).alias("changed"),
        F.count_if(F.col("existed") & ~F.col("differs")).alias("unchanged"),
    )
