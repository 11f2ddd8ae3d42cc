"""Profiler jobs: activity decoding, per-user aggregates and profile merges.

The profiler keeps one profile per user (row key = md5 hex of the uuid):
latest non-null attributes by arrival order, the stored registration time or
else the first event time, and the union of active days. Arrival order is
(msg_time, source, part_no, msg_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.functions.lists import join_set, list_members, merge_lists_all, merge_lists_distinct
from streamland.functions.times import (
    epoch_millis,
    utc_date,
    utc_day_of_millis,
    utc_hour,
    utc_timestamp,
)
from streamland.operators.activity import (
    ACTIVITY_COLUMNS,
    ATTRIBUTES,
    activity_from_topics,
    arrival_order,
    decode_activity,
    distinct_activity,
    latest_non_null,
    with_event_day,
)
from streamland.operators.ordering import with_next
from streamland.operators.history import attribute_history
from streamland.operators.profiles import (
    aggregate_activity,
    daily_changes,
    merge_profiles,
    replay_daily,
    upserted_profiles,
)
from streamland.operators.profiles import profile_aggregate as _profile_aggregate
from streamland.operators.sets import corrected_days, last_changes, rollup_partial_sets
from streamland.operators.sets import set_from_changes as _set_from_changes
from streamland.plans import inputs
from streamland.session import scratch_path
from streamland.sinks.keyed import read_profile_table, save_profile_table, write_profile_table
from streamland.sources.profiles import flatten_profiles
from streamland.sources.topics import read_table

_DIGITS = r"^[0-9]+\z"


# --- decoding -----------------------------------------------------------------


def activity_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every distinct JSON-object message of the main activity topic."""
    d = decode_activity(inputs.topic(spark, tables_dir, inputs.MAIN_ACTIVITY), 0)
    d = d.where(F.col("status").isNull() | (F.col("status") == "no uuid"))
    cols = ["topic", "part_no", "msg_offset", "msg_time", "uuid", *ATTRIBUTES, "rectime"]
    return d.select(*cols).distinct().drop("topic")


def activity_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity messages of both topics the profiler cannot use, with the first reason."""
    d = inputs.decoded_activity(spark, tables_dir).where(F.col("status").isNotNull())
    out = d.select("source", "topic", "part_no", "msg_offset", F.col("status").alias("reason"))
    return out.distinct().drop("topic")


def activity_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable messages of both topics; a message in both appears once per source."""
    act = distinct_activity(inputs.activity(spark, tables_dir))
    return act.select(*[c for c in ACTIVITY_COLUMNS if c != "topic"])


# --- per-user aggregates ----------------------------------------------------------


def profile_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashed uuid: latest attributes, first event time and sorted active days."""
    return _profile_aggregate(inputs.activity(spark, tables_dir))


def latest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uuid: last non-null pkg, channel and bdModel, each on its own."""
    order = arrival_order()
    return inputs.activity(spark, tables_dir).groupBy("uuid").agg(
        *[latest_non_null(a, order).alias(a) for a in ATTRIBUTES]
    )


def profile_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's pkg, channel and bdModel over time, as versions with validity periods.

    Joined on uuid and time, it tells which attributes a past event had.
    """
    order = ("msg_time", "source", "part_no", "msg_offset", "topic")
    return attribute_history(inputs.activity(spark, tables_dir), "uuid", ATTRIBUTES, order, "msg_time")


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uuid: smallest rectime and the number of distinct messages."""
    act = distinct_activity(inputs.activity(spark, tables_dir).select(
        "source", "topic", "part_no", "msg_offset", "uuid", "rectime"))
    return act.groupBy("uuid").agg(
        F.min("rectime").alias("first_seen"), F.count(F.lit(1)).alias("messages")
    )


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uuid: distinct UTC event days, sorted and comma-joined, and their number."""
    act = with_event_day(inputs.activity(spark, tables_dir))
    agg = act.groupBy("uuid").agg(F.collect_set("day").alias("_s"))
    return agg.select("uuid", join_set(F.col("_s")).alias("days"), F.size("_s").cast("int").alias("n_days"))


def active_days_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uuid: union of the per-topic day sets, and how many topics contributed."""
    act = with_event_day(inputs.activity(spark, tables_dir))
    partial = act.groupBy("uuid", "source").agg(F.collect_set("day").alias("_s"))
    return rollup_partial_sets(partial, "uuid", "_s")


# --- stored profiles -------------------------------------------------------------


def stored_profile_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles with the f1 family unpacked into six columns."""
    return inputs.stored_flat(spark, tables_dir)


def profile_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed rows: each active user's aggregate merged with the stored profile."""
    agg = aggregate_activity(inputs.activity(spark, tables_dir))
    return merge_profiles(agg, inputs.stored_flat(spark, tables_dir))


def merged_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table after the merge and upsert, flat, not written."""
    agg = aggregate_activity(inputs.activity(spark, tables_dir))
    return upserted_profiles(agg, inputs.stored_flat(spark, tables_dir))


def build_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the profile upsert into a new table version and read the table back."""
    return run_profiler(
        spark,
        inputs.topic(spark, tables_dir, inputs.MAIN_ACTIVITY),
        inputs.topic(spark, tables_dir, inputs.MIRROR_ACTIVITY),
        inputs.stored_profiles(spark, tables_dir),
        scratch_path(spark, "profiles"),
    )


def run_profiler(
    spark: SparkSession,
    main: DataFrame,
    mirror: DataFrame,
    stored: DataFrame,
    output_path: str,
    output_table: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Profiler entry point: two activity topics and the stored table in, upserted table out.

    ``stored`` is read once when the job starts (the baseline is fixed). The
    upserted table - merged rows plus untouched stored rows - is written as
    a new version at ``output_path`` with the ``rowkey, f1`` layout; the old
    version is never overwritten while it may still be read. Messages
    without a uuid are rejected; days are UTC. With ``output_table`` and
    ``buckets`` the version is saved as a catalog table bucketed by rowkey,
    so the next run's join reads the stored side without shuffling it.
    """
    agg = aggregate_activity(activity_from_topics(main, mirror))
    table = upserted_profiles(agg, flatten_profiles(stored))
    if output_table is not None and buckets > 0:
        save_profile_table(table, output_table, output_path, buckets)
        return flatten_profiles(spark.table(output_table))
    write_profile_table(table, output_path)
    return read_profile_table(spark, output_path)


def run_corrections(
    spark: SparkSession, profiles: DataFrame, changes: DataFrame, output_path: str, unmatched_path: str
) -> DataFrame:
    """Apply a log of added and removed active days to the profile table.

    ``profiles`` is flat, ``changes`` has op_seq, uuid, day and op. The
    corrected table is written as a new version at ``output_path``. Changes of
    users without a profile create none; the last one per uuid and day goes to
    ``unmatched_path``. Applying the log again changes nothing.
    """
    last = last_changes(changes).withColumn("rowkey", F.md5(F.col("uuid")))
    corrections = last.groupBy("rowkey").agg(
        F.collect_set(F.when(F.col("added"), F.col("day"))).alias("added"),
        F.collect_set(F.when(~F.col("added"), F.col("day"))).alias("removed"),
    )
    write_profile_table(corrected_days(profiles, corrections), output_path)
    last.join(profiles.select("rowkey"), "rowkey", "left_anti").write.mode("errorifexists").parquet(unmatched_path)
    return read_profile_table(spark, output_path)


def apply_day_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the active days of the merged profile table by the change log; return the new version."""
    root = scratch_path(spark, "corrected")
    changes = read_table(spark, tables_dir, "active_day_ops")
    profiles = build_user_profiles(spark, tables_dir)
    return run_corrections(spark, profiles, changes, f"{root}/profiles", f"{root}/unmatched")


def dormant_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles that no usable activity touches, as stored."""
    keys = inputs.activity(spark, tables_dir).select("uuid").distinct().select(
        F.md5(F.col("uuid")).alias("rowkey")
    )
    return inputs.stored_flat(spark, tables_dir).join(keys, "rowkey", "left_anti")


def profile_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles that fail validation, with the first failing reason."""
    s = inputs.stored_profiles(spark, tables_dir)
    dates = F.split(F.col("f1.activeDates"), ",")
    valid_member = F.forall(
        dates,
        lambda x: x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & F.try_to_timestamp(x, F.lit("yyyy-MM-dd")).isNotNull(),
    )
    ascending = F.array_sort(F.array_distinct(dates)) == dates
    dates_ok = (F.col("f1.activeDates") == "") | (valid_member & ascending)
    reason = (
        F.when(F.col("f1").isNull(), "no profile")
        .when(
            F.col("f1.uuid").isNull() | (F.col("rowkey") != F.md5(F.col("f1.uuid"))),
            "key mismatch",
        )
        .when(~F.coalesce(F.col("f1.registerTime").rlike(_DIGITS), F.lit(False)), "bad registerTime")
        .when(~F.coalesce(dates_ok, F.lit(False)), "bad activeDates")
    )
    return s.select("rowkey", reason.alias("reason")).where(F.col("reason").isNotNull())


def registration_after_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles registered after the user's first event (the merge keeps them)."""
    s = inputs.stored_profiles(spark, tables_dir).where(
        F.col("f1").isNotNull() & F.col("f1.registerTime").rlike(_DIGITS)
    ).select("rowkey", F.col("f1.registerTime").try_cast("bigint").alias("stored_register"))
    seen = inputs.activity(spark, tables_dir).groupBy("uuid").agg(F.min("rectime").alias("first_seen"))
    seen = seen.select(F.md5(F.col("uuid")).alias("rowkey"), "uuid", "first_seen")
    j = s.join(seen, "rowkey").where(F.col("stored_register") > F.col("first_seen"))
    return j.select(
        "rowkey",
        "uuid",
        "stored_register",
        "first_seen",
        F.try_subtract(F.col("stored_register"), F.col("first_seen")).alias("gap_ms"),
    )


# --- replays and snapshots ---------------------------------------------------------


def profile_daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table after merging each UTC day of arrival in turn."""
    return replay_daily(inputs.activity(spark, tables_dir), inputs.stored_flat(spark, tables_dir))


def daily_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of arrival: profiles created, changed and left unchanged by that day's merge."""
    return daily_changes(inputs.activity(spark, tables_dir), inputs.stored_flat(spark, tables_dir))


PROFILE_SNAPSHOT_CUTOFF = "2024-03-15 00:00:00"


def profile_snapshot_as_of(
    spark: SparkSession, tables_dir: str, cutoff: str = PROFILE_SNAPSHOT_CUTOFF
) -> DataFrame:
    """The profile table as it stood at ``cutoff`` (UTC): only earlier arrivals merged."""
    agg = aggregate_activity(inputs.activity(spark, tables_dir, before=utc_timestamp(cutoff)))
    return upserted_profiles(agg, inputs.stored_flat(spark, tables_dir))


# --- reports over the merged table ---------------------------------------------------


def active_day_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles by number of active days."""
    t = merged_profile_table(spark, tables_dir)
    n = F.size(list_members(F.col("activeDates"))).cast("int")
    return t.groupBy(n.alias("n_days")).agg(F.count(F.lit(1)).alias("users"))


def channel_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles by current channel and package."""
    t = merged_profile_table(spark, tables_dir)
    return t.groupBy("channel", "pkg").agg(F.count(F.lit(1)).alias("users"))


def _register_day(col: str = "registerTime"):
    ms = F.when(F.col(col).rlike(_DIGITS), F.col(col).try_cast("bigint"))
    return utc_day_of_millis(ms).cast("date")


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles by UTC registration day (null for unknown)."""
    t = merged_profile_table(spark, tables_dir)
    return t.groupBy(_register_day().alias("register_day")).agg(F.count(F.lit(1)).alias("users"))


def register_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by registration day and days since registration on which they were active."""
    t = merged_profile_table(spark, tables_dir).where(F.col("registerTime").rlike(_DIGITS))
    t = t.select(_register_day().alias("register_day"), "rowkey", F.explode(list_members(F.col("activeDates"))).alias("d"))
    t = t.withColumn("_d", F.try_to_timestamp(F.col("d"), F.lit("yyyy-MM-dd")).cast("date"))
    t = t.where(F.col("d").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("_d").isNotNull() & F.col("register_day").isNotNull())
    t = t.withColumn("day_offset", F.datediff(F.col("_d"), F.col("register_day")))
    t = t.where(F.col("day_offset") >= 0).select("register_day", "day_offset", "rowkey").distinct()
    return t.groupBy("register_day", "day_offset").agg(F.count(F.lit(1)).alias("users"))


# --- activity reports ------------------------------------------------------------------


def _distinct_with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["source", "topic", "part_no", "msg_offset", "msg_time", "uuid", "rectime"]
    return with_event_day(distinct_activity(inputs.activity(spark, tables_dir).select(*cols)))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: distinct users and messages of both topics."""
    a = _distinct_with_day(spark, tables_dir).where(F.col("day").isNotNull())
    return a.groupBy("day").agg(
        F.count_distinct("uuid").alias("users"), F.count(F.lit(1)).alias("messages")
    )


def approx_daily_active_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC event day: HyperLogLog++ estimate of distinct users (no de-duplication needed)."""
    a = with_event_day(inputs.activity(spark, tables_dir)).where(F.col("day").isNotNull())
    return a.groupBy("day").agg(F.approx_count_distinct("uuid", rsd).alias("users_est"))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per source: exact count and approximate p50/p90/p99 of arrival lag in ms."""
    a = _distinct_with_day(spark, tables_dir).where(F.col("rectime").isNotNull())
    lag = F.try_subtract(epoch_millis(F.col("msg_time")), F.col("rectime"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    out = a.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "source",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


LATE_LAG_MS = 3_600_000


def ingest_lag_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC hour of arrival: messages, with rectime, late ones and max lag."""
    a = _distinct_with_day(spark, tables_dir)
    lag = F.try_subtract(epoch_millis(F.col("msg_time")), F.col("rectime"))
    return a.groupBy("source", utc_hour(F.col("msg_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("rectime").alias("with_rectime"),
        F.count_if(lag > LATE_LAG_MS).alias("late"),
        F.max(lag).alias("max_lag_ms"),
    )


def late_activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose event day is before their UTC arrival day, per both days."""
    a = _distinct_with_day(spark, tables_dir).withColumn("msg_day", utc_date(F.col("msg_time")))
    a = a.where(F.col("day").isNotNull() & (F.col("day") < F.col("msg_day").cast("string")))
    return a.groupBy("msg_day", F.col("day").alias("event_day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("uuid").alias("users")
    )


TOP_DEVICES = 20


def top_active_devices(spark: SparkSession, tables_dir: str, k: int = TOP_DEVICES) -> DataFrame:
    """The ``k`` users with most messages, with their share of all messages."""
    a = distinct_activity(inputs.activity(spark, tables_dir).select("source", "topic", "part_no", "msg_offset", "uuid"))
    per_user = a.groupBy("uuid").agg(F.count(F.lit(1)).alias("messages"))
    total = per_user.agg(F.sum("messages")).scalar()
    top = per_user.orderBy(F.col("messages").desc(), F.col("uuid").asc()).limit(k)
    w = Window.orderBy(F.col("messages").desc(), F.col("uuid").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "uuid",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def uuid_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose uuid arrives in several spellings (case or surrounding spaces)."""
    a = distinct_activity(inputs.activity(spark, tables_dir).select("source", "topic", "part_no", "msg_offset", "uuid"))
    per = a.groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
    norm = F.translate(F.trim(F.col("uuid")), _UPPER, _UPPER.lower())
    per = per.withColumn("norm", norm)
    out = per.groupBy("norm").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("n").alias("messages"),
        F.min_by(F.col("uuid"), F.struct(-F.col("n"), F.col("uuid"))).alias("canonical"),
    )
    return out.where(F.col("spellings") > 1)


# --- list merges and change logs -------------------------------------------------------


def _adjacent_day_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows in rowkey order, each paired with the next row's day list."""
    s = inputs.stored_profiles(spark, tables_dir).select(
        "rowkey", F.col("f1.activeDates").alias("s1")
    )
    return with_next(s, "rowkey", ["s1"]).withColumnRenamed("s1_next", "s2")


def list_merge_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted set union of each stored day list with the next row's."""
    p = _adjacent_day_lists(spark, tables_dir)
    return p.select("rowkey", "s1", "s2", merge_lists_distinct(F.col("s1"), F.col("s2")).alias("merged"))


def list_merge_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored day list merged with the next row's, duplicates kept."""
    p = _adjacent_day_lists(spark, tables_dir)
    return p.select("rowkey", "s1", "s2", merge_lists_all(F.col("s1"), F.col("s2")).alias("merged"))


def set_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's day set rebuilt from the add/remove change log."""
    return _set_from_changes(read_table(spark, tables_dir, "active_day_ops"))


PROFILE_FIELDS_COMPARED = ("uuid", "pkg", "channel", "bdModel", "registerTime", "activeDates")


def profile_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile field: how many stored profiles touched by activity the merge changes.

    Compares each stored row with its merged row (null equals null), so a
    team can see how much of the table an upsert rewrites and which fields
    drive it.
    """
    agg = aggregate_activity(inputs.activity(spark, tables_dir))
    stored = inputs.stored_flat(spark, tables_dir)
    merged = merge_profiles(agg, stored)
    pairs = merged.alias("m").join(stored.alias("s"), "rowkey")
    flags = pairs.select(
        *[(~F.col(f"m.{f}").eqNullSafe(F.col(f"s.{f}"))).alias(f) for f in PROFILE_FIELDS_COMPARED]
    )
    counts = flags.agg(
        F.count(F.lit(1)).alias("profiles"),
        *[F.count_if(F.col(f)).alias(f) for f in PROFILE_FIELDS_COMPARED],
    )
    stacked = ", ".join(f"'{f}', `{f}`" for f in PROFILE_FIELDS_COMPARED)
    return counts.select(
        F.expr(f"stack({len(PROFILE_FIELDS_COMPARED)}, {stacked}) AS (field, changed)"), "profiles"
    ).select("field", "profiles", "changed")


# --- reference SQL (DuckDB) stating what jobs of this module return; used by tests ---

# Usable activity messages of both topics, one row per (source, message).
ACTIVITY_CTE = r"""
raw_activity AS (
  SELECT 0 AS source, * FROM user_activity
  UNION ALL
  SELECT 1 AS source, * FROM user_daily_activity
), msgs AS (
  SELECT DISTINCT source, topic, part_no, msg_offset, msg_time, value FROM raw_activity
), obj AS (
  SELECT *, CASE WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM msgs)
), decoded AS (
  SELECT source, topic, part_no, msg_offset, msg_time, value, j,
    CASE WHEN json_type(j, '$.uuid') = 'VARCHAR' THEN json_extract_string(j, '$.uuid') END AS uuid,
    CASE WHEN json_type(j, '$.pkg') = 'VARCHAR' THEN json_extract_string(j, '$.pkg') END AS pkg,
    CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN json_extract_string(j, '$.channel') END AS channel,
    CASE WHEN json_type(j, '$.bdModel') = 'VARCHAR' THEN json_extract_string(j, '$.bdModel') END AS bdModel,
    CASE
      WHEN json_type(j, '$.rectime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rectime') AS BIGINT)
      WHEN json_type(j, '$.rectime') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, '$.rectime'), '[+-]?[0-9]+')
        THEN TRY_CAST(json_extract_string(j, '$.rectime') AS BIGINT)
    END AS rectime
  FROM obj
), act AS (
  SELECT *, strftime(epoch_ms((rectime // 1000) * 1000), '%Y-%m-%d') AS day,
         row_number() OVER (ORDER BY msg_time, source, part_no, msg_offset) AS ord
  FROM decoded WHERE j IS NOT NULL AND uuid IS NOT NULL
)
"""

ACTIVITY_DECODE_SQL = r"""
WITH msgs AS (SELECT DISTINCT topic, part_no, msg_offset, msg_time, value FROM user_activity),
obj AS (
  SELECT *, CASE WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM msgs)
)
SELECT part_no, msg_offset, msg_time,
  CASE WHEN json_type(j, '$.uuid') = 'VARCHAR' THEN json_extract_string(j, '$.uuid') END AS uuid,
  CASE WHEN json_type(j, '$.pkg') = 'VARCHAR' THEN json_extract_string(j, '$.pkg') END AS pkg,
  CASE WHEN json_type(j, '$.channel') = 'VARCHAR' THEN json_extract_string(j, '$.channel') END AS channel,
  CASE WHEN json_type(j, '$.bdModel') = 'VARCHAR' THEN json_extract_string(j, '$.bdModel') END AS bdModel,
  CASE
    WHEN json_type(j, '$.rectime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rectime') AS BIGINT)
    WHEN json_type(j, '$.rectime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.rectime'), '[+-]?[0-9]+')
      THEN TRY_CAST(json_extract_string(j, '$.rectime') AS BIGINT)
  END AS rectime
FROM obj WHERE j IS NOT NULL
"""

ACTIVITY_REJECTS_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT source, part_no, msg_offset,
  CASE WHEN value IS NULL THEN 'null value' WHEN j IS NULL THEN 'malformed' ELSE 'no uuid' END AS reason
FROM decoded WHERE j IS NULL OR uuid IS NULL
"""

ACTIVITY_UNION_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT source, part_no, msg_offset, msg_time, uuid, pkg, channel, bdModel, rectime FROM act
"""

PROFILE_AGGREGATE_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT md5(uuid) AS rowkey, uuid,
  arg_max(pkg, ord) FILTER (WHERE pkg IS NOT NULL) AS pkg,
  arg_max(channel, ord) FILTER (WHERE channel IS NOT NULL) AS channel,
  arg_max(bdModel, ord) FILTER (WHERE bdModel IS NOT NULL) AS bdModel,
  min(rectime) AS first_seen,
  coalesce(array_to_string(list_sort(list_distinct(list(day) FILTER (WHERE day IS NOT NULL))), ','), '') AS days
FROM act GROUP BY uuid
"""

FIRST_SEEN_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT uuid, min(rectime) AS first_seen, count(*) AS messages FROM act GROUP BY uuid
"""

DAILY_ACTIVE_USERS_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT day, count(DISTINCT uuid) AS users, count(*) AS messages FROM act WHERE day IS NOT NULL GROUP BY day
"""

# The table after the upsert: merged rows for active users, stored rows otherwise.
PROFILE_TABLE_CTE = r"""
agg AS (
  SELECT md5(uuid) AS rowkey, uuid,
    arg_max(pkg, ord) FILTER (WHERE pkg IS NOT NULL) AS pkg,
    arg_max(channel, ord) FILTER (WHERE channel IS NOT NULL) AS channel,
    arg_max(bdModel, ord) FILTER (WHERE bdModel IS NOT NULL) AS bdModel,
    min(rectime) AS first_seen,
    list(day) FILTER (WHERE day IS NOT NULL) AS day_list
  FROM act GROUP BY uuid
), merged AS (
  SELECT a.rowkey, a.uuid, a.pkg, a.channel, a.bdModel,
    coalesce(s.f1.registerTime, CAST(a.first_seen AS VARCHAR)) AS registerTime,
    array_to_string(list_sort(list_distinct(list_concat(
      coalesce(a.day_list, []),
      list_filter(coalesce(string_split(s.f1.activeDates, ','), []), lambda x: x <> '')))), ',') AS activeDates
  FROM agg a LEFT JOIN user_profiles s ON a.rowkey = s.rowkey
)
"""

PROFILE_MERGE_SQL = "WITH " + ACTIVITY_CTE + "," + PROFILE_TABLE_CTE + "SELECT * FROM merged"

BUILD_USER_PROFILES_SQL = "WITH " + ACTIVITY_CTE + "," + PROFILE_TABLE_CTE + r"""
SELECT * FROM merged
UNION ALL
SELECT s.rowkey, s.f1.uuid, s.f1.pkg, s.f1.channel, s.f1.bdModel, s.f1.registerTime, s.f1.activeDates
FROM user_profiles s WHERE s.rowkey NOT IN (SELECT rowkey FROM merged)
"""

STORED_PAIRS_CTE = r"""
pairs AS (
  SELECT rowkey, f1.activeDates AS s1, lead(f1.activeDates) OVER (ORDER BY rowkey) AS s2 FROM user_profiles
)
"""

LIST_MERGE_DISTINCT_SQL = "WITH " + STORED_PAIRS_CTE + r"""
SELECT rowkey, s1, s2,
  CASE WHEN s1 IS NULL AND s2 IS NULL THEN NULL ELSE
    array_to_string(list_sort(list_distinct(list_filter(list_concat(
      coalesce(string_split(s1, ','), []), coalesce(string_split(s2, ','), [])), lambda x: x <> ''))), ',')
  END AS merged
FROM pairs
"""

LIST_MERGE_ALL_SQL = "WITH " + STORED_PAIRS_CTE + r"""
SELECT rowkey, s1, s2,
  CASE WHEN s1 IS NULL THEN s2 WHEN s2 IS NULL THEN s1 ELSE
    array_to_string(list_sort(string_split(regexp_replace(s1 || ',' || s2, ',+$', ''), ',')), ',')
  END AS merged
FROM pairs
"""

SET_FROM_CHANGES_SQL = r"""
WITH kept AS (
  SELECT * FROM active_day_ops
  WHERE op IN ('add', 'remove') AND uuid IS NOT NULL AND day IS NOT NULL AND day <> ''
), last AS (
  SELECT uuid, day, arg_max(op, op_seq) AS op FROM kept GROUP BY uuid, day
)
SELECT uuid,
  coalesce(array_to_string(list_sort(list(day) FILTER (WHERE op = 'add')), ','), '') AS days,
  CAST(count(*) FILTER (WHERE op = 'add') AS INTEGER) AS members
FROM last GROUP BY uuid
"""

LATEST_ATTRIBUTES_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT uuid,
  arg_max(pkg, ord) FILTER (WHERE pkg IS NOT NULL) AS pkg,
  arg_max(channel, ord) FILTER (WHERE channel IS NOT NULL) AS channel,
  arg_max(bdModel, ord) FILTER (WHERE bdModel IS NOT NULL) AS bdModel
FROM act GROUP BY uuid
"""

ACTIVE_DAYS_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT uuid,
  coalesce(array_to_string(list_sort(list_distinct(list(day) FILTER (WHERE day IS NOT NULL))), ','), '') AS days,
  CAST(count(DISTINCT day) AS INTEGER) AS n_days
FROM act GROUP BY uuid
"""

ACTIVE_DAYS_ROLLUP_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT uuid,
  coalesce(array_to_string(list_sort(list_distinct(list(day) FILTER (WHERE day IS NOT NULL))), ','), '') AS days,
  CAST(count(DISTINCT source) AS INTEGER) AS partials
FROM act GROUP BY uuid
"""

DORMANT_PROFILES_SQL = "WITH " + ACTIVITY_CTE + r"""
SELECT s.rowkey, s.f1.uuid AS uuid, s.f1.pkg AS pkg, s.f1.channel AS channel, s.f1.bdModel AS bdModel,
  s.f1.registerTime AS registerTime, s.f1.activeDates AS activeDates
FROM user_profiles s WHERE s.rowkey NOT IN (SELECT md5(uuid) FROM act)
"""

PROFILE_KEY_CHECK_SQL = r"""
WITH p AS (
  SELECT rowkey, f1, string_split(f1.activeDates, ',') AS parts FROM user_profiles
), judged AS (
  SELECT rowkey, CASE
    WHEN f1 IS NULL THEN 'no profile'
    WHEN f1.uuid IS NULL OR rowkey <> md5(f1.uuid) THEN 'key mismatch'
    WHEN f1.registerTime IS NULL OR NOT regexp_full_match(f1.registerTime, '[0-9]+') THEN 'bad registerTime'
    WHEN f1.activeDates IS NULL THEN 'bad activeDates'
    WHEN f1.activeDates = '' THEN NULL
    WHEN len(list_filter(parts, lambda x: NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     OR TRY_STRPTIME(x, '%Y-%m-%d') IS NULL)) > 0 THEN 'bad activeDates'
    WHEN list_sort(list_distinct(parts)) <> parts THEN 'bad activeDates'
  END AS reason
  FROM p
)
SELECT rowkey, reason FROM judged WHERE reason IS NOT NULL
"""

REGISTRATION_AFTER_FIRST_SEEN_SQL = "WITH " + ACTIVITY_CTE + r""",
seen AS (SELECT md5(uuid) AS rowkey, uuid, min(rectime) AS first_seen FROM act GROUP BY uuid),
s AS (
  SELECT rowkey, TRY_CAST(f1.registerTime AS BIGINT) AS stored_register FROM user_profiles
  WHERE f1 IS NOT NULL AND regexp_full_match(f1.registerTime, '[0-9]+')
)
SELECT s.rowkey, seen.uuid, s.stored_register, seen.first_seen, s.stored_register - seen.first_seen AS gap_ms
FROM s JOIN seen ON s.rowkey = seen.rowkey WHERE s.stored_register > seen.first_seen
"""

UUID_SPELLING_VARIANTS_SQL = "WITH " + ACTIVITY_CTE + r""",
per AS (SELECT uuid, count(*) AS n FROM act GROUP BY uuid),
normed AS (
  SELECT *, translate(trim(uuid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm FROM per
)
SELECT norm, CAST(count(*) AS INTEGER) AS spellings, sum(n) AS messages,
  arg_min(uuid, (-n, uuid)) AS canonical
FROM normed GROUP BY norm HAVING count(*) > 1
"""

TOP_ACTIVE_DEVICES_SQL = "WITH " + ACTIVITY_CTE + r""",
per AS (SELECT uuid, count(*) AS messages FROM act GROUP BY uuid),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY messages DESC, uuid) AS rnk,
    messages / sum(messages) OVER () AS share
  FROM per
)
SELECT CAST(rnk AS INTEGER) AS rank, uuid, messages, share FROM ranked WHERE rnk <= 20
"""

INGEST_LAG_HOURLY_SQL = "WITH " + ACTIVITY_CTE + r""",
l AS (SELECT *, (epoch_us(msg_time) // 1000) - rectime AS lag_ms FROM act)
SELECT source, date_trunc('hour', timezone('UTC', msg_time)) AS hour_start, count(*) AS messages,
  count(rectime) AS with_rectime, count(*) FILTER (WHERE lag_ms > 3600000) AS late, max(lag_ms) AS max_lag_ms
FROM l GROUP BY ALL
"""

LATE_ACTIVITY_ROWS_SQL = "WITH " + ACTIVITY_CTE + r""",
d AS (SELECT *, CAST(timezone('UTC', msg_time) AS DATE) AS msg_day FROM act)
SELECT msg_day, day AS event_day, count(*) AS messages, count(DISTINCT uuid) AS users
FROM d WHERE day IS NOT NULL AND day < strftime(msg_day, '%Y-%m-%d') GROUP BY ALL
"""

MERGED_TABLE_CTE = "WITH " + ACTIVITY_CTE + "," + PROFILE_TABLE_CTE + r""",
profiles AS (
  SELECT * FROM merged
  UNION ALL
  SELECT s.rowkey, s.f1.uuid, s.f1.pkg, s.f1.channel, s.f1.bdModel, s.f1.registerTime, s.f1.activeDates
  FROM user_profiles s WHERE s.rowkey NOT IN (SELECT rowkey FROM merged)
)
"""

ACTIVE_DAY_HISTOGRAM_SQL = MERGED_TABLE_CTE + r"""
SELECT CAST(len(list_filter(coalesce(string_split(activeDates, ','), []), lambda x: x <> '')) AS INTEGER) AS n_days,
  count(*) AS users
FROM profiles GROUP BY ALL
"""

CHANNEL_USER_COUNTS_SQL = MERGED_TABLE_CTE + r"""
SELECT channel, pkg, count(*) AS users FROM profiles GROUP BY ALL
"""

NEW_USERS_PER_DAY_SQL = MERGED_TABLE_CTE + r"""
SELECT CASE WHEN regexp_full_match(registerTime, '[0-9]+')
            THEN CAST(epoch_ms((TRY_CAST(registerTime AS BIGINT) // 1000) * 1000) AS DATE) END AS register_day,
  count(*) AS users
FROM profiles GROUP BY ALL
"""

REGISTER_COHORT_RETENTION_SQL = MERGED_TABLE_CTE + r""",
reg AS (
  SELECT rowkey, CAST(epoch_ms((TRY_CAST(registerTime AS BIGINT) // 1000) * 1000) AS DATE) AS register_day,
    unnest(list_filter(coalesce(string_split(activeDates, ','), []), lambda x: x <> '')) AS d
  FROM profiles WHERE regexp_full_match(registerTime, '[0-9]+')
), valid AS (
  SELECT DISTINCT rowkey, register_day, CAST(TRY_STRPTIME(d, '%Y-%m-%d') AS DATE) AS dd FROM reg
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(d, '%Y-%m-%d') IS NOT NULL
)
SELECT register_day, CAST(dd - register_day AS INTEGER) AS day_offset, count(DISTINCT rowkey) AS users
FROM valid WHERE dd >= register_day GROUP BY ALL
"""

PROFILE_SNAPSHOT_AS_OF_SQL = BUILD_USER_PROFILES_SQL.replace(
    "FROM decoded WHERE j IS NOT NULL AND uuid IS NOT NULL",
    "FROM decoded WHERE j IS NOT NULL AND uuid IS NOT NULL AND msg_time < TIMESTAMPTZ '2024-03-15 00:00:00+00'",
)

PROFILE_FIELD_CHANGES_SQL = "WITH " + ACTIVITY_CTE + "," + PROFILE_TABLE_CTE + r""",
pairs AS (
  SELECT m.*, s.f1 AS sf FROM merged m JOIN user_profiles s ON m.rowkey = s.rowkey
)
SELECT 'uuid' AS field, count(*) AS profiles, count(*) FILTER (WHERE uuid IS DISTINCT FROM sf.uuid) AS changed FROM pairs
UNION ALL SELECT 'pkg', count(*), count(*) FILTER (WHERE pkg IS DISTINCT FROM sf.pkg) FROM pairs
UNION ALL SELECT 'channel', count(*), count(*) FILTER (WHERE channel IS DISTINCT FROM sf.channel) FROM pairs
UNION ALL SELECT 'bdModel', count(*), count(*) FILTER (WHERE bdModel IS DISTINCT FROM sf.bdModel) FROM pairs
UNION ALL SELECT 'registerTime', count(*), count(*) FILTER (WHERE registerTime IS DISTINCT FROM sf.registerTime) FROM pairs
UNION ALL SELECT 'activeDates', count(*), count(*) FILTER (WHERE activeDates IS DISTINCT FROM sf.activeDates) FROM pairs
"""
