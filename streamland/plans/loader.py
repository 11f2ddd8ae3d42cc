"""Loader jobs: comma-separated subscriber lines to a relational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.lists import split_keep_inner
from streamland.functions.numbers import parse_java_double, parse_java_int
from streamland.functions.times import utc_date
from streamland.operators.subscribers import SUBSCRIBER_COLUMNS, parse_subscribers
from streamland.plans import inputs
from streamland.session import scratch_path
from streamland.sinks.jdbc import jdbc_append
from streamland.sources.topics import distinct_messages

SUBSCRIBER_TOPIC = "subscriber_lines"
TARGET_TABLE = "brtl_pd_rtl"
POSITION = ("part_no", "msg_offset")


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct subscriber message, typed, with ``accepted`` and ``reason``."""
    return parse_subscribers(distinct_messages(inputs.topic(spark, tables_dir, SUBSCRIBER_TOPIC)))


def subscriber_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line with its seven typed columns (null unless accepted)."""
    return parsed_lines(spark, tables_dir).select(*POSITION, "accepted", *SUBSCRIBER_COLUMNS)


def subscriber_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be typed, with the first reason."""
    return parsed_lines(spark, tables_dir).where(~F.col("accepted")).select(
        *POSITION, "reason", "value"
    )


def subscriber_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: raw rows, distinct messages, accepted and rejected lines."""
    raw = inputs.topic(spark, tables_dir, SUBSCRIBER_TOPIC)
    rows = raw.groupBy("topic", "part_no").agg(F.count(F.lit(1)).alias("rows"))
    typed = parsed_lines(spark, tables_dir).groupBy("topic", "part_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    return rows.join(typed, ["topic", "part_no"], "left").select(
        "topic",
        "part_no",
        "rows",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def run_loader(
    spark: SparkSession,
    lines: DataFrame,
    rejects_path: str,
    jdbc_url: str | None = None,
    table: str = TARGET_TABLE,
    properties: dict[str, str] | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Loader entry point: type the lines and append accepted rows to the table.

    The target is the JDBC table ``table`` at ``jdbc_url`` (batched inserts)
    or, with ``table_path``, a Parquet table. Rows carry their source
    position (part_no, msg_offset) so a replay can be recognised. Rejected
    lines go to ``rejects_path`` with the reason. Returns the accepted rows.
    """
    typed = parse_subscribers(distinct_messages(lines)).persist()
    try:
        typed.where(~F.col("accepted")).select(
            "topic", *POSITION, "reason", "value"
        ).write.mode("append").parquet(rejects_path)
        accepted = typed.where("accepted").select(*POSITION, *SUBSCRIBER_COLUMNS)
        if jdbc_url is not None:
            jdbc_append(accepted.select(*SUBSCRIBER_COLUMNS), jdbc_url, table, properties)
        if table_path is not None:
            accepted.write.mode("append").parquet(table_path)
    finally:
        typed.unpersist()
    if table_path is not None:
        return spark.read.parquet(table_path)
    return accepted


def load_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic dump into a table of typed subscribers and read it back."""
    root = scratch_path(spark, "loader")
    return run_loader(
        spark,
        inputs.topic(spark, tables_dir, SUBSCRIBER_TOPIC),
        f"{root}/rejects",
        table_path=f"{root}/{TARGET_TABLE}",
    )


def subscriber_field_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and UTC day: lines failing each typed field.

    Unlike the reject list, which keeps the first reason, each field is
    judged on its own among lines with at least seven fields, so one line
    with a bad age and a bad receive counts under both.
    """
    msgs = distinct_messages(inputs.topic(spark, tables_dir, SUBSCRIBER_TOPIC))
    f = split_keep_inner(F.col("value"))
    full = F.size(f) >= 7
    return msgs.groupBy("topic", "part_no", utc_date(F.col("msg_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value").isNotNull() & ~full).alias("short_lines"),
        F.count_if(full & parse_java_int(F.get(f, 1)).isNull()).alias("bad_age"),
        F.count_if(full & parse_java_double(F.get(f, 4)).isNull()).alias("bad_networktime"),
        F.count_if(full & parse_java_double(F.get(f, 5)).isNull()).alias("bad_receive"),
    )


# --- reference SQL (DuckDB) stating what jobs of this module return; used by tests ---

# Subscriber lines typed the way Java's split/parseInt/parseDouble would.
SUBSCRIBERS_CTE = r"""
lines AS (SELECT DISTINCT topic, part_no, msg_offset, msg_time, value FROM subscriber_lines),
f AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS fs FROM lines),
typed AS (
  SELECT *,
    CASE WHEN len(fs) >= 7 AND regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS INTEGER) END AS age_v,
    CASE WHEN len(fs) >= 7 THEN
      CASE WHEN regexp_full_match(lower(trim(fs[5], ' ' || chr(9) || chr(10) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
           WHEN regexp_full_match(lower(trim(fs[5], ' ' || chr(9) || chr(10) || chr(13))), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
             THEN TRY_CAST(trim(fs[5], ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END END AS nt_v,
    CASE WHEN len(fs) >= 7 THEN
      CASE WHEN regexp_full_match(lower(trim(fs[6], ' ' || chr(9) || chr(10) || chr(13))), '[+-]?nan') THEN 'NaN'::DOUBLE
           WHEN regexp_full_match(lower(trim(fs[6], ' ' || chr(9) || chr(10) || chr(13))), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
             THEN TRY_CAST(trim(fs[6], ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END END AS rc_v
  FROM f
), judged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null value' WHEN len(fs) < 7 THEN 'too few fields'
    WHEN age_v IS NULL THEN 'bad age' WHEN nt_v IS NULL THEN 'bad networktime'
    WHEN rc_v IS NULL THEN 'bad receive' END AS reason
  FROM typed
)
"""

SUBSCRIBER_PARSE_SQL = "WITH " + SUBSCRIBERS_CTE + r"""
SELECT part_no, msg_offset, reason IS NULL AS accepted,
  CASE WHEN reason IS NULL THEN fs[1] END AS name, CASE WHEN reason IS NULL THEN age_v END AS age,
  CASE WHEN reason IS NULL THEN fs[3] END AS sex, CASE WHEN reason IS NULL THEN fs[4] END AS tel,
  CASE WHEN reason IS NULL THEN nt_v END AS networktime, CASE WHEN reason IS NULL THEN rc_v END AS receive,
  CASE WHEN reason IS NULL THEN fs[7] END AS city
FROM judged
"""

SUBSCRIBER_REJECTS_SQL = "WITH " + SUBSCRIBERS_CTE + r"""
SELECT part_no, msg_offset, reason, value FROM judged WHERE reason IS NOT NULL
"""

SUBSCRIBER_FIELD_FAILURES_SQL = "WITH " + SUBSCRIBERS_CTE + r"""
SELECT topic, part_no, CAST(timezone('UTC', msg_time) AS DATE) AS day, count(*) AS lines,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE value IS NOT NULL AND len(fs) < 7) AS short_lines,
  count(*) FILTER (WHERE len(fs) >= 7 AND age_v IS NULL) AS bad_age,
  count(*) FILTER (WHERE len(fs) >= 7 AND nt_v IS NULL) AS bad_networktime,
  count(*) FILTER (WHERE len(fs) >= 7 AND rc_v IS NULL) AS bad_receive
FROM typed GROUP BY ALL
"""

SUBSCRIBER_LOAD_AUDIT_SQL = "WITH " + SUBSCRIBERS_CTE + r""",
raw AS (SELECT topic, part_no, count(*) AS rows FROM subscriber_lines GROUP BY ALL),
typed_counts AS (
  SELECT topic, part_no, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM judged GROUP BY ALL
)
SELECT raw.topic, raw.part_no, rows, messages, accepted, rejected
FROM raw JOIN typed_counts USING (topic, part_no)
"""
