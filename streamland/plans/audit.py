"""Audits of the raw topic dumps: copies, retries, offsets and mirroring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.times import utc_date
from streamland.operators.backlog import backlog_incidents
from streamland.operators.ordering import with_global_index
from streamland.plans import inputs
from streamland.session import scratch_path
from streamland.sources.topics import TOPIC_COLUMNS, TOPIC_TABLES, read_table


def raw_topic_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the five dumps as one table of distinct messages, partitioned by table and day."""
    raw = inputs.all_topics(spark, tables_dir, TOPIC_TABLES)
    snap = raw.select("table_name", *TOPIC_COLUMNS).distinct()
    path = scratch_path(spark, "raw_topics")
    snap.withColumn("msg_day", utc_date(F.col("msg_time"))).write.partitionBy(
        "table_name", "msg_day"
    ).parquet(path)
    return spark.read.parquet(path).select("table_name", *TOPIC_COLUMNS)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump: rows, messages, replayed rows and producer retries."""
    raw = inputs.all_topics(spark, tables_dir, TOPIC_TABLES)
    rows = raw.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    msgs = raw.select("table_name", "topic", "part_no", "msg_offset").distinct().groupBy(
        "table_name"
    ).agg(F.count(F.lit(1)).alias("messages"))
    # Copies share key and value, so distinct pairs over all rows equal
    # distinct pairs over distinct messages. distinct() treats nulls as equal.
    pairs = raw.select("table_name", "msg_key", "value").distinct().groupBy("table_name").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    out = rows.join(msgs, "table_name").join(pairs, "table_name")
    return out.select(
        "table_name",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("replayed_rows"),
        (F.col("messages") - F.col("pairs")).alias("retried"),
    )


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset and time range, missing offsets and time inversions.

    The previous message of each message is found by position in a global
    (table, topic, partition, offset) order, not by a window per partition:
    one topic partition can hold a large share of a dump.
    """
    raw = inputs.all_topics(spark, tables_dir, TOPIC_TABLES)
    keys = ["table_name", "topic", "part_no"]
    msgs = raw.select(*keys, "msg_offset", "msg_time").distinct()
    idx = with_global_index(msgs, [*keys, "msg_offset"]).drop("_pid")
    prev = idx.select(
        (F.col("idx") + 1).alias("idx"),
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col("msg_time").alias("_p_time"),
    )
    j = idx.join(prev, "idx", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_p_{k}"))
    inverted = same & (F.col("msg_time") < F.col("_p_time"))
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("msg_time").alias("first_msg_time"),
        F.max("msg_time").alias("last_msg_time"),
        F.count_if(inverted).alias("out_of_order"),
    ).select(
        *keys,
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_msg_time",
        "last_msg_time",
        "out_of_order",
    )


def mirrored_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the two activity dumps repeat each other, value text by value text."""
    a, b = inputs.ACTIVITY_TABLES
    raw = inputs.all_topics(spark, tables_dir, inputs.ACTIVITY_TABLES).where(F.col("value").isNotNull())
    msgs = raw.select("table_name", "topic", "part_no", "msg_offset", "value").distinct()
    per_value = msgs.groupBy("value").agg(
        F.count_if(F.col("table_name") == a).alias("n_a"),
        F.count_if(F.col("table_name") == b).alias("n_b"),
    )
    shared = (F.col("n_a") > 0) & (F.col("n_b") > 0)

    def side(name: str, mine: str) -> DataFrame:
        m = F.col(mine)
        return per_value.agg(
            F.sum(m).alias("messages"),
            F.count_if(m > 0).alias("distinct_values"),
            F.count_if(shared).alias("shared_values"),
            F.sum(F.when(shared, m).otherwise(F.lit(0))).alias("shared_messages"),
        ).select(F.lit(name).alias("table_name"), "*")

    return side(a, "n_a").unionByName(side(b, "n_b")).select(
        "table_name",
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
        "distinct_values",
        "shared_values",
        F.coalesce(F.col("shared_messages"), F.lit(0)).cast("bigint").alias("shared_messages"),
    )


# --- reference SQL (DuckDB) stating what jobs of this module return; used by tests ---

TOPIC_UNION_CTE = r"""
dumps AS (
  SELECT 'user_activity' AS table_name, * FROM user_activity
  UNION ALL SELECT 'user_daily_activity', * FROM user_daily_activity
  UNION ALL SELECT 'router_messages', * FROM router_messages
  UNION ALL SELECT 'subscriber_lines', * FROM subscriber_lines
  UNION ALL SELECT 'person_messages', * FROM person_messages
)
"""

OFFSET_GAPS_SQL = "WITH " + TOPIC_UNION_CTE + r""",
m AS (SELECT DISTINCT table_name, topic, part_no, msg_offset, msg_time FROM dumps),
l AS (
  SELECT *, lag(msg_time) OVER (PARTITION BY table_name, topic, part_no ORDER BY msg_offset) AS prev_time FROM m
)
SELECT table_name, topic, part_no, count(*) AS messages, min(msg_offset) AS min_offset,
  max(msg_offset) AS max_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
  min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time,
  count(*) FILTER (WHERE msg_time < prev_time) AS out_of_order
FROM l GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = "WITH " + TOPIC_UNION_CTE + r"""
SELECT table_name, count(*) AS rows,
  count(DISTINCT (topic, part_no, msg_offset)) AS messages,
  count(*) - count(DISTINCT (topic, part_no, msg_offset)) AS replayed_rows,
  count(DISTINCT (topic, part_no, msg_offset)) - count(DISTINCT (coalesce(msg_key, chr(0)) || chr(1) || coalesce(value, chr(0)), msg_key IS NULL, value IS NULL)) AS retried
FROM dumps GROUP BY table_name
"""

MIRRORED_DUPLICATES_SQL = r"""
WITH m AS (
  SELECT DISTINCT 'user_activity' AS table_name, topic, part_no, msg_offset, value FROM user_activity WHERE value IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'user_daily_activity', topic, part_no, msg_offset, value FROM user_daily_activity WHERE value IS NOT NULL
), v AS (
  SELECT value, count(*) FILTER (WHERE table_name = 'user_activity') AS n_a,
    count(*) FILTER (WHERE table_name = 'user_daily_activity') AS n_b
  FROM m GROUP BY value
)
SELECT 'user_activity' AS table_name, sum(n_a) AS messages, count(*) FILTER (WHERE n_a > 0) AS distinct_values,
  count(*) FILTER (WHERE n_a > 0 AND n_b > 0) AS shared_values, sum(n_a) FILTER (WHERE n_b > 0) AS shared_messages
FROM v
UNION ALL
SELECT 'user_daily_activity', sum(n_b), count(*) FILTER (WHERE n_b > 0),
  count(*) FILTER (WHERE n_a > 0 AND n_b > 0), sum(n_b) FILTER (WHERE n_a > 0)
FROM v
"""

RAW_TOPIC_SNAPSHOT_SQL = "WITH " + TOPIC_UNION_CTE + r"""
SELECT DISTINCT table_name, topic, part_no, msg_offset, msg_time, msg_key, value FROM dumps
"""


def router_backlog_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which the router left messages of a topic partition unread for over a minute."""
    intake = read_table(spark, tables_dir, "router_intake")
    # A message that was read twice counts from its first reading.
    first = intake.groupBy("topic", "part_no", "msg_offset").agg(F.min(F.struct("recv_time", "msg_time")).alias("read"))
    return backlog_incidents(first.select("topic", "part_no", "read.*"))
