"""Lander jobs: JSON person events to a day-partitioned Parquet table."""

from __future__ import annotations

import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.times import day_number, partition_time, statdate_day, utc_date, utc_timestamp
from streamland.operators.persons import decode_persons, landed
from streamland.operators.ordering import join_null_safe
from streamland.plans import inputs
from streamland.session import scratch_path
from streamland.sinks.partitions import (
    create_partitioned_table,
    mark_folder,
    partition_folders,
    touched_partitions,
    write_partitions,
)
from streamland.sources.topics import starting_at

PERSON_TOPIC = "person_messages"
LANDED_COLUMNS = ("part_no", "msg_offset", "id", "name", "age", "statdate")


def distinct_persons(decoded: DataFrame) -> DataFrame:
    """One row per person message, de-duplicated after decoding.

    Copies of a message decode identically, so the shuffle that removes them
    carries the typed fields instead of the raw text (which may hold a long
    free-text field); the text is kept only where a reject needs it.
    """
    return decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).distinct()


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct person message, decoded, with ``reason`` for rejects."""
    return distinct_persons(decode_persons(inputs.topic(spark, tables_dir, PERSON_TOPIC)))


def person_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted person messages with typed id, name, age and the raw statdate text."""
    return landed(persons(spark, tables_dir)).select(
        "part_no", "msg_offset", "id", "name", "age", "statdate_text"
    )


def person_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person messages that cannot land, with the reason."""
    return persons(spark, tables_dir).where(F.col("reason").isNotNull()).select(
        "part_no", "msg_offset", "reason", "value"
    )


def day_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each statdate text seen, the day partition it lands in, and how often."""
    p = landed(persons(spark, tables_dir))
    counts = p.groupBy("statdate_text").agg(F.count(F.lit(1)).alias("messages"))
    # The day is a function of the text, so it is derived once per text.
    return counts.select("statdate_text", statdate_day(F.col("statdate_text")).alias("day"), "messages")


PERSONS_START = "2024-03-15 00:00:00"


def persons_after_start(spark: SparkSession, tables_dir: str, start: str = PERSONS_START) -> DataFrame:
    """Accepted person messages from ``start`` (UTC) on, as a job started then would read."""
    raw = starting_at(inputs.topic(spark, tables_dir, PERSON_TOPIC), utc_timestamp(start))
    return landed(distinct_persons(decode_persons(raw))).select(*LANDED_COLUMNS)


def landed_partition_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic dump; return the committed day partitions with row counts and arrival range."""
    committed = land_person_events(spark, tables_dir).select("statdate").distinct()
    p = landed(persons(spark, tables_dir))
    days = p.groupBy("statdate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("msg_time").alias("first_msg_time"),
        F.max("msg_time").alias("last_msg_time"),
    )
    return join_null_safe(days, committed, ["statdate"], "left_semi")


LANDED_CURSOR = "2024-03-20"


def landed_since_cursor(spark: SparkSession, tables_dir: str, cursor: str = LANDED_CURSOR) -> DataFrame:
    """Land the topic dump; return the rows of partitions after ``cursor``, with the partition's time.

    The filter on the partition column prunes folders at the scan, so only
    partitions after the cursor are read.
    """
    table = land_person_events(spark, tables_dir)
    return table.where(F.col("statdate") > F.lit(cursor)).select(
        "statdate",
        partition_time(F.col("statdate")).alias("partition_time"),
        "part_no",
        "msg_offset",
        "id",
        "name",
        "age",
    )


def late_person_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day partitions that receive rows after their day ended."""
    p = landed(persons(spark, tables_dir)).where(F.col("statdate").isNotNull())
    delay = F.unix_date(utc_date(F.col("msg_time"))) - day_number(F.col("statdate"))
    late = p.select("statdate", "msg_time", delay.alias("delay")).where(F.col("delay") > 0)
    return late.groupBy("statdate").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.max("msg_time").alias("last_msg_time"),
    )


def run_lander(
    spark: SparkSession,
    messages: DataFrame,
    database: str,
    table: str,
    location: str,
    rejects_path: str,
    drop_first: bool = False,
    catalog: str | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Lander entry point: land person events in ``database.table`` partitioned by day.

    ``catalog`` selects the catalog the table lives in (for example a Hive
    catalog of a session built with ``enableHiveSupport()``); by default the
    session's current catalog is used.

    Creates the table (Parquet, partitioned by ``statdate``; dropped first
    and made empty only when asked), appends the landed rows, which registers
    every written partition in the catalog, and writes a ``_SUCCESS`` marker in each.
    Rejected messages go to ``rejects_path`` with the reason. Returns the
    table as read from the catalog.
    """
    if catalog is not None:
        spark.catalog.setCurrentCatalog(catalog)
    decoded = distinct_persons(decode_persons(messages)).persist()
    try:
        decoded.where(F.col("reason").isNotNull()).select(
            "topic", "part_no", "msg_offset", "reason", "value"
        ).write.mode("append").parquet(rejects_path)
        rows = landed(decoded).select(*LANDED_COLUMNS)
        name = create_partitioned_table(
            spark,
            database,
            table,
            location,
            columns="part_no INT, msg_offset BIGINT, id INT, name STRING, age INT, statdate STRING",
            drop_first=drop_first,
            database_location=database_location,
        )
        write_partitions(rows, name)
        for folder in partition_folders(spark, name, touched_partitions(rows)):
            mark_folder(spark, folder)
    finally:
        decoded.unpersist()
    return spark.table(name)


def land_person_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic dump into a new day-partitioned table and read it back."""
    root = scratch_path(spark, "lander")
    database = "landed_" + _uuid.uuid4().hex[:8]
    return run_lander(
        spark,
        inputs.topic(spark, tables_dir, PERSON_TOPIC),
        database,
        "person_events",
        f"{root}/person_events",
        f"{root}/rejects",
        database_location=f"{root}/{database}.db",
    ).select(*LANDED_COLUMNS)


# --- reference SQL (DuckDB) stating what jobs of this module return; used by tests ---

# Person messages decoded; statdate day from the date forms only.
PERSONS_CTE = r"""
pm AS (SELECT DISTINCT topic, part_no, msg_offset, msg_time, value FROM person_messages),
po AS (
  SELECT *, CASE WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM pm)
), persons AS (
  SELECT part_no, msg_offset, msg_time,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS INTEGER)
         WHEN json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER)
         WHEN json_type(j, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.age'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER) END AS age,
    CASE WHEN json_type(j, '$.statdate') = 'VARCHAR' THEN json_extract_string(j, '$.statdate') END AS statdate_text
  FROM po WHERE j IS NOT NULL
), landed AS (
  SELECT *, CASE WHEN regexp_full_match(statdate_text, '([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?)?')
                 AND TRY_CAST(substr(statdate_text, 1, 10) AS DATE) IS NOT NULL
            THEN substr(statdate_text, 1, 10) END AS statdate
  FROM persons
)
"""

PERSON_DECODE_SQL = "WITH " + PERSONS_CTE + "SELECT part_no, msg_offset, id, name, age, statdate_text FROM landed"

LANDED_PARTITION_COMMITS_SQL = "WITH " + PERSONS_CTE + r"""
SELECT statdate, count(*) AS rows, min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
FROM landed GROUP BY statdate
"""

PERSON_REJECTS_SQL = "WITH " + PERSONS_CTE + r"""
SELECT part_no, msg_offset, CASE WHEN value IS NULL THEN 'null value' ELSE 'malformed' END AS reason, value
FROM po WHERE j IS NULL
"""

DAY_PARTITION_KEY_SQL = "WITH " + PERSONS_CTE + r"""
SELECT statdate_text, any_value(statdate) AS day, count(*) AS messages FROM landed GROUP BY statdate_text
"""

PERSONS_AFTER_START_SQL = "WITH " + PERSONS_CTE + r"""
SELECT part_no, msg_offset, id, name, age, statdate FROM landed
WHERE msg_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
"""

LATE_PERSON_EVENTS_SQL = "WITH " + PERSONS_CTE + r""",
l AS (
  SELECT *, CAST(timezone('UTC', msg_time) AS DATE) - CAST(statdate AS DATE) AS delay FROM landed
  WHERE statdate IS NOT NULL
)
SELECT statdate, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days, max(msg_time) AS last_msg_time
FROM l WHERE delay > 0 GROUP BY statdate
"""

LANDED_SINCE_CURSOR_SQL = "WITH " + PERSONS_CTE + r"""
SELECT statdate, timezone('UTC', CAST(statdate AS TIMESTAMP)) AS partition_time, part_no, msg_offset, id, name, age
FROM landed WHERE statdate > '2024-03-20'
"""
