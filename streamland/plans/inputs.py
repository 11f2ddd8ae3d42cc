"""Inputs shared by the jobs: topic dumps and stored profiles of a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.operators.activity import activity_from_topics, decode_activity
from streamland.session import prepare
from streamland.sources.profiles import flatten_profiles
from streamland.sources.topics import read_table, read_topic_dump, table_path

MAIN_ACTIVITY = "user_activity"
MIRROR_ACTIVITY = "user_daily_activity"
ACTIVITY_TABLES = (MAIN_ACTIVITY, MIRROR_ACTIVITY)


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic dump of the folder, with the explicit topic schema."""
    prepare(spark)
    return read_topic_dump(spark, table_path(tables_dir, name))


def activity(spark: SparkSession, tables_dir: str, before: Column | None = None) -> DataFrame:
    """Usable activity messages of both topics (source 0 and 1), copies kept.

    With ``before``, only messages that arrived earlier are read and decoded.
    """
    topics = [topic(spark, tables_dir, name) for name in (MAIN_ACTIVITY, MIRROR_ACTIVITY)]
    if before is not None:
        topics = [t.where(F.col("msg_time") < before) for t in topics]
    return activity_from_topics(*topics)


def decoded_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity message of both topics, decoded, with its status."""
    return decode_activity(topic(spark, tables_dir, MAIN_ACTIVITY), 0).unionByName(
        decode_activity(topic(spark, tables_dir, MIRROR_ACTIVITY), 1)
    )


def stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profile table as read (rowkey, f1)."""
    prepare(spark)
    return read_table(spark, tables_dir, "user_profiles")


def stored_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles with the f1 family unpacked."""
    return flatten_profiles(stored_profiles(spark, tables_dir))


def all_topics(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> DataFrame:
    """Several topic dumps in one frame, tagged with ``table_name``."""
    frames = [topic(spark, tables_dir, n).withColumn("table_name", F.lit(n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
