"""Jobs on the activity topics: landed events, sessions, and one profile per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamland.operators.deliveries import delivered_events
from streamland.operators.sessions import activity_sessions
from streamland.operators.spellings import PROFILE, merge_spellings
from streamland.plans import inputs
from streamland.plans.profiler import build_user_profiles
from streamland.session import scratch_path
from streamland.sinks.keyed import read_profile_table, write_profile_table


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of use of every user, ended by a pause of more than 30 minutes."""
    return activity_sessions(inputs.activity(spark, tables_dir))


def land_activity_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the events of both topics, each once, in a table partitioned by event day."""
    return run_event_lander(inputs.activity(spark, tables_dir), scratch_path(spark, "activity_events"))


def run_event_lander(activity: DataFrame, path: str) -> DataFrame:
    """Write every event of ``activity`` once to ``path`` and read the table back.

    ``activity`` holds all messages of the days it covers, as a full replay of
    the topics does. The days it has events for are replaced and others stay,
    so a repeated run adds nothing and a later one counts new deliveries.
    """
    events = delivered_events(activity)
    events.hint("rebalance", "event_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("event_day").parquet(path)
    return activity.sparkSession.read.schema(events.schema).parquet(path).select(*events.columns)


def merge_split_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the profiles of users known under several spellings of their id."""
    return run_spelling_merge(
        build_user_profiles(spark, tables_dir), inputs.activity(spark, tables_dir), scratch_path(spark, "merged_profiles")
    )


def run_spelling_merge(profiles: DataFrame, activity: DataFrame, path: str) -> DataFrame:
    """Write a new version of the profile table with one profile per user to ``path``.

    Returns the table as written, with the number of profiles behind each row.
    """
    merged = merge_spellings(profiles, activity).checkpoint()
    write_profile_table(merged.drop("merged"), path)
    written = read_profile_table(profiles.sparkSession, path)
    return written.join(merged.select("rowkey", "merged"), "rowkey").select(*PROFILE, "merged")
