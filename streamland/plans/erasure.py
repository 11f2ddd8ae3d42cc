"""Erase users from every table that holds traces of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.operators.erasure import users_named, users_without_days, without_users
from streamland.plans.inputs import ACTIVITY_TABLES
from streamland.session import prepare, scratch_path
from streamland.sources.topics import read_table

TABLES = (*ACTIVITY_TABLES, "user_profiles", "active_day_ops")


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], users: DataFrame, root: str) -> DataFrame:
    """Write each table without the rows that name one of ``users`` to ``root/<name>``.

    Returns a row per table: rows_before, rows_erased, rows_after and users,
    how many of them it named. Fails if a written table still names one.
    """
    report = []
    for name, table in tables.items():
        named = users_named(table, users).checkpoint()
        without_users(table, named).write.parquet(f"{root}/{name}")
        written = spark.read.schema(table.schema).parquet(f"{root}/{name}")
        if not users_named(written, users).isEmpty():
            raise RuntimeError(f"{name} still names users who were to be erased")
        before, after = table.count(), written.count()
        found = named.select(F.count_distinct("user")).first()[0]
        report.append((name, before, before - after, after, found))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint, users bigint"
    )


def erase_requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the users whose days were all removed from the topics, the profiles and the change log."""
    prepare(spark)
    tables = {name: read_table(spark, tables_dir, name) for name in TABLES}
    root = scratch_path(spark, "erased")
    users = users_without_days(tables["active_day_ops"]).checkpoint()
    return erase_users(spark, tables, users, root)
