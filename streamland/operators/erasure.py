"""Find the rows that name users who asked to be erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Looking ahead finds ids that share characters as well.
USER_ID = r"(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"


def users_without_days(changes: DataFrame) -> DataFrame:
    """Users all of whose days were removed in the end: one row per ``user``, an id in lower case.

    ``changes`` has op_seq, uuid, day and op; the last change of a day decides.
    Rows with another op, no day or no well-formed id are passed over.
    """
    user = F.lower(F.btrim("uuid", F.lit(" ")))
    valid = F.col("op").isin("add", "remove") & (F.col("day") != "") & user.rlike(rf"^{USER_ID}.{{36}}\z")
    days = changes.where(valid).groupBy(user.alias("user"), "day").agg(F.max_by("op", "op_seq").alias("op"))
    return days.groupBy("user").agg(F.bool_and(F.col("op") == "remove").alias("gone")).where("gone").select("user")


def _named(table: DataFrame) -> Column:
    """Every user id in any text of a row, and the row key, which may be an id's hash."""
    text = F.lower(F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns])))
    ids = F.array_distinct(F.regexp_extract_all(text, F.lit(USER_ID), F.lit(1)))
    return F.array_append(ids, F.col("rowkey")) if "rowkey" in table.columns else ids


def users_named(table: DataFrame, users: DataFrame) -> DataFrame:
    """The ``users`` that rows of ``table`` name: ``user``, and ``ids``, all ids of such a row."""
    keys = users.select("user", F.explode(F.array("user", F.md5("user"))).alias("id"))
    ids = table.select(_named(table).alias("ids")).distinct()
    # Users grow with the tables, so they are shuffled and never collected for a broadcast.
    return ids.select("ids", F.explode("ids").alias("id")).join(keys.hint("merge"), "id").select("user", "ids")


def without_users(table: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of ``table`` that name none of the users found by ``users_named``, unchanged."""
    columns = [F.col(f"`{c}`") for c in table.columns]
    # A row without ids matches nothing; its digest spreads such rows over the tasks.
    alone = F.array(F.concat(F.lit("row "), F.md5(F.to_json(F.struct(*columns)))))
    rows = table.withColumn("_ids", _named(table)).withColumn("_ids", F.when(F.size("_ids") == 0, alone).otherwise(F.col("_ids")))
    return rows.join(named.select(F.col("ids").alias("_ids")).hint("merge"), "_ids", "left_anti").select(*columns)
