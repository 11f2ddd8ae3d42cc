"""One profile per user where a user's id arrived in several spellings."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamland.operators.activity import ATTRIBUTES, arrival_order, distinct_activity

PROFILE = ("rowkey", "uuid", *ATTRIBUTES, "registerTime", "activeDates")


def plain_id(uuid: Column) -> Column:
    """A user id without surrounding spaces and with ASCII letters in lower case."""
    return F.translate(F.btrim(uuid, F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)


def merge_spellings(profiles: DataFrame, activity: DataFrame) -> DataFrame:
    """Merge profiles whose ids are equal in plain form; adds ``merged``, how many became the row.

    The profile with the most messages gives the key and the id. Attributes
    are the latest known ones over all of the user's messages, the
    registration is the earliest and the active days are united. Profiles
    without an id, and users with one profile, stay as they are.
    """
    last = [
        F.max(F.when(F.col(a).isNotNull(), F.struct(arrival_order().alias("at"), F.col(a).alias("value")))).alias(f"_{a}")
        for a in ATTRIBUTES
    ]
    seen = distinct_activity(activity.drop("topic")).groupBy("uuid").agg(F.count(F.lit(1)).alias("_messages"), *last)
    seen = seen.withColumn("rowkey", F.md5("uuid")).drop("uuid")
    known = profiles.select(*PROFILE).join(seen, "rowkey", "left")

    registered = F.col("registerTime")
    digits = F.ltrim(registered, F.lit("0"))
    number = F.when(registered.rlike(r"^[0-9]+\z"), F.struct(F.length(digits), digits, registered))
    rank = F.struct(-F.coalesce("_messages", F.lit(0)), F.col("uuid"), F.col("rowkey"))
    # A profile without an id is its own user.
    user = F.struct(plain_id(F.col("uuid")), F.when(F.col("uuid").isNull(), F.col("rowkey")))
    users = known.groupBy(user.alias("_user")).agg(
        F.count(F.lit(1)).alias("merged"),
        F.min_by(F.struct(*PROFILE), rank).alias("_main"),
        *[F.max(f"_{a}").alias(f"_{a}") for a in ATTRIBUTES],
        F.min_by("registerTime", number).alias("_registered"),
        F.flatten(F.collect_list(F.split("activeDates", ","))).alias("_days"),
    )
    days = F.array_join(F.array_sort(F.array_distinct(F.filter("_days", lambda d: d != ""))), ",")
    united = {a: F.coalesce(F.col(f"_{a}.value"), F.col(f"_main.{a}")) for a in ATTRIBUTES}
    united |= {"registerTime": F.coalesce("_registered", "_main.registerTime"), "activeDates": days}
    return users.select(
        "_main.rowkey",
        "_main.uuid",
        *[F.when(F.col("merged") > 1, c).otherwise(F.col(f"_main.{name}")).alias(name) for name, c in united.items()],
        "merged",
    )
