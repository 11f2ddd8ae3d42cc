"""Subscriber lines: comma-separated text to seven typed columns.

Lines have no header and no quoting: ``name,age,sex,tel,networktime,
receive,city``. Splitting follows Java's ``String.split``: every comma
separates, trailing empty fields are dropped, extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.functions.lists import split_keep_inner
from streamland.functions.numbers import parse_java_double, parse_java_int
from streamland.operators.barrier import computed_once

SUBSCRIBER_COLUMNS = ("name", "age", "sex", "tel", "networktime", "receive", "city")
REJECT_REASONS = ("null value", "too few fields", "bad age", "bad networktime", "bad receive")


def parse_subscribers(messages: DataFrame) -> DataFrame:
    """Add the seven typed columns, ``accepted`` and ``reason``.

    ``reason`` is the first failing check, or null for an accepted line.
    When a line is not accepted all seven columns are null.
    """
    fields = split_keep_inner(F.col("value"))
    step = messages.select("*", fields.alias("_f"))
    f = F.col("_f")
    enough = F.size(f) >= 7
    age = parse_java_int(F.get(f, 1))
    networktime = parse_java_double(F.get(f, 4))
    receive = parse_java_double(F.get(f, 5))
    step = step.select(
        "*",
        F.when(enough, age).alias("_age"),
        F.when(enough, networktime).alias("_nt"),
        F.when(enough, receive).alias("_rc"),
    )
    reason = (
        F.when(F.col("value").isNull(), "null value")
        .when(~enough, "too few fields")
        .when(F.col("_age").isNull(), "bad age")
        .when(F.col("_nt").isNull(), "bad networktime")
        .when(F.col("_rc").isNull(), "bad receive")
    )
    step = step.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    typed = {
        "name": F.get(f, 0),
        "age": F.col("_age"),
        "sex": F.get(f, 2),
        "tel": F.get(f, 3),
        "networktime": F.col("_nt"),
        "receive": F.col("_rc"),
        "city": F.get(f, 6),
    }
    keep = [c for c in messages.columns]
    return computed_once(
        step.select(
            *keep,
            "accepted",
            *[F.when(ok, e).alias(c) for c, e in typed.items()],
            "reason",
        )
    )
