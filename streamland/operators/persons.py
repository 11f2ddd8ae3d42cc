"""Person events: JSON ``{"id", "name", "age", "statdate"}`` to typed rows.

Rows land in a table partitioned by the day of ``statdate``; text that is
not a recognisable date lands in the default (null) partition rather than
being rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.functions.json import int_value, object_fields, string_value
from streamland.functions.times import statdate_day
from streamland.operators.barrier import computed_once


def decode_persons(messages: DataFrame) -> DataFrame:
    """Add id, name, age, statdate_text, statdate (the day) and ``reason``.

    ``reason`` is 'null value', 'malformed' (not a JSON object) or null for
    a landed message.
    """
    step = messages.select(
        "*", object_fields(F.col("value"), ("id", "name", "age", "statdate")).alias("_j")
    )
    j = F.col("_j")
    step = step.select(
        *messages.columns,
        int_value(j["id"], "int").alias("id"),
        string_value(j["name"]).alias("name"),
        int_value(j["age"], "int").alias("age"),
        string_value(j["statdate"]).alias("statdate_text"),
        F.when(F.col("value").isNull(), "null value").when(j.isNull(), "malformed").alias("reason"),
    )
    return computed_once(step.withColumn("statdate", statdate_day(F.col("statdate_text"))))


def landed(decoded: DataFrame) -> DataFrame:
    """Messages that land (any JSON object)."""
    return decoded.where(F.col("reason").isNull())
