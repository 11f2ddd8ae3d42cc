"""HTTP envelopes: filter, decode, validate and turn payloads into cells.

An envelope is a JSON object ``{"project", "table", "data"}``. ``data`` is
an object, or a string holding one. Routing writes each non-null top-level
key of ``data`` as one cell ``(rowkey, family, qualifier, value)`` of the
table ``project:table``.

Every step is a column expression over the parsed VARIANT, so the whole
router plans as scans and projections until the destination grouping.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamland.functions.json import (
    is_json_null,
    json_object,
    json_value_text,
    long_number_mark,
    mark_long_numbers,
    object_fields,
    string_value,
    unmark_long_numbers,
)
from streamland.functions.times import epoch_millis
from streamland.operators.barrier import computed_once

REQUIRED_KEYS = ("project", "table", "data")
NAME_PATTERN = r"^[a-z0-9_]+\z"
FAMILY = "data"

REJECT_REASONS = ("malformed", "missing key", "null name", "invalid name", "bad payload", "no cells")

ENVELOPE_COLUMNS = (
    "topic",
    "part_no",
    "msg_offset",
    "msg_time",
    "value",
    "passes",
    "project",
    "table_name",
    "data_text",
    "cells",
    "key_nulls",
    "reason",
)


def is_envelope(text: Column) -> Column:
    """True when ``text`` is a JSON object with the three keys; null values count as present."""
    j = object_fields(text, REQUIRED_KEYS)
    return F.coalesce(j["project"].isNotNull() & j["table"].isNotNull() & j["data"].isNotNull(), F.lit(False))


def _payload_object(d: Column, mark: Column) -> Column:
    """VARIANT object of ``data``: itself, or the object a string holds."""
    kind = F.schema_of_variant(d)
    return F.when(kind.startswith("OBJECT"), d).when(
        kind == "STRING", json_object(mark_long_numbers(F.try_variant_get(d, "$", "string"), mark))
    )


def _name(x: Column, mark: Column) -> Column:
    """The string ``x`` holds; null for a number, a long one too."""
    name = string_value(x)
    return F.when(~F.coalesce(name.startswith(mark), F.lit(False)), name)


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Classify and decode every message.

    Adds: ``passes`` (a JSON object with the three keys, null values
    allowed), ``project`` and ``table_name`` (string values, else null),
    ``data_text`` (a string payload's content, else compact JSON of
    ``data``), ``cells`` (MAP qualifier -> text of the non-null payload keys;
    the last of repeated keys wins), ``key_nulls`` (MAP qualifier -> is the
    value JSON null, for every payload key) and ``reason`` (null when the
    envelope is routable, else the first failing check).
    """
    mark = F.col("_mark")
    parsed = messages.select(
        *[c for c in ("topic", "part_no", "msg_offset", "msg_time", "value")],
        long_number_mark(F.col("value")).alias("_mark"),
    ).select("*", object_fields(mark_long_numbers(F.col("value"), mark), REQUIRED_KEYS).alias("_j"))
    j = F.col("_j")
    passes = j.isNotNull() & j["project"].isNotNull() & j["table"].isNotNull() & j["data"].isNotNull()
    step = parsed.select(
        "topic",
        "part_no",
        "msg_offset",
        "msg_time",
        "value",
        F.coalesce(passes, F.lit(False)).alias("passes"),
        j.isNull().alias("_malformed"),
        "_mark",
        _name(j["project"], mark).alias("project"),
        _name(j["table"], mark).alias("table_name"),
        is_json_null(j["project"]).alias("_project_null"),
        is_json_null(j["table"]).alias("_table_null"),
        j["data"].alias("_d"),
    )
    d = F.col("_d")
    step = step.select(
        "*",
        unmark_long_numbers(json_value_text(d), mark).alias("data_text"),
        F.try_variant_get(_payload_object(d, mark), "$", "map<string,variant>").alias("_m"),
    )
    m = F.col("_m")
    cells = F.transform_values(
        F.map_filter(m, lambda k, x: ~F.is_variant_null(x)),
        lambda k, x: unmark_long_numbers(json_value_text(x), mark),
    )
    key_nulls = F.transform_values(m, lambda k, x: F.is_variant_null(x))
    names_ok = F.col("project").rlike(NAME_PATTERN) & F.col("table_name").rlike(NAME_PATTERN)
    name_null = F.col("_project_null") | F.col("_table_null")
    reason = (
        F.when(F.col("_malformed"), "malformed")
        .when(~F.col("passes"), "missing key")
        .when(name_null, "null name")
        .when(~F.coalesce(names_ok, F.lit(False)), "invalid name")
        .when(m.isNull(), "bad payload")
        .when(F.size(F.col("cells")) == 0, "no cells")
    )
    out = step.select(
        "topic",
        "part_no",
        "msg_offset",
        "msg_time",
        "value",
        "passes",
        "project",
        "table_name",
        "data_text",
        cells.alias("cells"),
        key_nulls.alias("key_nulls"),
        "_m",
        "_malformed",
        "_project_null",
        "_table_null",
    )
    return computed_once(out.withColumn("reason", reason).drop("_m", "_malformed", "_project_null", "_table_null"))


def repair_envelopes(messages: DataFrame) -> DataFrame:
    """The messages with envelopes whose keys and names differ only in case and spaces put right.

    A missing key takes the value of the one key that has its name in another
    ASCII case, if there is just one. Names lose surrounding spaces and get
    lower-case ASCII letters. ``value`` becomes an envelope of those three keys;
    a message that isn't a JSON object keeps its text.
    """
    mark = F.col("_mark")
    read = messages.withColumn("_mark", long_number_mark(F.col("value")))
    read = read.withColumn("_keys", F.try_variant_get(json_object(mark_long_numbers(F.col("value"), mark)), "$", "map<string,variant>"))
    names = F.map_keys("_keys")

    def field(name: str) -> Column:
        alike = F.filter(names, lambda k: _lower(k) == name)
        only = F.when(F.size(alike) == 1, F.get(alike, F.lit(0)))
        return F.try_element_at("_keys", F.when(F.array_contains(names, name), name).otherwise(only)).alias(name)

    def cleaned(name: str) -> Column:
        text = string_value(F.col(name))
        return F.when(text.isNotNull(), _lower(F.btrim(text, F.lit(" "))).cast("variant")).otherwise(F.col(name)).alias(name)

    read = read.select("*", *[field(name) for name in REQUIRED_KEYS])
    envelope = F.to_json(F.struct(cleaned("project"), cleaned("table"), "data"))
    repaired = F.when(F.col("_keys").isNotNull(), unmark_long_numbers(envelope, mark)).otherwise(F.col("value"))
    return read.withColumn("value", repaired).select(*messages.columns)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def routable(decoded: DataFrame) -> DataFrame:
    """Envelopes that route: valid names and at least one non-null cell."""
    return decoded.where(F.col("reason").isNull())


def cell_rowkey(topic: str = "topic") -> Column:
    """Unique, repeatable row key: epoch ms, topic, partition, offset joined by '-'.

    Unlike a write-clock key, replays produce the same key, so a restarted
    job overwrites instead of duplicating and two envelopes never share a row.
    """
    return F.concat_ws(
        "-",
        epoch_millis(F.col("msg_time")).cast("string"),
        F.col(topic),
        F.col("part_no").cast("string"),
        F.col("msg_offset").cast("string"),
    )


def payload_cells(routed: DataFrame, rowkey: Column | None = None) -> DataFrame:
    """One row per cell: project, table_name, rowkey, family, qualifier, value."""
    rk = cell_rowkey() if rowkey is None else rowkey
    return routed.select(
        "project",
        "table_name",
        rk.alias("rowkey"),
        F.explode("cells").alias("qualifier", "value"),
    ).select("project", "table_name", "rowkey", F.lit(FAMILY).alias("family"), "qualifier", "value")


def destination_key(project: str = "project", table: str = "table_name") -> Column:
    """``project:table``, the destination a batch is split by."""
    return F.concat(F.col(project), F.lit(":"), F.col(table))
