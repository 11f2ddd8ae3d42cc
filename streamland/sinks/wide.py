"""Destinations as ordinary wide tables, with one typed column per payload key.

The cell tables keep every value as text under its key. Here each destination
becomes a table for SQL users. A key's type is the narrowest that holds all of
its values exactly.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamland.functions.json import json_object, json_value_text
from streamland.operators.envelopes import cell_rowkey

TABLES_AT_ONCE = 8
MAX_DIGITS = 38
REPORT = (
    "project STRING, table_name STRING, column_name STRING, kind STRING, rows BIGINT, filled BIGINT, "
    "min_number DOUBLE, max_number DOUBLE"
)


def _exact_digits(text: Column) -> Column:
    """A number's text without an exponent; null if no decimal type holds it."""
    plain = F.when(~text.contains("E"), text)
    # Shortest digits of a double: whole ones need no places, small ones need all.
    for places in (0, MAX_DIGITS // 2, MAX_DIGITS):
        number = text.try_cast(f"decimal({MAX_DIGITS},{places})")
        plain = F.coalesce(plain, F.when(number.cast("double") == text.try_cast("double"), number.cast("string")))
    return plain


def column_types(routed: DataFrame) -> DataFrame:
    """The kind of every payload key of every destination.

    Returns project, table_name, column_name, kind and, for decimals, digits
    and places. Kinds are boolean, integer (whole numbers within BIGINT),
    decimal (numbers that one decimal type holds exactly) and text. Numbers
    count by value, so 1.0 is whole.
    """
    values = F.try_variant_get(json_object(F.col("data_text")), "$", "map<string,variant>")
    cells = routed.select("project", "table_name", F.explode(values).alias("column_name", "_v")).where(~F.is_variant_null("_v"))
    schema = F.schema_of_variant("_v")
    is_number = schema.isin("BIGINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL")
    cells = cells.select(
        "project",
        "table_name",
        "column_name",
        (schema == "BOOLEAN").alias("_boolean"),
        is_number.alias("_number"),
        F.when(is_number, _exact_digits(json_value_text(F.col("_v")))).alias("_digits"),
    )
    whole = F.length(F.regexp_extract("_digits", r"^-?0*(\d*)", 1))
    places = F.length(F.regexp_extract("_digits", r"\.(\d*?)0*$", 1))
    long = F.regexp_extract("_digits", r"^-?\d+", 0).try_cast("bigint").isNotNull()
    found = cells.groupBy("project", "table_name", "column_name").agg(
        F.min("_boolean").alias("_boolean"),
        F.min(F.col("_number") & F.col("_digits").isNotNull()).alias("_number"),
        F.min(F.coalesce(long & (places == 0), F.lit(False))).alias("_long"),
        F.greatest(F.max(whole) + F.max(places), F.lit(1)).alias("digits"),
        F.max(places).alias("places"),
    )
    kind = (
        F.when(F.col("_boolean"), "boolean")
        .when(F.col("_number") & F.col("_long"), "integer")
        .when(F.col("_number") & (F.col("digits") <= MAX_DIGITS), "decimal")
        .otherwise("text")
    )
    return found.select("project", "table_name", "column_name", kind.alias("kind"), "digits", "places")


def column_names(keys: list[str]) -> dict[str, str]:
    """A column name for each payload key: the key itself where a catalog that folds case can hold it."""
    names, used = {}, {"rowkey"}
    for key in sorted(keys):
        base = name = re.sub(r"\W", "_", key) or "_"
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{base}_{number}"
        used.add(name.lower())
        names[key] = name
    return names


def _typed(column: Row) -> Column:
    text = F.col("cells")[F.lit(column.column_name)]
    if column.kind == "boolean":
        return text.cast("boolean")
    if column.kind == "integer":
        return text.cast(f"decimal({MAX_DIGITS},0)").cast("bigint")
    return text.cast(f"decimal({column.digits},{column.places})") if column.kind == "decimal" else text


def publish_tables(spark: SparkSession, routed: DataFrame, root: str, database_prefix: str = "") -> DataFrame:
    """Write one typed table per destination and describe what was written.

    ``routed`` are routable envelopes as ``decode_envelopes`` gives them. The
    table ``<prefix><project>.<table_name>`` has one row per envelope, its
    unique rowkey and a column per payload key; a column's comment is the exact
    key. Texts are read once and laid out by destination, then the tables are
    written a few at a time. Only names and types come to the driver. Returns a
    row per column, read back from the tables: rows of the table, filled ones,
    and the range of numbers.
    """
    staged = f"{root}/_rows"
    rows = routed.select("project", "table_name", cell_rowkey().alias("rowkey"), "cells")
    rows.hint("rebalance", "project", "table_name").write.partitionBy("project", "table_name").parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    tables: dict[tuple[str, str], list[Row]] = {}
    for column in column_types(routed).toLocalIterator():
        tables.setdefault((column.project, column.table_name), []).append(column)
    for project in {project for project, _ in tables}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database_prefix}{project}` LOCATION '{root}/{project}.db'")

    def publish(destination: tuple[str, str]) -> list[tuple]:
        project, table = destination
        columns = sorted(tables[destination], key=lambda column: column.column_name)
        names = column_names([column.column_name for column in columns])
        own = rows.where((F.col("project") == project) & (F.col("table_name") == table))
        typed = [_typed(c).alias(names[c.column_name], metadata={"comment": c.column_name}) for c in columns]
        name = f"`{database_prefix}{project}`.`{table}`"
        own.select("rowkey", *typed).write.option("path", f"{root}/{project}/{table}").saveAsTable(name)

        facts = [F.count(F.lit(1))]
        for column in columns:
            value = F.col(f"`{names[column.column_name]}`")
            number = value.cast("double") if column.kind in ("integer", "decimal") else F.lit(None).cast("double")
            facts += [F.count(value), F.min(number), F.max(number)]
        found = spark.table(name).agg(*[fact.alias(f"f{i}") for i, fact in enumerate(facts)]).first()
        return [
            (project, table, column.column_name, column.kind, found[0], *found[3 * i + 1 : 3 * i + 4])
            for i, column in enumerate(columns)
        ]

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        report = [row for part in pool.map(publish, tables) for row in part]
    return spark.createDataFrame(report, REPORT)
