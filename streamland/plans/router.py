"""Router jobs: envelope validation, payload cells, destinations and batching.

Input is the ``http_envelopes`` topic. Arrival order is (msg_time, part_no,
msg_offset). Exact copies of a message count once.
"""

from __future__ import annotations

import uuid as _uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamland.functions.times import epoch_millis, utc_date
from streamland.operators.batching import (
    batch_summary,
    collect_batches,
    count_batches as _count_batches,
)
from streamland.operators.envelopes import (
    NAME_PATTERN,
    cell_rowkey,
    decode_envelopes,
    destination_key,
    payload_cells as _payload_cells,
    repair_envelopes,
    routable,
)
from streamland.operators.ordering import join_null_safe
from streamland.plans import inputs
from streamland.session import scratch_path
from streamland.sinks.cells import (
    CELL_SCHEMA,
    create_destinations,
    missing_destinations,
    read_cells,
    write_cells,
)
from streamland.sinks.wide import publish_tables
from streamland.sources.topics import MESSAGE_KEY, distinct_messages, read_table

ROUTER_TOPIC = "router_messages"


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct router message, decoded and classified."""
    return decode_envelopes(distinct_messages(inputs.topic(spark, tables_dir, ROUTER_TOPIC)))


def _routable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routable(envelopes(spark, tables_dir))


def envelope_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are JSON objects carrying the keys project, table and data."""
    return envelopes(spark, tables_dir).where("passes").select("part_no", "msg_offset", "msg_time", "value")


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing envelopes as project, table and payload text."""
    return envelopes(spark, tables_dir).where("passes").select(
        "part_no", "msg_offset", "project", "table_name", "data_text"
    )


def envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be routed, with the first reason."""
    return envelopes(spark, tables_dir).where(F.col("reason").isNotNull()).select(
        "part_no", "msg_offset", "reason", "value"
    )


def route_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routable envelopes and cells per destination project:table."""
    r = _routable(spark, tables_dir)
    return r.groupBy("project", "table_name").agg(
        F.count(F.lit(1)).alias("envelopes"), F.sum(F.size("cells")).cast("bigint").alias("cells")
    ).select("project", "table_name", destination_key().alias("dest"), "envelopes", "cells")


def payload_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cell per non-null payload key of each routable envelope."""
    return _payload_cells(_routable(spark, tables_dir))


def cells_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell writes resolved per destination row and qualifier, newest value winning.

    The row key here is the write clock (epoch ms of msg_time), as a store
    keyed by write time would see it: envelopes of one destination in the
    same millisecond share a row.
    """
    r = _routable(spark, tables_dir)
    order = F.struct("msg_time", "part_no", "msg_offset", "topic")
    c = r.select(
        "project",
        "table_name",
        epoch_millis(F.col("msg_time")).cast("string").alias("rowkey"),
        order.alias("_o"),
        F.explode("cells").alias("qualifier", "value"),
    )
    return c.groupBy("project", "table_name", "rowkey", "qualifier").agg(
        F.max_by("value", "_o").alias("value"), F.count(F.lit(1)).alias("writes")
    )


def cell_row_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination row as one map from qualifier to value."""
    r = _routable(spark, tables_dir)
    return r.select("project", "table_name", cell_rowkey().alias("rowkey"), "cells")


def route_destination_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations of a run, whether each exists in the catalog, and what to create."""
    r = _routable(spark, tables_dir)
    dest = r.groupBy("project", "table_name").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum(F.size("cells")).cast("bigint").alias("cells"),
        F.min("msg_time").alias("first_msg_time"),
    )
    known = read_table(spark, tables_dir, "known_tables")
    return missing_destinations(dest, known).select(
        "project", "table_name", "envelopes", "cells", "first_msg_time", "exists", "new_namespace"
    )


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys per destination: envelopes holding each, and how often it is null."""
    e = envelopes(spark, tables_dir).where(F.col("reason").isNull() | (F.col("reason") == "no cells"))
    k = e.select("project", "table_name", F.explode("key_nulls").alias("qualifier", "is_null"))
    return k.groupBy("project", "table_name", "qualifier").agg(
        F.count(F.lit(1)).alias("envelopes"), F.count_if("is_null").alias("null_values")
    )


def destination_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed envelopes and cells per destination and UTC day of arrival."""
    r = _routable(spark, tables_dir)
    return r.groupBy("project", "table_name", utc_date(F.col("msg_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("envelopes"), F.sum(F.size("cells")).cast("bigint").alias("cells")
    )


TOP_DESTINATIONS = 10


def approx_top_destinations(spark: SparkSession, tables_dir: str, k: int = TOP_DESTINATIONS) -> DataFrame:
    """The ``k`` busiest destinations by envelope count, in one pass.

    Counts come from one partial-then-final aggregation (map-side combine),
    so they are exact; the top ``k`` are taken per partition and merged.
    """
    r = _routable(spark, tables_dir)
    counts = r.groupBy("project", "table_name").agg(F.count(F.lit(1)).alias("envelopes_est"))
    return counts.orderBy(F.col("envelopes_est").desc(), "project", "table_name").limit(k)


# --- windows and batches --------------------------------------------------------


def _passing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes(spark, tables_dir).where("passes")


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing envelopes per 10-second window of message time."""
    p = _passing(spark, tables_dir)
    w = F.window("msg_time", "10 seconds")
    return p.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )


def count_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of at most 100 passing envelopes per 10-second window."""
    p = _passing(spark, tables_dir).select("topic", "part_no", "msg_offset", "msg_time")
    return batch_summary(_count_batches(p))


def count_batches_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of at most 100 per destination and 10-second window."""
    p = _passing(spark, tables_dir).where(
        F.col("project").rlike(NAME_PATTERN) & F.col("table_name").rlike(NAME_PATTERN)
    ).select("topic", "part_no", "msg_offset", "msg_time", "project", "table_name")
    b = _count_batches(p, keys=("project", "table_name"))
    return b.groupBy("project", "table_name", "window_start", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("rows")
    )


def batch_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch as one ordered list of its envelopes."""
    p = _passing(spark, tables_dir).select(
        "topic", "part_no", "msg_offset", "msg_time", "project", "table_name", "data_text"
    )
    return collect_batches(
        _count_batches(p), ["part_no", "msg_offset", "project", "table_name", "data_text"]
    )


def batch_destination_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk writes per batch: one per destination present, with envelope and cell counts."""
    p = _passing(spark, tables_dir).select(
        "topic", "part_no", "msg_offset", "msg_time", "project", "table_name", "cells", "reason"
    )
    b = _count_batches(p).where(F.col("reason").isNull())
    return b.groupBy("window_start", "batch_no", "project", "table_name").agg(
        F.count(F.lit(1)).alias("envelopes"), F.sum(F.size("cells")).cast("bigint").alias("cells")
    )


# --- the router ---------------------------------------------------------------------


REJECT_COLUMNS = (*MESSAGE_KEY, "msg_time", "reason", "value")


def _without(new: DataFrame, path: str, schema: StructType | str, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose keys are not stored under ``path`` yet."""
    try:
        stored = new.sparkSession.read.schema(schema).parquet(path).select(*keys)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return new  # nothing written yet
    return join_null_safe(new, stored, keys, "left_anti")


def run_router(
    spark: SparkSession,
    messages: DataFrame,
    cell_root: str,
    rejects_path: str,
    known: DataFrame | None = None,
    database_prefix: str | None = None,
) -> DataFrame:
    """Router entry point for a bounded read of the topic.

    Validates envelopes, writes rejects with their reason, creates missing
    namespaces and tables (only from routable rows, and only when
    ``database_prefix`` is given), and writes all cells in one partitioned
    write - one set of files per destination. Row keys come from message
    positions, so a run started again into the same folders, after a failure
    or over a longer topic, adds only the cells and rejects that are not
    there yet. Returns the cells.
    """
    decoded = decode_envelopes(distinct_messages(messages)).persist()
    try:
        rejects = decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        _without(rejects, rejects_path, rejects.schema, [*MESSAGE_KEY, "msg_time"]).write.mode("append").parquet(
            rejects_path
        )
        cells = _without(
            _payload_cells(routable(decoded)), cell_root, CELL_SCHEMA, ["project", "table_name", "rowkey", "qualifier"]
        )
        if database_prefix is not None:
            dest = routable(decoded).select("project", "table_name").distinct()
            if known is not None:
                dest = missing_destinations(dest, known).where(~F.col("exists"))
            create_destinations(spark, dest, cell_root, database_prefix)
        write_cells(cells, cell_root)
    finally:
        decoded.unpersist()
    return read_cells(spark, cell_root)


def recover_cells(spark: SparkSession, messages: DataFrame, cell_root: str) -> DataFrame:
    """Write the cells of routable envelopes that are missing under ``cell_root``; return just those.

    Repairs the tables after a run that lost messages. Row keys come from
    message positions, so stored cells are recognised and left untouched, and a
    second run finds nothing to write.
    """
    cells = _payload_cells(routable(decode_envelopes(distinct_messages(messages))))
    missing = _without(cells, cell_root, CELL_SCHEMA, ["project", "table_name", "rowkey", "qualifier"])
    # What is missing must be known before writing, as the write changes the answer.
    found = scratch_path(spark, "missing_cells")
    missing.write.parquet(found)
    missing = spark.read.schema(missing.schema).parquet(found)
    write_cells(missing, cell_root)
    return missing


def route_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the topic dump into per-destination cell tables and read the cells back.

    Destinations missing from the catalog listing are created as tables in
    databases named ``routed_<run>_<project>``, so each run's catalog
    entries stay apart.
    """
    root = scratch_path(spark, "router")
    return run_router(
        spark,
        inputs.topic(spark, tables_dir, ROUTER_TOPIC),
        f"{root}/cells",
        f"{root}/rejects",
        known=read_table(spark, tables_dir, "known_tables"),
        database_prefix=f"routed_{_uuid.uuid4().hex[:8]}_",
    )


def run_reprocessing(
    spark: SparkSession, messages: DataFrame, cell_root: str, rejects_path: str, **destinations
) -> DataFrame:
    """Route rejected envelopes again after putting the case and spaces of keys and names right.

    Messages that were routable as sent are left out. Otherwise this is
    ``run_router``: what is beyond repair goes to ``rejects_path`` with its
    reason, and a second run writes nothing. Returns the cells.
    """
    rejected = decode_envelopes(distinct_messages(messages)).where(F.col("reason").isNotNull())
    return run_router(
        spark, repair_envelopes(rejected.select(*MESSAGE_KEY, "msg_time", "value")), cell_root, rejects_path, **destinations
    )


def reprocess_rejected_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cells of rejected envelopes that only case and spaces kept from their tables."""
    root = scratch_path(spark, "reprocessed")
    return run_reprocessing(
        spark,
        inputs.topic(spark, tables_dir, ROUTER_TOPIC),
        f"{root}/cells",
        f"{root}/rejects",
        known=read_table(spark, tables_dir, "known_tables"),
        database_prefix=f"reprocessed_{_uuid.uuid4().hex[:8]}_",
    )


def publish_destination_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each destination as a wide table with typed columns; return a row per column.

    Tables are named ``published_<run>_<project>.<table_name>``.
    """
    routed = _routable(spark, tables_dir).persist()
    try:
        return publish_tables(spark, routed, scratch_path(spark, "published"), f"published_{_uuid.uuid4().hex[:8]}_")
    finally:
        routed.unpersist()


def destination_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination names that become one name once case is folded.

    Spark's catalog folds identifier case while the wide-column store kept
    ``Shop`` and ``shop`` apart, so such pairs must be resolved before any
    table is created. Names come from passing envelopes whose project and
    table are strings, and from the catalog listing.
    """
    e = envelopes(spark, tables_dir).where(
        "passes AND project IS NOT NULL AND table_name IS NOT NULL"
    ).select("project", "table_name", F.lit(1).alias("_env"), F.lit(False).alias("_known"))
    known = read_table(spark, tables_dir, "known_tables").select(
        F.col("namespace").alias("project"), "table_name", F.lit(0).alias("_env"), F.lit(True).alias("_known")
    )
    names = e.unionByName(known)
    per_name = names.groupBy("project", "table_name").agg(
        F.sum("_env").cast("bigint").alias("envelopes"), F.max("_known").alias("known")
    )
    folded = per_name.groupBy(
        F.lower("project").alias("folded_project"), F.lower("table_name").alias("folded_table")
    ).agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.array_sort(F.collect_list(destination_key())).alias("names"),
        F.sum("envelopes").alias("envelopes"),
        F.max("known").alias("known"),
    )
    return folded.where(F.col("spellings") > 1)


# --- reference SQL (DuckDB) stating what jobs of this module return; used by tests ---

# Passing envelopes in arrival order with their 10-second window and batch.
BATCHES_CTE = r"""
env AS (
  SELECT DISTINCT topic, part_no, msg_offset, msg_time, value FROM router_messages
), passing AS (
  SELECT * FROM (
    SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM env
  ) WHERE t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_exists(t, '$.project') AND json_exists(t, '$.table') AND json_exists(t, '$.data')
), windowed AS (
  SELECT *, time_bucket(INTERVAL 10 SECOND, timezone('UTC', msg_time), TIMESTAMP '1970-01-01') AS window_start
  FROM passing
), ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY msg_time, part_no, msg_offset) - 1) AS rn
  FROM windowed
)
"""

COUNT_BATCHES_SQL = "WITH " + BATCHES_CTE + r"""
SELECT window_start, CAST(rn // 100 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS rows,
  arg_min(part_no, rn) AS first_part_no, arg_min(msg_offset, rn) AS first_msg_offset
FROM ranked GROUP BY ALL
"""

TUMBLING_WINDOWS_SQL = "WITH " + BATCHES_CTE + r"""
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS messages
FROM windowed GROUP BY window_start
"""

DESTINATION_NAME_COLLISIONS_SQL = r"""
WITH env AS (
  SELECT DISTINCT topic, part_no, msg_offset, value FROM router_messages
), obj AS (
  SELECT CASE WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM env)
), names AS (
  SELECT json_extract_string(j, '$.project') AS project, json_extract_string(j, '$.table') AS table_name,
         1 AS env, false AS known
  FROM obj
  WHERE json_exists(j, '$.project') AND json_exists(j, '$.table') AND json_exists(j, '$.data')
    AND json_type(j, '$.project') = 'VARCHAR' AND json_type(j, '$.table') = 'VARCHAR'
  UNION ALL
  SELECT namespace, table_name, 0, true FROM known_tables
), per_name AS (
  SELECT project, table_name, sum(env) AS envelopes, bool_or(known) AS known FROM names GROUP BY ALL
)
SELECT lower(project) AS folded_project, lower(table_name) AS folded_table,
  CAST(count(*) AS INTEGER) AS spellings, list_sort(list(project || ':' || table_name)) AS names,
  sum(envelopes) AS envelopes, bool_or(known) AS known
FROM per_name GROUP BY ALL HAVING count(*) > 1
"""
