"""Cell tables: the wide-column store the router writes, kept as Parquet.

All destinations of a batch are written by one partitioned write
(``project=.../table_name=...`` folders), which gives each destination its
own files - one bulk write per destination - without a job per destination.
Namespaces and tables are created in the catalog on first use, only for
names that passed validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.operators.envelopes import NAME_PATTERN

CELL_COLUMNS = ("project", "table_name", "rowkey", "family", "qualifier", "value")
# Stated on reading, or a destination named 007 would come back as a number.
CELL_SCHEMA = ", ".join(f"{name} STRING" for name in CELL_COLUMNS)


def write_cells(cells: DataFrame, root: str, mode: str = "append") -> None:
    """Write cells under ``root``, one folder per destination.

    Rebalancing gives a small destination one file and splits a busy one.
    """
    spread = cells.select(*CELL_COLUMNS).hint("rebalance", "project", "table_name")
    spread.write.mode(mode).partitionBy("project", "table_name").parquet(root)


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """Read every destination's cells back."""
    return spark.read.schema(CELL_SCHEMA).parquet(root).select(*CELL_COLUMNS)


def missing_destinations(destinations: DataFrame, known: DataFrame) -> DataFrame:
    """Destinations without a catalog entry, and whether their namespace is new.

    ``known`` has ``namespace, table_name``; names compare exactly (case
    matters), as in a case-sensitive store.
    """
    k = known.select(F.col("namespace").alias("project"), "table_name").distinct()
    ns = known.select(F.col("namespace").alias("project")).distinct()
    exists = destinations.join(k.withColumn("exists", F.lit(True)), ["project", "table_name"], "left")
    exists = exists.join(ns.withColumn("_ns", F.lit(True)), "project", "left")
    return exists.select(
        "*",
        F.coalesce(F.col("exists"), F.lit(False)).alias("_exists"),
        F.col("_ns").isNull().alias("new_namespace"),
    ).drop("exists", "_ns").withColumnRenamed("_exists", "exists")


def create_destinations(
    spark: SparkSession, to_create: DataFrame, root: str, database_prefix: str = "", made: set | None = None
) -> list[tuple[str, str]]:
    """Create missing namespaces and tables in the catalog, pointing at ``root``.

    ``to_create`` holds validated ``project, table_name`` pairs; only the
    distinct pairs reach the driver, a partition at a time. Names are checked
    again before any DDL is issued. Pairs in ``made`` are passed over, and new
    ones are added to it.
    """
    rows = to_create.select("project", "table_name").distinct().toLocalIterator()
    import re

    name_ok = re.compile(NAME_PATTERN.replace(r"\z", "") + "$")
    made = set() if made is None else made
    created = []
    for r in rows:
        project, table = r["project"], r["table_name"]
        if (project, table) in made:
            continue
        if not (name_ok.match(project) and name_ok.match(table)):
            raise ValueError(f"refusing to create destination {project!r}:{table!r}")
        db = f"{database_prefix}{project}"
        # The namespace lives beside the cells it describes, not in the
        # session's default warehouse folder.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root.rstrip('/')}/_databases/{db}.db'")
        location = f"{root.rstrip('/')}/project={project}/table_name={table}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` "
            "(rowkey STRING, family STRING, qualifier STRING, value STRING) "
            # Files of a stream lie in one folder per micro-batch, which is not a column.
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
        )
        made.add((project, table))
        created.append((project, table))
    return created
