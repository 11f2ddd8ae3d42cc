"""Day-partitioned Parquet tables with partition commits.

A landed partition is committed twice over: it is registered in the catalog
(so SQL readers see it) and a ``_SUCCESS`` marker is written in its folder
(so file readers know it holds data).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Subfolder of a table for packed partitions; readers of the folder pass over names that begin with "_".
PACKED = "_packed"


def create_partitioned_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    columns: str = "id INT, name STRING, age INT, statdate STRING",
    partition_col: str = "statdate",
    drop_first: bool = False,
    database_location: str | None = None,
) -> str:
    """Create ``database.table`` partitioned by ``partition_col``, stored as Parquet.

    The table is dropped first only when ``drop_first`` is set. Dropping keeps
    its files, so the new table then gets an unused folder beside ``location``
    and starts empty. A new database is placed at ``database_location`` when
    given.
    """
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = f"`{database}`.`{table}`"
    if drop_first:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        location = unused_location(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )
    return name


def unused_location(spark: SparkSession, location: str) -> str:
    """``location``, or a new folder beside it if it exists."""
    return f"{location.rstrip('/')}-{uuid.uuid4().hex[:12]}" if _exists(spark, location) else location


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a table."""
    return _location(spark, f"DESCRIBE TABLE EXTENDED {table}")


def partition_folders(spark: SparkSession, table: str, values: list, partition_col: str = "statdate") -> list[str]:
    """The folders the catalog has for partitions; only packed ones lie elsewhere than their value says."""
    root = table_location(spark, table)
    if _exists(spark, f"{root}/{PACKED}"):
        return [_location(spark, f"DESCRIBE TABLE EXTENDED {table} PARTITION ({partition_spec(v, partition_col)})") for v in values]
    return [f"{root}/{partition_col}={DEFAULT_PARTITION if v is None else v}" for v in values]


def _location(spark: SparkSession, describe: str) -> str:
    # A partition's own location comes before its table's.
    return next(r["data_type"] for r in spark.sql(describe).collect() if r["col_name"] == "Location").rstrip("/")


def partition_spec(value: str | None, partition_col: str = "statdate") -> str:
    """The partition of a day as SQL names it; null is the default partition."""
    return f"{partition_col}=null" if value is None else f"{partition_col}='{value}'"


def switch_partition(spark: SparkSession, table: str, spec: str, folder: str) -> None:
    """Point a partition at the complete new files in ``folder``; readers see the old files or these."""
    mark_folder(spark, folder)
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")


def write_partitions(df: DataFrame, table: str, partition_col: str = "statdate") -> None:
    """Append rows to a table, whose columns they have in order.

    Rows of a day are brought together, so a quiet day gets one file and a busy
    one is split. New partitions are registered in the catalog by the write.
    """
    df.hint("rebalance", partition_col).write.insertInto(table)


def touched_partitions(df: DataFrame, partition_col: str = "statdate") -> list:
    """Distinct partition values a write touched (one per day: a small list)."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def register_partitions(spark: SparkSession, table: str) -> None:
    """Add every partition folder under the table's location to the catalog."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def mark_folder(spark: SparkSession, folder: str) -> str:
    """Write an empty ``_SUCCESS`` marker in a folder; return its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()
    return path.toString()


def mark_committed(
    spark: SparkSession, location: str, values: Iterable, partition_col: str = "statdate"
) -> list[str]:
    """Mark partition folders under ``location`` as committed; return the markers' paths."""
    folders = [f"{location.rstrip('/')}/{partition_col}={DEFAULT_PARTITION if v is None else v}" for v in values]
    return [mark_folder(spark, folder) for folder in folders]


def committed_partitions(spark: SparkSession, location: str, partition_col: str = "statdate") -> list[str]:
    """Partition values under ``location`` that carry a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(conf)
    out = []
    if not fs.exists(root):
        return out
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(partition_col + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name.split("=", 1)[1])
    return sorted(out)
