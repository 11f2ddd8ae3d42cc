"""Pack the small files of a day-partitioned table without disturbing its readers.

Continuous landing adds a few files to a day at every run. Packing writes the
rows of such days into new folders, checks that they are complete, and then
points the table's partitions at them, one step in the catalog per partition.
A reader sees the old files or the new ones, never both and never neither.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.sinks.partitions import DEFAULT_PARTITION, PACKED, partition_folders, partition_spec, switch_partition, table_location

TARGET_BYTES = 128 << 20
# Files that one packing wrote share the id of its write.
_PACKED_BY = rf"/{PACKED}/.*/part-\d+-([0-9a-f-]{{36}})"


def partition_files(spark: SparkSession, table: str, partition_col: str = "statdate") -> DataFrame:
    """Rows, files and bytes of each partition, and whether one packing wrote all of it.

    Reads no column of the table, only the row counts of its files.
    """
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
    files = spark.table(table).groupBy(partition_col, *file).agg(F.count(F.lit(1)).alias("rows"))
    writer = F.regexp_extract("file", _PACKED_BY, 1)
    return files.groupBy(partition_col).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        ((F.min(writer) == F.max(writer)) & (F.min(writer) != "")).alias("packed"),
    )


def _is_day(value: str | None) -> bool:
    return value is None or re.fullmatch(r"\d{4}-\d\d-\d\d", value) is not None


def _in_days(column: Column, days: list[str | None]) -> Column:
    known = column.isin([day for day in days if day is not None])
    return known | column.isNull() if None in days else known


def pack_partitions(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, partition_col: str = "statdate"
) -> DataFrame:
    """Rewrite each partition into as few files as ``target_bytes`` allows.

    A partition is left alone if it has few enough files already, if nothing
    has landed in it since it was packed, or if it isn't a day (a folder name
    may spell other text differently). Don't land rows in the table while
    this runs; later ones go to the new folders. Old files stay where they
    are, for readers that began before the switch; remove ``old_folder`` once
    those are done. Returns a row per partition: the partition, rows_before,
    rows_after, files_before, files_after and old_folder (null if unchanged).
    """
    # One row per partition of the table: as many as there are days.
    before = {row[partition_col]: row for row in partition_files(spark, table, partition_col).collect()}
    needed = {day: -(-row["bytes"] // target_bytes) for day, row in before.items()}
    days = [day for day, row in before.items() if not row["packed"] and row["files"] > needed[day] and _is_day(day)]
    after, old = dict(before), {}
    if days:
        root = f"{table_location(spark, table)}/{PACKED}/{uuid.uuid4().hex[:12]}"
        shares = spark.createDataFrame([(day, int(needed[day])) for day in days], "_day STRING, _files INT")
        rows = spark.table(table).where(_in_days(F.col(partition_col), days))
        columns = rows.columns
        rows = rows.join(F.broadcast(shares), F.col(partition_col).eqNullSafe(F.col("_day")))
        share = F.pmod(F.xxhash64(*columns), F.col("_files"))
        spread = rows.repartition(sum(needed[day] for day in days), partition_col, share).select(columns)
        spread.write.partitionBy(partition_col).parquet(root)

        written = spark.read.schema(spark.table(table).schema).parquet(root)
        count = written.groupBy(partition_col, "_metadata.file_path").count().groupBy(partition_col)
        new = {row[0]: row for row in count.agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("files")).collect()}
        for day in days:
            if day not in new or new[day]["rows"] != before[day]["rows"]:
                raise RuntimeError(f"packed files of {partition_col}={day} are not complete; the table is unchanged")
        old = dict(zip(days, partition_folders(spark, table, days, partition_col)))
        for day in days:
            folder = f"{root}/{partition_col}={DEFAULT_PARTITION if day is None else day}"
            switch_partition(spark, table, partition_spec(day, partition_col), folder)
            after[day] = new[day]
    report = [
        (day, row["rows"], after[day]["rows"], row["files"], after[day]["files"], old.get(day)) for day, row in before.items()
    ]
    return spark.createDataFrame(
        report,
        f"{partition_col} STRING, rows_before BIGINT, rows_after BIGINT, files_before BIGINT, files_after BIGINT, old_folder STRING",
    )
