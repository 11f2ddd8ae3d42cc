"""Reading a day-partitioned table incrementally, in partition-time order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamland.functions.times import partition_time
from streamland.sinks.partitions import DEFAULT_PARTITION, committed_partitions, table_location

LANDED_SCHEMA = "part_no INT, msg_offset BIGINT, id INT, name STRING, age INT, statdate STRING"


def partitions_since(
    spark: SparkSession,
    location: str,
    cursor: str,
    partition_col: str = "statdate",
    schema: T.StructType | str = LANDED_SCHEMA,
) -> DataFrame:
    """Rows of partitions after ``cursor`` ('yyyy-MM-dd'), with their partition time.

    The filter is on the partition column, so Spark prunes folders at the
    scan and reads only the new days; the default (null) partition is never
    returned. Order by ``partition_time`` to consume days in order. The
    table's declared ``schema`` keeps the partition column as text (file
    listing alone would guess DATE).
    """
    df = spark.read.schema(schema).parquet(location)
    kept = df.where(F.col(partition_col) > F.lit(cursor))
    return kept.withColumn("partition_time", partition_time(F.col(partition_col)))


def tail_partitions(
    spark: SparkSession, location: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow a partitioned table as a stream: new files are read as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def new_days(
    spark: SparkSession, table: str, cursor_path: str, partition_col: str = "statdate"
) -> Iterator[tuple[str, DataFrame]]:
    """Committed days of a table that were not read before, oldest first, each with its rows.

    A day counts as read, and is added to the list at ``cursor_path``, when the
    caller asks for what follows it. A caller that fails while it works on a
    day gets that day again. A day committed late is found however old it is;
    rows that land in a day after it was read are not. The default (null)
    partition is no day.
    """
    try:
        read = {row[0] for row in spark.read.schema("day STRING").parquet(cursor_path).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        read = set()  # the first run
    committed = set(committed_partitions(spark, table_location(spark, table), partition_col)) - {DEFAULT_PARTITION}
    for day in sorted(committed - read):
        yield day, spark.table(table).where(F.col(partition_col) == day)
        spark.createDataFrame([(day,)], "day STRING").coalesce(1).write.mode("append").parquet(cursor_path)
