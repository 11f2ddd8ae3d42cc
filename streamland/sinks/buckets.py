"""A keyed table that an upsert rewrites only where keys changed.

Rows lie in buckets by a hash of their key, each bucket a partition of the
table. An upsert writes new files for the buckets that its keys fall in and
points those partitions at them. All other buckets keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.sinks.partitions import switch_partition, table_location

BUCKET = "_bucket"
_BUCKETS = "buckets"
_KEY = "key"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, key: str, path: str, mode: str = "errorifexists") -> None:
    rows.repartition(BUCKET).sortWithinPartitions(BUCKET, key).write.mode(mode).partitionBy(BUCKET).parquet(path)


def create_keyed_table(rows: DataFrame, table: str, key: str, location: str, buckets: int) -> None:
    """Save rows, at most one per key, as a table in ``buckets`` buckets.

    Choose so many that a usual upsert touches a part of them and a bucket
    still fills a file.
    """
    spark = rows.sparkSession
    _write(rows.withColumn(BUCKET, _bucket(key, buckets)), key, location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) "
        f"LOCATION '{location}' TBLPROPERTIES ('{_BUCKETS}' = '{buckets}', '{_KEY}' = '{key}')"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows."""
    return spark.table(table).drop(BUCKET)


def upsert_keyed_table(changes: DataFrame, table: str) -> int:
    """Replace or add the rows of ``changes``, at most one per key; returns the number of buckets rewritten.

    Readers see each key's old row or its new one. One upsert may run at a
    time. Files of rewritten buckets stay, for readers that began before.
    """
    spark = changes.sparkSession
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    key, buckets = properties[_KEY], int(properties[_BUCKETS])
    changes = changes.withColumn(BUCKET, _bucket(key, buckets)).persist()
    try:
        touched = sorted(row[0] for row in changes.select(BUCKET).distinct().collect())
        if not touched:
            return 0
        stored = spark.table(table).where(F.col(BUCKET).isin(touched))
        merged = stored.join(changes.select(key), key, "left_anti").select(stored.columns).unionByName(changes)
        folder = f"{table_location(spark, table)}/_versions/{uuid.uuid4().hex[:12]}"
        _write(merged, key, folder)
    finally:
        changes.unpersist()
    for bucket in touched:
        spec = f"{BUCKET}={bucket}"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec})")
        switch_partition(spark, table, spec, f"{folder}/{spec}")
    return len(touched)
