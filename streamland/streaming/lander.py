"""The lander as a stream: person events into day partitions, committed per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamland.functions.times import utc_timestamp
from streamland.operators.persons import decode_persons, landed
from streamland.sinks.partitions import mark_committed, register_partitions, table_location, unused_location
from streamland.sources.topics import starting_at
from streamland.streaming.seen import new_messages
from streamland.streaming.writes import overwrite_batch

LANDED = ("part_no", "msg_offset", "id", "name", "age", "statdate")


def create_stream_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    drop_first: bool = False,
    database_location: str | None = None,
) -> str:
    """The landed table: Parquet, partitioned by day and then by batch id.

    With ``drop_first`` the new table starts empty, in an unused folder beside
    ``location``.
    """
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = f"`{database}`.`{table}`"
    if drop_first:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        location = unused_location(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (part_no INT, msg_offset BIGINT, id INT, name STRING, "
        "age INT, statdate STRING, batch_id BIGINT) USING parquet "
        f"PARTITIONED BY (statdate, batch_id) LOCATION '{location}'"
    )
    return name


def start_lander_stream(
    spark: SparkSession,
    messages: DataFrame,
    database: str,
    table: str,
    location: str,
    rejects_path: str,
    checkpoint: str,
    start: str | None = None,
    trigger: dict | None = None,
    drop_first: bool = False,
    database_location: str | None = None,
) -> StreamingQuery:
    """Start the lander: every 20 s by default, land the batch's rows and commit them.

    Rows go to their own day partition however late they arrive: nothing
    is dropped for lateness. Copies of a message are dropped however far
    apart they arrive. Each
    micro-batch writes under its batch id (replays replace their own files),
    then registers the new partitions in the catalog and writes a
    ``_SUCCESS`` marker in every day folder it touched. ``start`` (UTC
    'yyyy-MM-dd HH:mm:ss') skips messages appended before it.
    """
    name = create_stream_table(spark, database, table, location, drop_first, database_location)
    location = table_location(spark, name)
    src = messages if start is None else starting_at(messages, utc_timestamp(start))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_messages(batch, batch_id, f"{checkpoint}/seen")
        decoded = decode_persons(new).persist()
        try:
            rows = landed(decoded).select(*LANDED)
            overwrite_batch(rows, location, batch_id, ("statdate",))
            overwrite_batch(
                decoded.where(F.col("reason").isNotNull()).select("topic", "part_no", "msg_offset", "reason", "value"),
                rejects_path,
                batch_id,
            )
            days = [r[0] for r in rows.select("statdate").distinct().collect()]
            register_partitions(spark, name)
            mark_committed(spark, location, days)
        finally:
            decoded.unpersist()
            new.unpersist()

    writer = src.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "20 seconds"})).start()


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed table, one row per source position."""
    return spark.table(table).select(*LANDED)
