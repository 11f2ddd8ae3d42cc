"""The loader as a stream: type lines, tap the raw text, append typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamland.operators.subscribers import SUBSCRIBER_COLUMNS, parse_subscribers
from streamland.sinks.jdbc import jdbc_append
from streamland.streaming.seen import new_messages
from streamland.streaming.writes import overwrite_batch


def start_loader_stream(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    tap_path: str | None = None,
    trigger: dict | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "brtl_pd_rtl",
    jdbc_properties: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the loader on a stream of subscriber lines.

    Each micro-batch is read once and used twice: the raw lines go to the
    tap (files under ``tap_path``) as a second consumer of the same batch,
    and the typed rows to the table. Rows keep their source position and are written under their
    batch id, so a replayed batch replaces its own rows. No row is dropped
    for arriving late. Copies of a message are dropped however far apart they
    arrive (overlapping dumps). With ``jdbc_url`` the accepted rows are
    also appended to ``jdbc_table``, which has the subscriber columns alone
    (at-least-once: a batch repeated after a failure is appended again).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = new_messages(batch, batch_id, f"{checkpoint}/seen")
        try:
            if tap_path is not None:
                overwrite_batch(batch.select("topic", "part_no", "msg_offset", "value"), tap_path, batch_id)
            typed = parse_subscribers(batch)
            accepted = typed.where("accepted").select("part_no", "msg_offset", *SUBSCRIBER_COLUMNS)
            overwrite_batch(accepted, table_path, batch_id)
            overwrite_batch(
                typed.where(~F.col("accepted")).select("topic", "part_no", "msg_offset", "reason", "value"),
                rejects_path,
                batch_id,
            )
            if jdbc_url is not None:
                jdbc_append(accepted.select(*SUBSCRIBER_COLUMNS), jdbc_url, jdbc_table, jdbc_properties)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded table, one row per source position."""
    return spark.read.parquet(table_path).drop("batch_id")
