"""The router as a stream: validate envelopes, write cells, log arrivals.

Every message is written in the micro-batch that brings it, before any step
with a watermark, so a message that arrives late loses nothing but its place
in a batch. What arrived late is read from the log of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamland.operators.envelopes import decode_envelopes, is_envelope, payload_cells, routable
from streamland.operators.lateness import late_per_window, with_clock
from streamland.session import prepare
from streamland.sinks.cells import CELL_COLUMNS, CELL_SCHEMA, create_destinations, missing_destinations
from streamland.sources.topics import MESSAGE_KEY, distinct_message_stream
from streamland.streaming.batching import batch_stream
from streamland.streaming.numbering import number_rows
from streamland.streaming.seen import new_messages
from streamland.streaming.writes import overwrite_batch

ARRIVAL_SCHEMA = "topic STRING, part_no INT, msg_offset BIGINT, msg_time TIMESTAMP, batch_id BIGINT"
# Tasks that share one destination's cells of a micro-batch, so that a busy
# destination is not one task and a quiet one not hundreds of small files.
WRITERS_PER_DESTINATION = 8


def start_router_stream(
    spark: SparkSession,
    messages: DataFrame,
    cell_root: str,
    rejects_path: str,
    arrivals_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    known: DataFrame | None = None,
    database_prefix: str | None = None,
) -> StreamingQuery:
    """Start the router on a stream of topic messages.

    Envelopes are written in bulk by time or by count: the trigger interval
    sets the first, the source's limit per trigger the second. Each
    micro-batch writes its cells in one partitioned write, its rejects with
    their reason and the positions of its envelopes, each under its batch id,
    so a batch replayed after a restart replaces its own files. Copies of a
    message are dropped however far apart they arrive; the ranges of offsets
    read so far are kept beside the checkpoint. With
    ``database_prefix`` missing namespaces and tables are created, for
    routable rows only.
    """
    prepare(spark)
    made: set[tuple[str, str]] = set()  # as many names as the catalog gains tables

    def write(messages: DataFrame, batch_id: int) -> None:
        new = new_messages(messages, batch_id, f"{checkpoint}/seen")
        batch = decode_envelopes(new).persist()
        try:
            rejects = batch.where(F.col("reason").isNotNull())
            overwrite_batch(rejects.select(*MESSAGE_KEY, "msg_time", "reason", "value"), rejects_path, batch_id)
            overwrite_batch(batch.where("passes").select(*MESSAGE_KEY, "msg_time"), arrivals_path, batch_id)
            ok = routable(batch)
            if database_prefix is not None:
                found = ok.select("project", "table_name").distinct()
                if known is not None:
                    found = missing_destinations(found, known).where(~F.col("exists"))
                create_destinations(spark, found, cell_root, database_prefix, made)
            writer = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(WRITERS_PER_DESTINATION))
            cells = payload_cells(ok.repartition("project", "table_name", writer)).select(*CELL_COLUMNS)
            overwrite_batch(cells, cell_root, batch_id, ("project", "table_name"))
        finally:
            batch.unpersist()
            new.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_envelope_batches(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    flush_after_ms: int | None = None,
) -> StreamingQuery:
    """Start a stream that numbers passing envelopes in batches and writes their positions.

    Rows carry ``kind``: 'batched' or 'late'. See ``number_rows``. With
    ``flush_after_ms`` unfinished batches are also written on a wall-clock
    timer; a window is then never split between tasks, see ``batch_stream``.
    """
    prepare(messages.sparkSession)
    columns = [*MESSAGE_KEY, "msg_time"]
    if flush_after_ms is not None:
        positions = decode_envelopes(distinct_message_stream(messages)).select(*columns, "passes")
        batched = batch_stream(positions, counted="passes", flush_after_ms=flush_after_ms)
        writer = batched.where("passes").drop("passes").writeStream.format("parquet").option("path", path)
    else:

        def write(batch: DataFrame, batch_id: int) -> None:
            new = new_messages(batch, batch_id, f"{checkpoint}/seen")
            try:
                number_rows(new, "passes", batch_id, path, f"{checkpoint}/windows")
            finally:
                new.unpersist()

        positions = messages.select(*columns, is_envelope(F.col("value")).alias("passes"))
        writer = positions.writeStream.foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_stream_cells(spark: SparkSession, cell_root: str) -> DataFrame:
    """Cells written by the router stream, all batches."""
    return spark.read.schema(CELL_SCHEMA).parquet(cell_root).select(*CELL_COLUMNS)


def late_arrivals(spark: SparkSession, arrivals_path: str) -> DataFrame:
    """Envelopes the router stream received after their window had ended, per window.

    Rows of one micro-batch arrived together.
    """
    log = spark.read.schema(ARRIVAL_SCHEMA).parquet(arrivals_path)
    return late_per_window(with_clock(log, "batch_id", F.floor(F.col("batch_id") / F.lit(10_000))))
