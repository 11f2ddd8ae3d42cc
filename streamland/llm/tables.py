"""Reading the text tables and passing intermediate results through shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.session import scratch_path


# Texts differ in length by orders of magnitude, so what a task hands to Python
# at a time is bounded in bytes as well as in rows.
BATCH_BOUNDS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def bound_batches(spark: SparkSession) -> None:
    """Apply the bounds to the session; safe to call often."""
    for key, value in BATCH_BOUNDS.items():
        spark.conf.set(key, value)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later jobs then start from files every executor can reach, so a lost
    executor costs a re-read and not a recomputation.
    """
    bound_batches(df.sparkSession)
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let each job inside delete its shuffle files when it ends.

    Spark otherwise keeps them until the driver happens to collect garbage, so
    a chain of ``staged`` steps can hold the shuffles of all steps at once. Only
    for results that are written or collected; the former setting comes back.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def one_per(df: DataFrame, key: Column, pick, order: Column) -> DataFrame:
    """One whole row of ``df`` for each value of ``key``.

    ``pick`` is ``F.max_by`` or ``F.min_by``; ``order`` decides which row
    stays, null ordering lowest. Each task first reduces its own rows, so a
    key that many rows share sends one row per task through the shuffle.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in df.columns])
    kept = df.groupBy(key.alias("key")).agg(pick(row, F.struct(order)).alias("row"))
    return kept.select("row.*")
