"""The stored profile table: one row per user, one column family ``f1``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_FIELDS = ("uuid", "pkg", "channel", "bdModel", "registerTime", "activeDates")

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("rowkey", T.StringType()),
        T.StructField(
            "f1", T.StructType([T.StructField(f, T.StringType()) for f in PROFILE_FIELDS])
        ),
    ]
)


def flatten_profiles(stored: DataFrame) -> DataFrame:
    """``rowkey`` plus the six ``f1`` fields as columns; a null family gives nulls.

    Only the fields a caller selects afterwards are read from Parquet: Spark
    prunes nested struct fields at the scan.
    """
    return stored.select("rowkey", *[F.col(f"f1.{f}").alias(f) for f in PROFILE_FIELDS])


def pack_profiles(flat: DataFrame) -> DataFrame:
    """Inverse of ``flatten_profiles``: pack the six fields into ``f1``."""
    return flat.select("rowkey", F.struct(*[F.col(f) for f in PROFILE_FIELDS]).alias("f1"))
