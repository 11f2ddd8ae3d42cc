"""Builders for small topic dumps made up inside tests."""

from __future__ import annotations

import datetime as dt

from streamland.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def topic_rows(values, topic="t", part_no=0, start=T0, step_ms=1000, first_offset=0):
    """One message per value, one partition, increasing time and offset."""
    out = []
    for i, v in enumerate(values):
        out.append((topic, part_no, first_offset + i, start + dt.timedelta(milliseconds=i * step_ms), None, v))
    return out


def topic_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
