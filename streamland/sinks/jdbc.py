"""Relational tables over JDBC: batched appends of typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batchsize: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to ``table`` with batched inserts, one connection per task.

    ``num_partitions`` caps concurrent connections to the database.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url=url, table=table, mode="append", properties=props)
