"""SQL functions for users who write the profile merge in SQL.

They are SQL-bodied functions, so Spark inlines their expressions into the
query plan: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MEMBERS = "filter(split(coalesce({x}, ''), ','), m -> m != '')"

# Sorted set union of two comma-joined lists; null when both are null.
REMOVE_DUPLICATE = (
    "CREATE OR REPLACE TEMPORARY FUNCTION remove_duplicate(s1 STRING, s2 STRING) RETURNS STRING "
    "RETURN CASE WHEN s1 IS NULL AND s2 IS NULL THEN NULL ELSE array_join(array_sort(array_distinct("
    f"concat({_MEMBERS.format(x='s1')}, {_MEMBERS.format(x='s2')}))), ',') END"
)

# Merge keeping duplicates; a null side passes the other through.
REMOVE_DUPLICATE_ALL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION remove_duplicate_all(s1 STRING, s2 STRING) RETURNS STRING "
    "RETURN CASE WHEN s1 IS NULL THEN s2 WHEN s2 IS NULL THEN s1 ELSE array_join(array_sort("
    "split(regexp_replace(concat(s1, ',', s2), ',+$', ''), ',')), ',') END"
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``remove_duplicate`` and ``remove_duplicate_all`` for this session."""
    spark.sql(REMOVE_DUPLICATE)
    spark.sql(REMOVE_DUPLICATE_ALL)
