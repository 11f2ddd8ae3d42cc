"""The profile merge written as Spark SQL over temporary views.

For teams that keep their jobs as SQL: the same result as
``plans.profiler.profile_merge``, with the list merge called as a SQL
function. Views: ``activity`` (usable messages with ``day``) and
``stored_profiles`` (rowkey, f1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamland.functions.sql import register_sql_functions
from streamland.operators.activity import with_event_day
from streamland.plans import inputs

PROFILE_MERGE_SQL = """
SELECT a.rowkey, a.uuid, a.pkg, a.channel, a.bdModel,
       coalesce(s.f1.registerTime, CAST(a.first_seen AS STRING)) AS registerTime,
       remove_duplicate(a.days, s.f1.activeDates) AS activeDates
FROM (
  SELECT md5(uuid) AS rowkey, uuid,
         max_by(pkg, struct(msg_time, source, part_no, msg_offset)) FILTER (WHERE pkg IS NOT NULL) AS pkg,
         max_by(channel, struct(msg_time, source, part_no, msg_offset)) FILTER (WHERE channel IS NOT NULL) AS channel,
         max_by(bdModel, struct(msg_time, source, part_no, msg_offset)) FILTER (WHERE bdModel IS NOT NULL) AS bdModel,
         min(rectime) AS first_seen,
         coalesce(array_join(array_sort(collect_set(day)), ','), '') AS days
  FROM activity GROUP BY uuid
) a LEFT JOIN stored_profiles s ON a.rowkey = s.rowkey
"""


def profile_merge_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed profile rows computed by ``PROFILE_MERGE_SQL``."""
    register_sql_functions(spark)
    with_event_day(inputs.activity(spark, tables_dir)).createOrReplaceTempView("activity")
    inputs.stored_profiles(spark, tables_dir).createOrReplaceTempView("stored_profiles")
    return spark.sql(PROFILE_MERGE_SQL)
