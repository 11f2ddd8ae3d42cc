"""Physical plans: pushdown and pruning reach the scan, no Python in batch jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from streamland.plans import lander, profiler, router


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_batch_jobs_stay_in_the_jvm(spark, sf0001):
    for job in (profiler.profile_aggregate, profiler.build_user_profiles, router.payload_cells, router.count_batches):
        plan = _plan(job(spark, sf0001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(lander.persons_after_start(spark, sf0001))
    assert "PushedFilters: [IsNotNull(msg_time), GreaterThanOrEqual(msg_time," in plan
    assert "LessThan(msg_time," in _plan(profiler.profile_snapshot_as_of(spark, sf0001))
    scan = _plan(profiler.registration_after_first_seen(spark, sf0001))
    # Only the two profile fields the report needs are read from the family.
    assert "ReadSchema: struct<rowkey:string,f1:struct<registerTime:string>>" in scan


def test_no_single_partition_exchange_in_profile_jobs(spark, sf0001):
    for job in (profiler.profile_aggregate, profiler.profile_merge, profiler.daily_profile_changes):
        assert "SinglePartition" not in _plan(job(spark, sf0001)), job.__name__


def test_numeric_summaries_plan_as_hash_aggregates(spark, sf0001):
    from streamland.plans import lander as lander_jobs

    for job in (router.count_batches, profiler.set_from_changes, lander_jobs.day_partition_key):
        assert "SortAggregate" not in _plan(job(spark, sf0001)), job.__name__


def test_profile_merge_is_a_sort_merge_join_without_broadcast_hints(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(profiler.merged_profile_table(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "FullOuter" in plan
