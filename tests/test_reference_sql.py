"""Spark jobs against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from streamland.plans import audit, lander, loader, profiler, reference_sql, router
from tests.compare import diff

JOBS = {
    "activity_decode": profiler.activity_decode,
    "activity_rejects": profiler.activity_rejects,
    "activity_union": profiler.activity_union,
    "profile_aggregate": profiler.profile_aggregate,
    "first_seen": profiler.first_seen,
    "daily_active_users": profiler.daily_active_users,
    "profile_merge": profiler.profile_merge,
    "build_user_profiles": profiler.build_user_profiles,
    "count_batches": router.count_batches,
    "tumbling_windows": router.tumbling_windows,
    "list_merge_distinct": profiler.list_merge_distinct,
    "list_merge_all": profiler.list_merge_all,
    "set_from_changes": profiler.set_from_changes,
    "offset_gaps": audit.offset_gaps,
    "duplicate_deliveries": audit.duplicate_deliveries,
    "subscriber_parse": loader.subscriber_parse,
    "subscriber_rejects": loader.subscriber_rejects,
    "person_decode": lander.person_decode,
    "landed_partition_commits": lander.landed_partition_commits,
    "subscriber_field_failures": loader.subscriber_field_failures,
    "destination_name_collisions": router.destination_name_collisions,
    "latest_attributes": profiler.latest_attributes,
    "active_days": profiler.active_days,
    "active_days_rollup": profiler.active_days_rollup,
    "dormant_profiles": profiler.dormant_profiles,
    "profile_key_check": profiler.profile_key_check,
    "registration_after_first_seen": profiler.registration_after_first_seen,
    "uuid_spelling_variants": profiler.uuid_spelling_variants,
    "top_active_devices": profiler.top_active_devices,
    "ingest_lag_hourly": profiler.ingest_lag_hourly,
    "late_activity_rows": profiler.late_activity_rows,
    "active_day_histogram": profiler.active_day_histogram,
    "channel_user_counts": profiler.channel_user_counts,
    "new_users_per_day": profiler.new_users_per_day,
    "register_cohort_retention": profiler.register_cohort_retention,
    "profile_snapshot_as_of": profiler.profile_snapshot_as_of,
    "subscriber_load_audit": loader.subscriber_load_audit,
    "person_rejects": lander.person_rejects,
    "day_partition_key": lander.day_partition_key,
    "persons_after_start": lander.persons_after_start,
    "late_person_events": lander.late_person_events,
    "landed_since_cursor": lander.landed_since_cursor,
    "mirrored_duplicates": audit.mirrored_duplicates,
    "raw_topic_snapshot": audit.raw_topic_snapshot,
    "profile_field_changes": profiler.profile_field_changes,
}


def test_every_statement_has_a_job():
    assert set(reference_sql.ALL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    problem = diff(JOBS[name](spark, folder), reference_sql.ALL[name], folder)
    assert problem == "", problem
