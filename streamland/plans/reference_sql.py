"""Registry of the reference SQL (DuckDB dialect) kept beside each job.

Each statement states what one job returns and lives in that job's module;
tests run it over the same Parquet tables, registered as views under their
table names, and compare with the Spark job.
"""

from __future__ import annotations

from streamland.plans.audit import (
    DUPLICATE_DELIVERIES_SQL,
    MIRRORED_DUPLICATES_SQL,
    OFFSET_GAPS_SQL,
    RAW_TOPIC_SNAPSHOT_SQL,
)
from streamland.plans.lander import (
    DAY_PARTITION_KEY_SQL,
    LANDED_PARTITION_COMMITS_SQL,
    LANDED_SINCE_CURSOR_SQL,
    LATE_PERSON_EVENTS_SQL,
    PERSONS_AFTER_START_SQL,
    PERSON_DECODE_SQL,
    PERSON_REJECTS_SQL,
)
from streamland.plans.loader import (
    SUBSCRIBER_FIELD_FAILURES_SQL,
    SUBSCRIBER_LOAD_AUDIT_SQL,
    SUBSCRIBER_PARSE_SQL,
    SUBSCRIBER_REJECTS_SQL,
)
from streamland.plans.profiler import (
    ACTIVE_DAYS_ROLLUP_SQL,
    ACTIVE_DAYS_SQL,
    ACTIVE_DAY_HISTOGRAM_SQL,
    ACTIVITY_CTE,
    ACTIVITY_DECODE_SQL,
    ACTIVITY_REJECTS_SQL,
    ACTIVITY_UNION_SQL,
    BUILD_USER_PROFILES_SQL,
    CHANNEL_USER_COUNTS_SQL,
    DAILY_ACTIVE_USERS_SQL,
    DORMANT_PROFILES_SQL,
    FIRST_SEEN_SQL,
    INGEST_LAG_HOURLY_SQL,
    LATEST_ATTRIBUTES_SQL,
    LATE_ACTIVITY_ROWS_SQL,
    LIST_MERGE_ALL_SQL,
    LIST_MERGE_DISTINCT_SQL,
    NEW_USERS_PER_DAY_SQL,
    PROFILE_AGGREGATE_SQL,
    PROFILE_KEY_CHECK_SQL,
    PROFILE_FIELD_CHANGES_SQL,
    PROFILE_MERGE_SQL,
    PROFILE_SNAPSHOT_AS_OF_SQL,
    REGISTER_COHORT_RETENTION_SQL,
    REGISTRATION_AFTER_FIRST_SEEN_SQL,
    SET_FROM_CHANGES_SQL,
    TOP_ACTIVE_DEVICES_SQL,
    UUID_SPELLING_VARIANTS_SQL,
)
from streamland.plans.router import (
    COUNT_BATCHES_SQL,
    DESTINATION_NAME_COLLISIONS_SQL,
    TUMBLING_WINDOWS_SQL,
)

__all__ = ["ACTIVITY_CTE", "ALL"]

ALL: dict[str, str] = {
    "activity_decode": ACTIVITY_DECODE_SQL,
    "activity_rejects": ACTIVITY_REJECTS_SQL,
    "activity_union": ACTIVITY_UNION_SQL,
    "profile_aggregate": PROFILE_AGGREGATE_SQL,
    "first_seen": FIRST_SEEN_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "profile_merge": PROFILE_MERGE_SQL,
    "build_user_profiles": BUILD_USER_PROFILES_SQL,
    "count_batches": COUNT_BATCHES_SQL,
    "tumbling_windows": TUMBLING_WINDOWS_SQL,
    "list_merge_distinct": LIST_MERGE_DISTINCT_SQL,
    "list_merge_all": LIST_MERGE_ALL_SQL,
    "set_from_changes": SET_FROM_CHANGES_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "subscriber_parse": SUBSCRIBER_PARSE_SQL,
    "subscriber_rejects": SUBSCRIBER_REJECTS_SQL,
    "person_decode": PERSON_DECODE_SQL,
    "landed_partition_commits": LANDED_PARTITION_COMMITS_SQL,
    "subscriber_field_failures": SUBSCRIBER_FIELD_FAILURES_SQL,
    "destination_name_collisions": DESTINATION_NAME_COLLISIONS_SQL,
    "latest_attributes": LATEST_ATTRIBUTES_SQL,
    "active_days": ACTIVE_DAYS_SQL,
    "active_days_rollup": ACTIVE_DAYS_ROLLUP_SQL,
    "dormant_profiles": DORMANT_PROFILES_SQL,
    "profile_key_check": PROFILE_KEY_CHECK_SQL,
    "registration_after_first_seen": REGISTRATION_AFTER_FIRST_SEEN_SQL,
    "uuid_spelling_variants": UUID_SPELLING_VARIANTS_SQL,
    "top_active_devices": TOP_ACTIVE_DEVICES_SQL,
    "ingest_lag_hourly": INGEST_LAG_HOURLY_SQL,
    "late_activity_rows": LATE_ACTIVITY_ROWS_SQL,
    "active_day_histogram": ACTIVE_DAY_HISTOGRAM_SQL,
    "channel_user_counts": CHANNEL_USER_COUNTS_SQL,
    "new_users_per_day": NEW_USERS_PER_DAY_SQL,
    "register_cohort_retention": REGISTER_COHORT_RETENTION_SQL,
    "profile_snapshot_as_of": PROFILE_SNAPSHOT_AS_OF_SQL,
    "subscriber_load_audit": SUBSCRIBER_LOAD_AUDIT_SQL,
    "person_rejects": PERSON_REJECTS_SQL,
    "day_partition_key": DAY_PARTITION_KEY_SQL,
    "persons_after_start": PERSONS_AFTER_START_SQL,
    "late_person_events": LATE_PERSON_EVENTS_SQL,
    "landed_since_cursor": LANDED_SINCE_CURSOR_SQL,
    "mirrored_duplicates": MIRRORED_DUPLICATES_SQL,
    "raw_topic_snapshot": RAW_TOPIC_SNAPSHOT_SQL,
    "profile_field_changes": PROFILE_FIELD_CHANGES_SQL,
}
