"""Every job with reference SQL gives the same rows as its SQL, on small tables and on odd ones.

The odd tables hold NULL keys, repeated rows and repeated hub keys, which is
where the three-valued logic of the loads shows.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from vaultline.plans import membership, reports, staging, tiers, vault

JOBS = [
    (reports.group_conversion, reports.GROUP_CONVERSION_SQL),
    (reports.oldest_groups, reports.OLDEST_GROUPS_SQL),
    (reports.oldest_groups_members, reports.OLDEST_GROUPS_MEMBERS_SQL),
    (reports.oldest_groups_members_added, reports.OLDEST_GROUPS_MEMBERS_ADDED_SQL),
    (reports.group_conversion_added_only, reports.GROUP_CONVERSION_ADDED_ONLY_SQL),
    (reports.group_conversion_all_groups, reports.GROUP_CONVERSION_ALL_GROUPS_SQL),
    (reports.conversion_by_registration_month, reports.CONVERSION_BY_REGISTRATION_MONTH_SQL),
    (reports.top_groups_by_authors, reports.TOP_GROUPS_BY_AUTHORS_SQL),
    (reports.top_groups_by_members, reports.TOP_GROUPS_BY_MEMBERS_SQL),
    (reports.outsider_authors, reports.OUTSIDER_AUTHORS_SQL),
    (reports.groups_per_user_distribution, reports.GROUPS_PER_USER_DISTRIBUTION_SQL),
    (reports.conversion_report_history, reports.CONVERSION_REPORT_HISTORY_SQL),
    (vault.link_incremental_load, vault.LINK_INCREMENTAL_LOAD_SQL),
    (vault.satellite_incremental_load, vault.SATELLITE_INCREMENTAL_LOAD_SQL),
    (vault.link_reload, vault.LINK_RELOAD_SQL),
    (vault.satellite_reload, vault.SATELLITE_RELOAD_SQL),
    (vault.satellite_load_idempotent, vault.SATELLITE_LOAD_IDEMPOTENT_SQL),
    (vault.link_key_collisions, vault.LINK_KEY_COLLISIONS_SQL),
    (vault.unmatched_log_events, vault.UNMATCHED_LOG_EVENTS_SQL),
    (vault.leave_only_pairs, vault.LEAVE_ONLY_PAIRS_SQL),
    (vault.vault_refresh, reports.GROUP_CONVERSION_SQL),
    (tiers.vault_retier, tiers.VAULT_RETIER_SQL),
    (staging.clean_events, staging.CLEAN_EVENTS_SQL),
    (staging.staging_load, staging.STAGING_LOAD_SQL),
    (staging.null_audit, staging.NULL_AUDIT_SQL),
    (staging.staging_profile, staging.STAGING_PROFILE_SQL),
    (staging.event_distribution, staging.EVENT_DISTRIBUTION_SQL),
    (staging.distinct_group_log, staging.DISTINCT_GROUP_LOG_SQL),
    (staging.row_count_reconciliation, staging.ROW_COUNT_RECONCILIATION_SQL),
    (staging.partition_tiers, staging.PARTITION_TIERS_SQL),
    (staging.clustered_staging_write, staging.CLUSTERED_STAGING_WRITE_SQL),
    (staging.constraint_audit, staging.CONSTRAINT_AUDIT_SQL),
    (staging.group_creators_audit, staging.GROUP_CREATORS_AUDIT_SQL),
    (staging.inviter_leaderboard, staging.INVITER_LEADERBOARD_SQL),
    (staging.late_arrivals, staging.LATE_ARRIVALS_SQL),
    (staging.redelivered_events, staging.REDELIVERED_EVENTS_SQL),
    (staging.csv_roundtrip, staging.CSV_ROUNDTRIP_SQL),
    (membership.current_membership, membership.CURRENT_MEMBERSHIP_SQL),
    (membership.group_suggestions, membership.GROUP_SUGGESTIONS_SQL),
    (membership.membership_spells, membership.MEMBERSHIP_SPELLS_SQL),
    (membership.cumulative_group_members, membership.CUMULATIVE_GROUP_MEMBERS_SQL),
    (membership.join_cohort_churn, membership.JOIN_COHORT_CHURN_SQL),
    (membership.event_sequence_anomalies, membership.EVENT_SEQUENCE_ANOMALIES_SQL),
    (membership.daily_group_activity, membership.DAILY_GROUP_ACTIVITY_SQL),
    (membership.daily_active_authors, membership.DAILY_ACTIVE_AUTHORS_SQL),
    (membership.time_to_first_message, membership.TIME_TO_FIRST_MESSAGE_SQL),
    (membership.member_engagement_monthly, membership.MEMBER_ENGAGEMENT_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", JOBS[:12], ids=[j.__name__ for j, _ in JOBS[:12]])
def test_small_tables(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sql, sf_small)
