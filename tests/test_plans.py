"""Physical plans: no Cartesian products or Python row evaluation, pruned scans, bounded top-k."""

from __future__ import annotations

import pytest

from vaultline.plans import membership, reports, staging, vault

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    reports.group_conversion, reports.group_conversion_all_groups, reports.top_groups_by_authors,
    reports.outsider_authors, vault.unmatched_log_events, vault.leave_only_pairs, vault.link_key_collisions,
    staging.staging_profile, staging.event_distribution, staging.redelivered_events, staging.constraint_audit,
    membership.membership_spells, membership.cumulative_group_members, membership.time_to_first_message,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf_small, job):
    p = plan(job(spark, sf_small))
    assert not [f for f in FORBIDDEN if f in p]


def test_flagship_scans_are_pruned_and_filtered(spark, sf_small):
    p = plan(reports.group_conversion(spark, sf_small))
    log_scan = [line for line in p.splitlines() if "group_log.parquet" in line]
    assert log_scan and all("load_src" not in line and "user_id_from" not in line for line in log_scan)
    assert "In(group_id" in p or "group_id IN" in p


def test_cohort_is_a_bounded_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(reports.oldest_groups(spark, sf_small))


def test_top_groups_is_a_bounded_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(reports.top_groups_by_authors(spark, sf_small))
