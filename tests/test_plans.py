"""Properties of the physical plans that matter at scale."""

import pytest

from callmart.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Plan as for large tables: no size-based broadcast, no runtime re-planning."""
    keep = (spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", keep[0])
    spark.conf.set("spark.sql.adaptive.enabled", keep[1])


def test_orphan_steps_are_found_without_sorting_steps(spark, sf0001, no_broadcast):
    plan = _plan(reports.orphan_steps(spark, sf0001))
    assert "Sort " not in plan and plan.count("Exchange ") == 2
    assert plan.index("HashAggregate") < plan.index("ShuffledHashJoin")  # repeats are looked for among orphans only


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.hourly_call_volume(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "phone_number" not in scan and "vdn_label" not in scan
    assert "IsNotNull(start_date)" in scan


def test_neighbour_jobs_deduplicate_once(spark, sf0001, no_broadcast):
    for job in (reports.previous_call_gap, reports.recall_chains):
        assert "hashpartitioning(ivr_id" not in _plan(job(spark, sf0001))  # no layout by call id before the one by number


def test_grain_check_reads_each_log_once(spark, sf0001, no_broadcast):
    assert _plan(reports.detail_grain_check(spark, sf0001)).count("FileScan parquet") == 3
