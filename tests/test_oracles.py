"""Every job with a reference statement, against DuckDB over the sf0.01 tables."""

import pytest

from callmart.plans import callers, enrolment, reports
from compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (reports.previous_call_gap, reports.PREVIOUS_CALL_GAP_SQL),
    (reports.module_path_frequency, reports.MODULE_PATH_FREQUENCY_SQL),
    (reports.source_profile, reports.SOURCE_PROFILE_SQL),
    (enrolment.check_audit, enrolment.CHECK_AUDIT_SQL),
    (enrolment.type_conformance, enrolment.TYPE_CONFORMANCE_SQL),
    (enrolment.enrolment_payment_status, enrolment.ENROLMENT_PAYMENT_STATUS_SQL),
    (reports.outage_recall_by_day, reports.OUTAGE_RECALL_BY_DAY_SQL),
    (reports.lookup_failure_transfers, reports.LOOKUP_FAILURE_TRANSFERS_SQL),
    (reports.call_log_reconciliation, reports.CALL_LOG_RECONCILIATION_SQL),
    (enrolment.bootcamp_income, enrolment.BOOTCAMP_INCOME_SQL),
    (callers.caller_dimension, callers.CALLER_DIMENSION_SQL),
    (callers.peak_concurrent_calls, callers.PEAK_CONCURRENT_CALLS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, odd, job, sql):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd), odd, sql)
