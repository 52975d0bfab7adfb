"""Approximate reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from callmart import sources
from callmart.functions import date_id, vdn_group
from callmart.plans import reports
from callmart.schemas import IVR_CALLS


def test_distinct_callers_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in reports.approx_distinct_callers_by_day(spark, sf001).collect()}
    calls = sources.read_table(spark, sf001, "ivr_calls", IVR_CALLS)
    exact = {r[0]: r[1] for r in calls.groupBy(date_id("start_date").alias("d"))
             .agg(F.count_distinct("phone_number")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_duration_quantile_ranks_within_one_percent(spark, sf001):
    got = {r[0]: r for r in reports.approx_duration_quantiles(spark, sf001).collect()}
    calls = sources.read_table(spark, sf001, "ivr_calls", IVR_CALLS).dropDuplicates(["ivr_id"]) \
        .where(F.col("total_duration").isNotNull())
    groups = {}
    for r in calls.select(vdn_group("vdn_label").alias("g"), "total_duration").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g]["calls"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[g][col]
            lo = sum(1 for x in vals if x < v) + 1  # ranks the value occupies
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (g, q, v)
