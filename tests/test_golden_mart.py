import pytest
from pyspark.sql import functions as F

from callmart.operators.flatten import build_detail
from golden import frames


def test_detail_rows_and_date_keys(spark):
    calls, modules, steps = frames(spark, repeat=True)
    d = build_detail(calls, modules, steps)
    assert d.count() == 12
    call4 = d.where(F.col("calls_ivr_id") == 4).select("calls_start_date_id", "calls_end_date_id").distinct()
    assert [tuple(r) for r in call4.collect()] == [(20240131, 20240201)]
    assert d.columns[-1] == "billing_account_id"
    assert dict(d.dtypes)["calls_ivr_id"] == "bigint"
