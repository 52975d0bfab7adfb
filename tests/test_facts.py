"""The call fact table against SQL, and the forecast against the true calls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmart.plans.facts import CALL_FACT_SQL, call_fact, call_volume_forecast
from callmart.schemas import IVR_CALLS
from compare import assert_same, duckdb_rows

GROUPS = ["ABSORPTION", "FRONT", "RESTO", "TECH"]
HOURLY = """
SELECT epoch_us(start_date) // 3600000000 AS hour, CASE WHEN vdn_label LIKE 'ATC%' THEN 'FRONT' WHEN vdn_label LIKE 'TECH%' THEN 'TECH'
       WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END AS vdn, count(DISTINCT ivr_id)
FROM ivr_calls WHERE start_date IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_calls_find_the_version_of_their_caller(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(call_fact(spark, base), base, CALL_FACT_SQL)


def test_forecast_beats_the_same_hour_two_weeks_before(spark, sf001):
    true = {(h, g): n for h, g, n in duckdb_rows(sf001, HOURLY)[1]}
    end = (max(h for h, _ in true) // 24 + 1) * 24
    rows = {(int(r.hour_start.timestamp()) // 3600, r.vdn_aggregation): r for r in call_volume_forecast(spark, sf001).collect()}
    assert set(rows) == {(h, g) for h in range(end - 14 * 24, end) for g in GROUPS}
    assert all(r.calls == true.get(key, 0) and r.forecast_calls >= 0 for key, r in rows.items())
    error = sum((r.forecast_calls - r.calls) ** 2 for r in rows.values())
    naive = sum((true.get((h - 14 * 24, g), 0) - r.calls) ** 2 for (h, g), r in rows.items())
    assert error <= 0.7 * naive


def test_forecast_rests_on_earlier_calls_only(spark, sf0001, tmp_path):
    calls = spark.read.schema(IVR_CALLS).parquet(f"{sf0001}/ivr_calls.parquet")
    latest = calls.agg(F.max("start_date")).first()[0]
    day = latest.replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=13)
    calls.where((F.col("start_date") < F.lit(day)) | (F.col("start_date") == F.lit(latest))).write.parquet(str(tmp_path / "ivr_calls.parquet"))

    def forecast(folder):
        return {(r.hour_start, r.vdn_aggregation): round(r.forecast_calls, 9) for r in call_volume_forecast(spark, folder).collect()}

    assert forecast(sf0001) == forecast(str(tmp_path)) and any(forecast(sf0001).values())


def test_forecast_of_short_and_empty_logs(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(1, "P", None, None, start, *[None] * 6), (2, "P", None, None, None, *[None] * 6)]
    for name, given in (("one", rows), ("none", rows[1:])):
        spark.createDataFrame(given, IVR_CALLS).write.parquet(str(tmp_path / name / "ivr_calls.parquet"))
    found = call_volume_forecast(spark, str(tmp_path / "one")).collect()
    assert len(found) == 1344 and sum(r.calls for r in found) == 1 and not any(r.forecast_calls for r in found)
    assert call_volume_forecast(spark, str(tmp_path / "none")).collect() == []
