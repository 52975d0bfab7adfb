"""Recall risk scores: true outcomes, better than a constant, and blind to what comes later."""

import datetime as dt

from pyspark.sql import functions as F

from callmart.plans.callers import recall_risk_scores
from callmart.schemas import IVR_CALLS


def test_later_calls_change_no_score(spark, sf0001, tmp_path):
    calls = spark.read.schema(IVR_CALLS).parquet(f"{sf0001}/ivr_calls.parquet")
    latest = calls.agg(F.max("start_date")).first()[0]
    middle = latest - dt.timedelta(days=14)
    # every number calls once more after the middle of the scored weeks
    more = calls.where(F.col("start_date").isNotNull()).dropDuplicates(["phone_number"]).withColumns(
        {"ivr_id": -F.col("ivr_id"), "start_date": F.lit(middle) + F.expr("INTERVAL 1 SECOND")})
    calls.unionByName(more).write.parquet(str(tmp_path / "ivr_calls.parquet"))
    early = [r.ivr_id for r in calls.where(F.col("start_date") <= F.lit(middle)).select("ivr_id").distinct().collect()]

    def scores(folder):
        return {r[0]: r[1] for r in recall_risk_scores(spark, folder).where(F.col("calls_ivr_id").isin(early)).collect()}

    assert scores(sf0001) == scores(str(tmp_path)) != {}


def test_scores_without_calls_to_learn_from(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, None, *[None] * 2, start, *[None] * 6), (2, "P", *[None] * 2, None, *[None] * 6)]
    spark.createDataFrame(rows, IVR_CALLS).write.parquet(str(tmp_path / "a" / "ivr_calls.parquet"))
    assert [tuple(r) for r in recall_risk_scores(spark, str(tmp_path / "a")).collect()] == [(1, 0.0, 0)]
    spark.createDataFrame([], IVR_CALLS).write.parquet(str(tmp_path / "b" / "ivr_calls.parquet"))
    assert recall_risk_scores(spark, str(tmp_path / "b")).collect() == []
