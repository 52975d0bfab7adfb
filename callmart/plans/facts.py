"""The call fact table, and the staffing forecast made from past calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart import sources
from callmart.functions import MICROS_PER_HOUR, VDN_DEFAULT, VDN_RULES, clean_integ, date_id, epoch_micros, round_to_long, vdn_group
from callmart.operators.flatten import distinct_calls
from callmart.operators.indicators import outage_flags
from callmart.operators.neighbours import latest_before, recall_flags
from callmart.plans import mart
from callmart.plans.callers import CALLER_DIMENSION_SQL, caller_dimension
from callmart.schemas import IVR_CALLS, IVR_MODULES

BEFORE_ALL = -(1 << 62)  # earlier than any timestamp, in microseconds


def call_fact(spark: SparkSession, base: str, table: str = "call_fact") -> DataFrame:
    """Publish one row per call, linked to the version of its caller in force when it started.

    ``caller_key`` and ``valid_from`` name a row of ``caller_dimension``, so calls
    can be reported under the segment their caller had at the time, whatever
    it is today.  Calls before the caller's first version, or without a start,
    have the key alone.  Missing keys and date ids are -999999.
    """
    calls = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    modules = sources.read_table(spark, base, "ivr_modules", IVR_MODULES)
    own = distinct_calls(calls, ["phone_number", "vdn_label", "start_date", "end_date", "total_duration", "steps_module"])

    # every caller begins with a version of unknown segment that is older than all calls
    version = F.struct("caller_key", "valid_from", "customer_segment")
    unknown = F.struct("caller_key", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("string").alias("customer_segment"))
    versions = (caller_dimension(spark, base)
                .select("phone_number", F.inline(F.array(
                    F.struct(epoch_micros("valid_from").alias("_t"), version.alias("_caller")),
                    F.struct(F.when(F.col("valid_to").isNull(), F.lit(BEFORE_ALL)).alias("_t"), unknown.alias("_caller")))))
                .where(F.col("_t").isNotNull()))
    started = own.select("ivr_id", "phone_number", F.coalesce(epoch_micros("start_date"), F.lit(BEFORE_ALL)).alias("_t"))
    callers = latest_before(started, versions, "phone_number", "_t", "_caller").select("ivr_id", "_caller.*")

    facts = (own.join(callers, "ivr_id", "left").join(outage_flags(modules), "ivr_id", "left").join(recall_flags(calls), "ivr_id"))
    return sources.publish_table(facts.select(
        "ivr_id", clean_integ("caller_key").alias("caller_key"), "valid_from", "customer_segment",
        clean_integ(date_id("start_date")).alias("start_date_id"), clean_integ(date_id("end_date")).alias("end_date_id"),
        vdn_group("vdn_label").alias("vdn_aggregation"), round_to_long("total_duration").alias("total_duration"),
        "steps_module", "masiva_lg", "repeated_phone_24H", "cause_recall_phone_24H"), table)


FORECAST_DAYS = 14
LEARNED_DAYS = 56


def call_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected and true calls per hour and routing group, for the last two weeks of the log.

    The forecast is learned from the eight weeks before: a group's mean for the
    weekday, shaped by its mean for the hour of the day.  Both rest on many more
    calls than the same hour of one earlier week.
    """
    calls = distinct_calls(sources.read_table(spark, base, "ivr_calls", IVR_CALLS), ["start_date", "vdn_label"])
    hour = F.floor(epoch_micros("start_date") / MICROS_PER_HOUR).alias("_hour")
    counts = calls.where(F.col("start_date").isNotNull()).groupBy(hour, vdn_group("vdn_label").alias("vdn_aggregation")).agg(
        F.count(F.lit(1)).alias("calls"))
    earliest, latest = counts.agg(F.min("_hour"), F.max("_hour")).first()
    end = (latest // 24 + 1) * 24 if latest is not None else 0
    first = end - FORECAST_DAYS * 24
    begin = min(first, max(first - LEARNED_DAYS * 24, earliest // 24 * 24)) if latest is not None else 0

    groups = sorted({VDN_DEFAULT, *(value for _, _, value in VDN_RULES)})
    hours = spark.range(begin, end).select(F.col("id").alias("_hour"), F.explode(F.array(*map(F.lit, groups))).alias("vdn_aggregation"))
    known = hours.join(counts, ["_hour", "vdn_aggregation"], "left").fillna(0, ["calls"])

    def mean(*parts: F.Column) -> F.Column:
        past = F.when(F.col("_hour") < first, F.col("calls"))
        return F.coalesce(F.avg(past).over(Window.partitionBy("vdn_aggregation", *parts)), F.lit(0.0))

    weekday, clock = F.pmod(F.floor(F.col("_hour") / 24), F.lit(7)), F.pmod("_hour", F.lit(24))
    overall = mean()
    level = F.when(overall > 0, mean(weekday) / overall).otherwise(0.0)
    return known.withColumn("forecast_calls", level * mean(clock)).where(F.col("_hour") >= first).select(
        F.timestamp_micros(F.col("_hour") * MICROS_PER_HOUR).alias("hour_start"), "vdn_aggregation", "forecast_calls", "calls")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALL_FACT_SQL = f"""
WITH v AS ({CALLER_DIMENSION_SQL}),
k AS (SELECT DISTINCT phone_number, caller_key FROM v),
c AS (SELECT DISTINCT * FROM ivr_calls),
f AS (SELECT c.ivr_id, max(v.valid_from) AS valid_from FROM c JOIN v ON v.phone_number = c.phone_number AND v.valid_from <= c.start_date GROUP BY 1)
SELECT c.ivr_id, coalesce(k.caller_key, -999999) AS caller_key, f.valid_from, v.customer_segment,
       coalesce(d.start_date_id, -999999) AS start_date_id, coalesce(d.end_date_id, -999999) AS end_date_id,
       g.vdn_aggregation, CAST(round(c.total_duration) AS BIGINT) AS total_duration, c.steps_module, o.masiva_lg,
       r.repeated_phone_24H, r.cause_recall_phone_24H
FROM c LEFT JOIN k ON k.phone_number = c.phone_number
LEFT JOIN f ON f.ivr_id = c.ivr_id
LEFT JOIN v ON v.phone_number = c.phone_number AND v.valid_from = f.valid_from
LEFT JOIN ({mart.MASIVA_LG_SQL}) o ON o.calls_ivr_id = c.ivr_id
JOIN ({mart.DATE_IDS_SQL}) d ON d.calls_ivr_id = c.ivr_id
JOIN ({mart.VDN_PER_CALL_SQL}) g ON g.calls_ivr_id = c.ivr_id
JOIN ({mart.REPEATED_PHONE_24H_SQL}) r ON r.calls_ivr_id = c.ivr_id"""
