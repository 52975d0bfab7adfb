"""Jobs about callers and telephone lines: caller history, line load and the risk of a recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart import sources
from callmart.functions import MICROS_PER_HOUR, epoch_micros, is_known
from callmart.operators.flatten import distinct_calls
from callmart.operators.neighbours import DAY_MICROS, ordered_neighbours, recall_flags
from callmart.operators.ranking import dense_keys
from callmart.schemas import IVR_CALLS


def caller_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The segment each calling number had, and from when to when.

    A version begins at a caller's first call with a known segment and wherever
    the segment changes; the last one is open (NULL ``valid_to``).  Of calls at
    the same instant the one with the largest id counts.  A caller whose
    segment was never known has one row with NULL segment and times.

    Versions come from neighbouring calls inside time buckets, so a number
    with a large share of all calls is not sorted in one task.
    """
    calls = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    seen = (calls.where(F.col("phone_number").isNotNull() & F.col("start_date").isNotNull() & is_known("customer_segment"))
            .groupBy("phone_number", epoch_micros("start_date").alias("_t"))
            .agg(F.max(F.struct("ivr_id", "customer_segment")).alias("_call")))
    segment = F.col("_call.customer_segment")
    begins = (ordered_neighbours(seen, "phone_number", "_t", "_call")
              .where(~segment.eqNullSafe(F.col("prev_id.customer_segment")))
              .select("phone_number", "_t", "_call"))
    versions = ordered_neighbours(begins, "phone_number", "_t", "_call").select(
        "phone_number", segment.alias("customer_segment"), F.timestamp_micros("_t").alias("valid_from"),
        F.timestamp_micros("next_t").alias("valid_to"))
    keys = dense_keys(calls, "phone_number", "caller_key")
    without = keys.select("phone_number").join(seen.select("phone_number").distinct(), "phone_number", "left_anti")
    return versions.unionByName(without, allowMissingColumns=True).join(keys, "phone_number").select(
        "caller_key", "phone_number", "customer_segment", "valid_from", "valid_to")


def peak_concurrent_calls(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC hour in which calls start: how many start, and the most in progress at one instant.

    A call is in progress from its start up to, but not at, its end.  Starts
    and ends are netted per instant and summed inside each hour; what earlier
    hours leave running is added from the hourly nets, one row per clock hour.
    """
    calls = distinct_calls(sources.read_table(spark, base, "ivr_calls", IVR_CALLS), ["start_date", "end_date"])
    timed = calls.where(F.col("start_date") < F.col("end_date")).select(
        epoch_micros("start_date").alias("_s"), epoch_micros("end_date").alias("_e"))

    def hour(t: str) -> F.Column:
        return F.col(t) - F.pmod(F.col(t), F.lit(MICROS_PER_HOUR))

    def event(t: F.Column, change: int, started: int) -> F.Column:
        return F.struct(t.alias("t"), F.lit(change).alias("change"), F.lit(started).alias("started"))

    # the event at the full hour changes nothing, but shows the calls that run across it
    events = timed.select(F.inline(F.array(
        event(F.col("_s"), 1, 1), event(F.col("_e"), -1, 0), event(hour("_s"), 0, 0))))
    instants = events.groupBy(hour("t").alias("_hour"), "t").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"))
    inside = Window.partitionBy("_hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    hours = instants.withColumn("_running", F.sum("change").over(inside)).groupBy("_hour").agg(
        F.max("_running").alias("_peak"), F.sum("change").alias("_net"), F.sum("started").alias("calls_started"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    return (hours.withColumn("_before", F.coalesce(F.sum("_net").over(earlier), F.lit(0)))
            .where(F.col("calls_started") > 0)
            .select(F.timestamp_micros("_hour").alias("hour_start"), "calls_started",
                    (F.col("_before") + F.col("_peak")).alias("peak_calls")))


SCORED_DAYS = 28
HISTORY_DAYS = 7
PRIOR_CALLS = 10  # weight of the overall recall rate in each group's own rate


def recall_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a call is followed by a recall within 24 hours, for the latest four weeks.

    The rates are learned from the calls that started more than a day before
    those weeks.  Calls are grouped by whether the number had called in the
    24 hours before, and by the order of magnitude (powers of two) of its calls
    on the seven UTC days before.  That makes at most 130 groups, whatever the
    size of the log, and needs nothing that comes after the call.  The true
    outcome is returned beside each probability.
    """
    calls = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    latest = calls.agg(F.max(epoch_micros("start_date"))).first()[0] or 0
    cut = latest - SCORED_DAYS * DAY_MICROS
    own = distinct_calls(calls, ["phone_number", "start_date"]).where(F.col("start_date").isNotNull()).select(
        "ivr_id", "phone_number", epoch_micros("start_date").alias("_t"))
    own = own.withColumn("_day", F.col("_t") - F.pmod("_t", F.lit(DAY_MICROS)))
    before = Window.partitionBy("phone_number").orderBy("_day").rangeBetween(-HISTORY_DAYS * DAY_MICROS, -DAY_MICROS)
    history = own.where(F.col("phone_number").isNotNull()).groupBy("phone_number", "_day").agg(
        F.count(F.lit(1)).alias("_calls")).withColumn("_earlier", F.sum("_calls").over(before)).drop("_calls")
    magnitude = F.length(F.bin(F.coalesce("_earlier", F.lit(0)) + 1))
    known = own.join(recall_flags(calls), "ivr_id").join(history, ["phone_number", "_day"], "left").select(
        "ivr_id", "_t", "cause_recall_phone_24H", (2 * magnitude + F.col("repeated_phone_24H")).alias("_group"))

    learned = known.where(F.col("_t") < cut - DAY_MICROS).groupBy("_group").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("cause_recall_phone_24H").alias("recalls")).collect()
    overall = sum(r.recalls for r in learned) / max(1, sum(r.calls for r in learned))
    rates = F.lit(overall)
    for r in learned:
        rate = (r.recalls + PRIOR_CALLS * overall) / (r.calls + PRIOR_CALLS)
        rates = F.when(F.col("_group") == r["_group"], rate).otherwise(rates)
    return known.where(F.col("_t") >= cut).select(
        F.col("ivr_id").alias("calls_ivr_id"), rates.alias("recall_probability"), "cause_recall_phone_24H")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALLER_DIMENSION_SQL = """
WITH callers AS (SELECT phone_number, row_number() OVER (ORDER BY phone_number) AS caller_key
                 FROM (SELECT DISTINCT phone_number FROM ivr_calls WHERE phone_number IS NOT NULL)),
counted AS (SELECT phone_number, start_date, arg_max(customer_segment, ivr_id) AS segment FROM ivr_calls
            WHERE start_date IS NOT NULL AND customer_segment NOT IN ('UNKNOWN', 'DESCONOCIDO') GROUP BY ALL),
changes AS (SELECT * FROM counted
            QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY phone_number ORDER BY start_date))
SELECT caller_key, phone_number, segment AS customer_segment, start_date AS valid_from,
       lead(start_date) OVER (PARTITION BY phone_number ORDER BY start_date) AS valid_to
FROM callers LEFT JOIN changes USING (phone_number)"""

PEAK_CONCURRENT_CALLS_SQL = """
WITH c AS (SELECT DISTINCT ivr_id, start_date AS s, end_date AS e FROM ivr_calls WHERE start_date < end_date),
hours AS (SELECT time_bucket(INTERVAL 1 hour, s) AS h, count(*) AS n FROM c GROUP BY 1),
moments AS (SELECT h, h AS t FROM hours UNION SELECT time_bucket(INTERVAL 1 hour, s), s FROM c),
busy AS (SELECT h, t, (SELECT count(*) FROM c WHERE s <= t AND e > t) AS running FROM moments)
SELECT h AS hour_start, n AS calls_started, max(running) AS peak_calls
FROM hours JOIN busy USING (h) GROUP BY ALL"""
