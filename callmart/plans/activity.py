"""Exact counts of active callers over days, weeks and four weeks, kept current without rereading calls.

Every calling number has a dense integer key, and every day a bitmap of the
keys that called.  Bitmaps merge exactly: a week's callers are the union of
seven bitmaps, and a day to which calls are added late takes them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import sources
from callmart.functions import date_id
from callmart.operators.ranking import sequence_numbers
from callmart.schemas import IVR_CALLS
from callmart.session import reliable_checkpoint
from callmart.sources.ledger import BatchTable, state_folder

SPANS = {"callers_1d": 1, "callers_7d": 7, "callers_28d": 28}

_L, _S, _B = T.LongType(), T.StringType(), T.BinaryType()


def _columns(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


class CallerActivity:
    """Callers' keys and first days, and one bitmap of callers per day, below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        # a number has another row when a call earlier than its first one arrives late
        self.firsts = BatchTable(spark, f"{folder}/callers", _columns(caller_key=_L, phone_number=_S, start_date_id=_L), _columns(largest_key=_L))
        self.days = BatchTable(spark, f"{folder}/days", _columns(start_date_id=_L, bucket=_L, callers=_B), _columns(start_date_id=_L))

    def add(self, calls: DataFrame) -> None:
        """Take in calls of any days.  Calls without a number or start don't count, and calls given again change nothing."""
        seen = reliable_checkpoint(calls.where(F.col("phone_number").isNotNull() & F.col("start_date").isNotNull())
                                   .select("phone_number", date_id("start_date").alias("start_date_id")).distinct())
        if seen.isEmpty():
            return
        known = self.firsts.read().groupBy("phone_number").agg(F.min("caller_key").alias("caller_key"), F.min("start_date_id").alias("known_day"))
        first = seen.groupBy("phone_number").agg(F.min("start_date_id").alias("start_date_id")).join(known, "phone_number", "left")
        first = reliable_checkpoint(first.where(F.col("known_day").isNull() | (F.col("start_date_id") < F.col("known_day"))).drop("known_day"))
        largest = self.firsts.ledger().agg(F.coalesce(F.max("largest_key"), F.lit(0))).first()[0]
        new = sequence_numbers(first.where(F.col("caller_key").isNull()).drop("caller_key"), ["start_date_id", "phone_number"],
                               "caller_key", start=largest + 1)
        rows = new.unionByName(first.where(F.col("caller_key").isNotNull()))
        self.firsts.insert(rows.select("caller_key", "phone_number", "start_date_id"), lambda written: written.agg(
            F.greatest(F.max("caller_key"), F.lit(largest)).alias("largest_key")))
        key = self.firsts.read().select("phone_number", "caller_key").distinct()
        bitmaps = seen.join(key, "phone_number").groupBy("start_date_id", F.bitmap_bucket_number("caller_key").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("caller_key")).alias("callers"))
        self.days.insert(bitmaps, lambda written: written.select("start_date_id").distinct())

    def counts(self) -> DataFrame:
        """Per day with calls: the numbers that called on it, in the 7 and 28 days ending with it, and for the first time."""
        bitmaps = self.days.read()
        days = bitmaps.select("start_date_id").distinct()
        date = F.to_date(F.lpad(F.col("start_date_id").cast("string"), 8, "0"), "yyyyMMdd")
        ahead = bitmaps.select(F.explode(F.sequence(F.lit(0), F.lit(max(SPANS.values()) - 1))).alias("later"), "bucket", "callers", date.alias("day")) \
            .select(F.date_format(F.date_add("day", F.col("later")), "yyyyMMdd").cast("long").alias("start_date_id"), "later", "bucket", "callers") \
            .join(days, "start_date_id", "left_semi")
        united = ahead.groupBy("start_date_id", "bucket").agg(*[
            F.bitmap_count(F.bitmap_or_agg(F.when(F.col("later") < span, F.col("callers")).otherwise(F.lit(b"")))).alias(name)
            for name, span in SPANS.items()])
        new = self.firsts.read().groupBy("caller_key").agg(F.min("start_date_id").alias("start_date_id")) \
            .groupBy("start_date_id").agg(F.count(F.lit(1)).alias("new_callers"))
        return (united.groupBy("start_date_id").agg(*[F.sum(name).alias(name) for name in SPANS])
                .join(new, "start_date_id", "left").fillna(0, ["new_callers"]))


def active_callers(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Exact active and new callers per day, week and four weeks; reads only calls of days not yet taken in.

    Calls that arrive after their day was taken in go to ``CallerActivity.add``.
    """
    activity = CallerActivity(spark, folder or state_folder(spark, "active_callers", base))
    calls = sources.read_table(spark, base, "ivr_calls", IVR_CALLS).select("phone_number", "start_date", date_id("start_date").alias("start_date_id"))
    activity.add(calls.join(activity.days.ledger().distinct(), "start_date_id", "left_anti"))
    return activity.counts()


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACTIVE_CALLERS_SQL = """
WITH c AS (SELECT DISTINCT phone_number, CAST(timezone('UTC', start_date) AS DATE) AS d
           FROM ivr_calls WHERE phone_number IS NOT NULL AND start_date IS NOT NULL),
f AS (SELECT phone_number, min(d) AS d FROM c GROUP BY 1),
days AS (SELECT DISTINCT d FROM c)
SELECT CAST(strftime(days.d, '%Y%m%d') AS BIGINT) AS start_date_id,
       count(DISTINCT phone_number) FILTER (WHERE c.d = days.d) AS callers_1d,
       count(DISTINCT phone_number) FILTER (WHERE c.d > days.d - 7) AS callers_7d,
       count(DISTINCT phone_number) AS callers_28d,
       (SELECT count(*) FROM f WHERE f.d = days.d) AS new_callers
FROM days JOIN c ON c.d <= days.d AND c.d > days.d - 28 GROUP BY days.d"""
