"""Jobs that take in the call logs as they are delivered, night by night, and remember what they took.

A delivery names calls; their modules and steps come with them.  Each job keeps
its state in the warehouse, so a rerun goes on where the last one stopped.  All
deliveries that wait are taken in together, with the result that one after the
other would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import sources
from callmart.functions import date_id, id_string
from callmart.operators.flatten import build_detail, distinct_calls
from callmart.operators.neighbours import recall_flags
from callmart.operators.ranking import sequence_numbers
from callmart.plans.mart import detail_with_summary, summary_part
from callmart.schemas import IVR_DELIVERIES, IVR_DETAIL, IVR_SUMMARY
from callmart.session import reliable_checkpoint, small_parts
from callmart.sources.ledger import BatchTable, TableVersions, state_folder

_L, _S = T.LongType(), T.StringType()


def _deliveries(spark: SparkSession, base: str, calls: DataFrame) -> DataFrame:
    """``ivr_id, delivery_id``: the UTC days on which known calls are delivered."""
    given = sources.read_table(spark, base, "ivr_deliveries", IVR_DELIVERIES)
    return (given.select("ivr_id", date_id("delivered_at").alias("delivery_id")).distinct()
            .join(calls.select("ivr_id").distinct(), "ivr_id", "left_semi"))


def _first_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("ivr_id").agg(F.min("delivery_id").alias("delivery_id"))


# ---------------------------------------------------------------- versions of the mart

RECALL_FLAGS = ["repeated_phone_24H", "cause_recall_phone_24H"]
VERSION_FACTS = T.StructType([T.StructField("delivery_month", _S), T.StructField("detail_rows", _L), T.StructField("calls", _L),
                              T.StructField("repeated_calls", _L), T.StructField("recall_calls", _L)])


def mart_versions(spark: SparkSession, folder: str) -> TableVersions:
    """The versioned detail and summary tables below ``folder``, for readers of earlier versions."""
    return TableVersions(spark, folder, {"ivr_detail": IVR_DETAIL, "ivr_summary": IVR_SUMMARY}, VERSION_FACTS)


def call_mart_versions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Publish a version of the detail and summary tables for each month in which calls arrived.

    A version holds all calls that arrived by the end of its month.  Views
    ``mart_detail`` and ``mart_summary`` show the current version and switch to
    the next one together; ``mart_versions(...).read`` gives earlier ones.
    Months that have a version keep it.  A month's detail rows are written once
    and shared by later versions; the summary is written anew, because later
    calls change the 24-hour flags of earlier ones.

    The logs are laid out once for all months that wait, not once a month.
    """
    store = mart_versions(spark, folder or state_folder(spark, "call_mart_versions", base))
    logs = sources.read_ivr(spark, base)
    with small_parts(spark):
        arrived = reliable_checkpoint(_first_deliveries(_deliveries(spark, base, logs[0])).select(
            "ivr_id", F.floor(F.col("delivery_id") / 100).alias("month")))
        _publish_months(store, logs, arrived)
    if not store.versions().isEmpty():
        store.show_as({"ivr_detail": "mart_detail", "ivr_summary": "mart_summary"})
    return store.versions()


def _publish_months(store: TableVersions, logs: tuple[DataFrame, DataFrame, DataFrame], arrived: DataFrame) -> None:
    """Publish a version for each month of ``arrived`` (``ivr_id, month``) that has none."""
    done = {r.delivery_month for r in store.versions().select("delivery_month").collect()}
    arrivals = sorted(map(tuple, arrived.groupBy("month").count().collect()))
    names = {month: f"{month // 100:04d}-{month % 100:02d}" for month, _ in arrivals}
    waiting = [month for month, name in names.items() if name not in done]
    if not waiting:
        return
    # what came after its month's version goes into the next one; calls of earlier versions are there from the start (0)
    known = arrived.where(F.col("month") <= waiting[-1]).withColumn(
        "enters", F.array_min(F.filter(F.array(*[F.lit(m).cast("long") for m in waiting]), lambda m: m >= F.col("month"))))
    if done:
        before = store.read("ivr_summary")
        present = before.select(F.col("ivr_id").cast("long").alias("ivr_id"), F.lit(0).cast("long").alias("_present"))
        known = reliable_checkpoint(known.join(present, "ivr_id", "left").withColumn("enters", F.coalesce("_present", "enters")))
    fresh = known.where(F.col("enters") > 0).select("ivr_id", "enters")
    since = _flagged_since(logs[0], known, waiting)
    if done:
        since = reliable_checkpoint(since)
        logs = tuple(log.join(fresh, "ivr_id", "left_semi") for log in logs)
    rows = detail_with_summary(*logs, fresh.join(since, "ivr_id", "left"), how="inner", keep=["enters"])
    written, batch_of = store.stage("ivr_detail", rows, "enters")
    for month in waiting:
        flags = [f"repeated_since <= {month}", f"recall_since <= {month}"]
        summary = summary_part(written.where(F.col("enters") <= month), *[f"_summary.{flag}" for flag in flags])
        if done:
            flagged = since.select(F.col("ivr_id").cast("string").alias("ivr_id"), *[
                F.expr(flag).cast("long").alias(name) for flag, name in zip(flags, RECALL_FLAGS, strict=True)])
            summary = summary.unionByName(before.drop(*RECALL_FLAGS).join(flagged, "ivr_id", "left").fillna(0, RECALL_FLAGS))
        expected = sum(calls for other, calls in arrivals if other <= month)

        def facts(written, name=names[month], expected=expected):
            found = written["ivr_summary"].agg(
                F.count(F.lit(1)), F.count_distinct("ivr_id"), F.coalesce(F.sum("repeated_phone_24H"), F.lit(0)),
                F.coalesce(F.sum("cause_recall_phone_24H"), F.lit(0))).first()
            detail = written["ivr_detail"].agg(F.count(F.lit(1)), F.count_distinct("calls_ivr_id")).first()
            if not found[0] == found[1] == detail[1] == expected:
                raise RuntimeError(f"{name} not published: {found[0]} summary rows, {found[1]} and {detail[1]} calls, of {expected}")
            return name, detail[0], found[0], found[2], found[3]

        store.publish({"ivr_detail": batch_of(month), "ivr_summary": summary}, facts, growing=["ivr_detail"])


def _flagged_since(calls: DataFrame, known: DataFrame, months: list[int]) -> DataFrame:
    """``ivr_id, repeated_since, recall_since``: the first of ``months`` in whose version a flag of the call is 1.

    ``known`` says from which month on a call counts (``enters``).  A flag that is
    1 stays so, because calls are only added.
    """
    versions = F.filter(F.array(*[F.lit(m).cast("long") for m in months]), lambda m: m >= F.col("enters"))
    timed = calls.where(F.col("phone_number").isNotNull() & F.col("start_date").isNotNull()).select("ivr_id", "phone_number", "start_date")
    seen = timed.join(known.select("ivr_id", "enters"), "ivr_id").withColumn("version", F.explode(versions)).select(
        F.struct("ivr_id", "version").alias("call"), F.concat("version", F.lit(" "), "phone_number").alias("line"), "start_date")
    repeated, recall = [F.min(F.when(F.col(flag) == 1, F.col("call.version"))) for flag in RECALL_FLAGS]
    return (recall_flags(seen, phone="line", call_id="call").where(" OR ".join(f"{flag} = 1" for flag in RECALL_FLAGS))
            .groupBy(F.col("call.ivr_id").alias("ivr_id")).agg(repeated.alias("repeated_since"), recall.alias("recall_since")))


# ---------------------------------------------------------------- inserts into the filled detail table

# The table was created with a misspelt last column, which is renamed once the table is filled.
MISSPELT, RIGHT = "billig_account_id", "billing_account_id"
DETAIL_AS_CREATED = T.StructType([*IVR_DETAIL.fields[:-1], T.StructField(MISSPELT, _S)])
INSERTED = T.StructType([T.StructField(name, _L) for name in ("delivery_id", "calls_inserted", "calls_skipped", "rows_inserted")])


def delivered_detail(spark: SparkSession, folder: str) -> BatchTable:
    """The detail table below ``folder`` that ``detail_delivery_inserts`` fills."""
    return BatchTable(spark, folder, DETAIL_AS_CREATED, INSERTED)


def detail_delivery_inserts(spark: SparkSession, base: str, folder: str | None = None, view: str = "delivered_detail") -> DataFrame:
    """Insert each delivery that the ledger doesn't name into the detail table, and return the ledger.

    A call's detail rows are added with its first delivery; later deliveries of
    the same call add nothing and count as skipped.  View ``view`` shows the table.
    """
    store = delivered_detail(spark, folder or state_folder(spark, "detail_delivery_inserts", base))
    with small_parts(spark):
        _insert_waiting(store, base)
    if not store.ledger().isEmpty():
        if MISSPELT in store.columns():
            store.rename(MISSPELT, RIGHT)
        store.show_as(view)
    return store.ledger()


def _insert_waiting(store: BatchTable, base: str) -> None:
    spark = store.spark
    logs = sources.read_ivr(spark, base)
    waiting = reliable_checkpoint(_deliveries(spark, base, logs[0]).join(store.ledger().select("delivery_id"), "delivery_id", "left_anti"))
    if not waiting.isEmpty():
        present = store.read().select(F.col("calls_ivr_id").alias("ivr_id")).distinct()
        fresh = reliable_checkpoint(_first_deliveries(waiting).join(present, "ivr_id", "left_anti"))
        detail = build_detail(*[log.join(fresh.select("ivr_id"), "ivr_id", "left_semi") for log in logs])

        def entries(written: DataFrame) -> DataFrame:
            rows = written.groupBy(F.col("calls_ivr_id").alias("ivr_id")).agg(F.count(F.lit(1)).alias("rows"))
            added = fresh.join(rows, "ivr_id").groupBy("delivery_id").agg(F.count(F.lit(1)).alias("calls_inserted"), F.sum("rows").alias("rows_inserted"))
            return (waiting.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("calls")).join(added, "delivery_id", "left")
                    .fillna(0, ["calls_inserted", "rows_inserted"]).withColumn("calls_skipped", F.col("calls") - F.col("calls_inserted")))

        store.insert(detail, entries, columns=[MISSPELT if MISSPELT in store.columns() and c == RIGHT else c for c in detail.columns])


# ---------------------------------------------------------------- keys that stay

CALLER_KEYS = T.StructType([T.StructField("caller_key", _L), T.StructField("phone_number", _S), T.StructField("first_delivery_id", _L)])
KEYED = T.StructType([T.StructField("delivery_id", _L), T.StructField("largest_key", _L)])


def caller_key_registry(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Each calling number's surrogate key: given on the day its first call arrives, and kept for good.

    New numbers get the integers after the largest key so far, by day of
    arrival, then in binary order.  Days in the ledger are not looked at again.
    """
    store = BatchTable(spark, folder or state_folder(spark, "caller_key_registry", base), CALLER_KEYS, KEYED)
    calls = sources.read_table(spark, base, "ivr_calls")
    phones = distinct_calls(calls, ["phone_number"])
    arrived = _first_deliveries(_deliveries(spark, base, calls)).join(store.ledger().select("delivery_id"), "delivery_id", "left_anti")
    days = reliable_checkpoint(arrived.select("delivery_id").distinct())
    if not days.isEmpty():
        largest = store.ledger().agg(F.coalesce(F.max("largest_key"), F.lit(0))).first()[0]
        numbers = (phones.where(F.col("phone_number").isNotNull()).join(arrived, "ivr_id")
                   .groupBy("phone_number").agg(F.min("delivery_id").alias("first_delivery_id"))
                   .join(store.read().select("phone_number"), "phone_number", "left_anti"))
        keys = sequence_numbers(numbers, ["first_delivery_id", "phone_number"], "caller_key", start=largest + 1)

        def entries(written: DataFrame) -> DataFrame:
            top = written.agg(F.coalesce(F.max("caller_key"), F.lit(largest)).alias("largest_key"))
            return days.crossJoin(F.broadcast(top))

        store.insert(keys.select("caller_key", "phone_number", "first_delivery_id"), entries)
    return store.read()


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAYS_SQL = """
d AS (SELECT DISTINCT ivr_id, CAST(strftime(timezone('UTC', delivered_at), '%Y%m%d') AS BIGINT) AS delivery_id
      FROM ivr_deliveries WHERE ivr_id IN (SELECT ivr_id FROM ivr_calls)),
f AS (SELECT ivr_id, min(delivery_id) AS delivery_id FROM d GROUP BY 1)"""

DETAIL_DELIVERY_INSERTS_SQL = "WITH" + _DAYS_SQL + """,
m AS (SELECT DISTINCT ivr_id, module_sequece FROM ivr_modules),
s AS (SELECT ivr_id, module_sequece, count(*) AS n FROM (SELECT DISTINCT * FROM ivr_steps) GROUP BY 1, 2),
r AS (SELECT f.ivr_id, sum(coalesce(n, 1)) AS n
      FROM f LEFT JOIN m USING (ivr_id) LEFT JOIN s ON s.ivr_id = m.ivr_id AND s.module_sequece = m.module_sequece GROUP BY 1)
SELECT d.delivery_id, count(*) FILTER (WHERE d.delivery_id = f.delivery_id) AS calls_inserted,
       count(*) FILTER (WHERE d.delivery_id > f.delivery_id) AS calls_skipped,
       CAST(coalesce(sum(r.n) FILTER (WHERE d.delivery_id = f.delivery_id), 0) AS BIGINT) AS rows_inserted
FROM d JOIN f USING (ivr_id) JOIN r USING (ivr_id) GROUP BY 1"""

CALLER_KEY_REGISTRY_SQL = "WITH" + _DAYS_SQL + """,
n AS (SELECT phone_number, min(delivery_id) AS first_delivery_id
      FROM ivr_calls JOIN f USING (ivr_id) WHERE phone_number IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY first_delivery_id, phone_number) AS caller_key, phone_number, first_delivery_id FROM n"""
