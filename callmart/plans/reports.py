"""Operational reports and data-quality audits over the IVR logs.

Volumes by day, hour, routing group and language; module and step outcome
statistics; repeat-call rates; identity coverage and conflicts; orphan and
interval audits; source profiles.  Each job reads the three logs from a folder
and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart import sources
from callmart.functions import SENTINELS, date_id, epoch_micros, is_known, utc_hour, vdn_group
from callmart.operators.flatten import (
    distinct_calls, distinct_modules, distinct_steps, matched_steps,
)
from callmart.operators.indicators import (
    LOOKUP_BY_DNI, LOOKUP_BY_PHONE, LOOKUP_OK, OUTAGE_MODULE, call_indicators,
)
from callmart.operators.neighbours import chains, previous_in_sequence, recall_flags
from callmart.operators.ranking import dense_keys, nearest_rank_quantiles
from callmart.plans.mart import _BACK, _DATE_ID, _DETAIL_SQL, _FORWARD, _KNOWN, _SOURCES_SQL, _VDN
from callmart.schemas import IVR_CALLS, IVR_MODULES, IVR_STEPS


def _ivr(spark: SparkSession, base: str):
    return sources.read_ivr(spark, base)


def _calls(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct calls with only the id and ``columns``."""
    return distinct_calls(sources.read_table(spark, base, "ivr_calls", IVR_CALLS), list(columns))


def _doc_known() -> F.Column:
    return is_known("document_type") & is_known("document_identification")


# ---------------------------------------------------------------- volumes

def calls_by_day_and_vdn(spark: SparkSession, base: str) -> DataFrame:
    """Daily call volume per routing group (UTC start day; NULL starts form one group)."""
    c = _calls(spark, base, "start_date", "vdn_label")
    return c.groupBy(date_id("start_date").alias("start_date_id"),
                     vdn_group("vdn_label").alias("vdn_aggregation")) \
        .agg(F.count(F.lit(1)).alias("calls"))


def hourly_call_volume(spark: SparkSession, base: str) -> DataFrame:
    """Calls and mean duration by UTC hour of day."""
    c = _calls(spark, base, "start_date", "total_duration").where(F.col("start_date").isNotNull())
    return c.groupBy(utc_hour("start_date").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("total_duration").alias("avg_duration"))


def language_segment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Calls and mean duration per menu language and customer segment."""
    c = _calls(spark, base, "ivr_language", "customer_segment", "total_duration")
    return c.groupBy("ivr_language", "customer_segment").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("total_duration").alias("avg_duration"))


def identification_rate_by_vdn(spark: SparkSession, base: str) -> DataFrame:
    """Per routing group: calls identified by document, by phone, by billing account, by any."""
    calls, modules, steps = _ivr(spark, base)
    c = distinct_calls(calls, ["vdn_label"])
    ind = call_indicators(modules, steps).select(
        "ivr_id", "document_type", "customer_phone", "billing_account_id")
    j = c.select("ivr_id", "vdn_label").join(ind, "ivr_id", "left")
    doc, ph, bill = (F.col("document_type").isNotNull(), F.col("customer_phone").isNotNull(),
                     F.col("billing_account_id").isNotNull())
    return j.groupBy(vdn_group("vdn_label").alias("vdn_aggregation")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(doc).alias("with_document"),
        F.count_if(ph).alias("with_phone"),
        F.count_if(bill).alias("with_billing"),
        F.count_if(doc | ph | bill).alias("with_any"),
    )


def outage_calls_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC start day: calls, calls through the outage module, calls without modules."""
    calls, modules, _ = _ivr(spark, base)
    c = distinct_calls(calls, ["start_date"])
    flags = modules.groupBy("ivr_id").agg(
        F.max(F.coalesce((F.col("module_name") == OUTAGE_MODULE).cast("int"), F.lit(0))).alias("masiva_lg"))
    j = c.select("ivr_id", "start_date").join(flags, "ivr_id", "left")
    return j.groupBy(date_id("start_date").alias("start_date_id")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("masiva_lg") == 1).alias("outage_calls"),
        F.count_if(F.col("masiva_lg").isNull()).alias("no_module_calls"),
    )


def module_visit_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per module name: visits, distinct calls, total seconds and OK visits (orphans included)."""
    _, modules, _ = _ivr(spark, base)
    m = distinct_modules(modules)
    return m.groupBy("module_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("ivr_id").alias("calls"),
        F.sum("module_duration").alias("total_duration"),
        F.count_if(F.col("module_result") == "OK").alias("ok_visits"),
    )


def step_outcome_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per (step name, result) exactly as stored: steps and distinct calls."""
    _, _, steps = _ivr(spark, base)
    s = distinct_steps(steps)
    return s.groupBy("step_name", "step_result").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("ivr_id").alias("calls"))


def step_error_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Error descriptions of steps (not NULL, not UNKNOWN): steps, calls, longest length."""
    _, _, steps = _ivr(spark, base)
    s = distinct_steps(steps.where(F.col("step_description_error").isNotNull()
                                   & (F.col("step_description_error") != "UNKNOWN")))
    return s.groupBy("step_description_error").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_distinct("ivr_id").alias("calls"),
        F.max(F.char_length("step_description_error")).cast("int").alias("max_length"),
    )


def call_duration_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of call duration per routing group."""
    c = _calls(spark, base, "vdn_label", "total_duration").select(
        vdn_group("vdn_label").alias("vdn_aggregation"), "total_duration", "ivr_id")
    return nearest_rank_quantiles(c, "vdn_aggregation", "total_duration", "ivr_id",
                                  {"p50": 0.5, "p90": 0.9})


def approx_duration_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of call duration per routing group.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group
    costs no more than any other; its rank error is about ``1 / accuracy``.
    """
    c = _calls(spark, base, "vdn_label", "total_duration").where(F.col("total_duration").isNotNull())
    q = F.percentile_approx("total_duration", [0.5, 0.9], accuracy)
    return c.groupBy(vdn_group("vdn_label").alias("vdn_aggregation")).agg(
        F.count(F.lit(1)).alias("calls"), q.alias("_q")
    ).select("vdn_aggregation", "calls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_callers_by_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct calling numbers per UTC start day (HyperLogLog++, about 1% error)."""
    c = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    return c.groupBy(date_id("start_date").alias("start_date_id")).agg(
        F.approx_count_distinct("phone_number", rsd).alias("callers"))


# ---------------------------------------------------------------- audits

def ivr_calls_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Call ids carried by two or more rows: rows and distinct versions among them."""
    c = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    versions = c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("ivr_id").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("row_count") >= 2)


def orphan_modules(spark: SparkSession, base: str) -> DataFrame:
    """Distinct module rows whose call id has no call."""
    calls, modules, _ = _ivr(spark, base)
    return distinct_modules(modules, by_call=True).join(calls.select("ivr_id"), "ivr_id", "left_anti")


def orphan_steps(spark: SparkSession, base: str) -> DataFrame:
    """Distinct step rows whose (call id, module sequence) names no module row.

    Most steps have a module, so they are dropped before repeats are looked
    for, and by hashing the module keys: the wide step rows are never sorted.
    """
    _, modules, steps = _ivr(spark, base)
    key = ["ivr_id", "module_sequece"]
    return steps.repartition(*key).join(modules.select(*key).hint("shuffle_hash"), key, "left_anti").distinct()


def calls_without_modules(spark: SparkSession, base: str) -> DataFrame:
    """Calls for which the module log holds no row."""
    calls, modules, _ = _ivr(spark, base)
    return distinct_calls(calls, ["phone_number", "vdn_label", "start_date"]) \
        .join(modules.select("ivr_id"), "ivr_id", "left_anti") \
        .select("ivr_id", "phone_number", "vdn_label", "start_date")


def detail_grain_check(spark: SparkSession, base: str) -> DataFrame:
    """Detail rows against matched steps, childless modules and childless calls."""
    calls, modules, steps = _ivr(spark, base)
    key = ["ivr_id", "module_sequece"]
    per_module = distinct_steps(steps, by_module=True).groupBy(*key).agg(F.count(F.lit(1)).alias("_steps"))
    n = F.coalesce("_steps", F.lit(0))
    per_call = distinct_modules(modules, columns=[]).join(per_module, key, "left").groupBy("ivr_id").agg(
        F.sum(F.greatest(n, F.lit(1))).alias("_rows"), F.sum(n).alias("_matched"), F.count_if(n == 0).alias("_childless"))
    found = distinct_calls(calls, []).join(per_call, "ivr_id", "left")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    return found.agg(total(F.coalesce("_rows", F.lit(1))).alias("detail_rows"), total(F.col("_matched")).alias("matched_steps"),
                     total(F.col("_childless")).alias("childless_modules"), F.count_if(F.col("_rows").isNull()).alias("childless_calls"))


def call_interval_audit(spark: SparkSession, base: str) -> DataFrame:
    """Calls with a missing or impossible start, end or duration, and the first issue found."""
    c = _calls(spark, base, "start_date", "end_date", "total_duration")
    issue = (
        F.when(F.col("start_date").isNull(), "no_start")
        .when(F.col("end_date").isNull(), "no_end")
        .when(F.col("end_date") < F.col("start_date"), "end_before_start")
        .when(F.col("total_duration").isNull(), "no_duration")
        .when(F.col("total_duration") < 0, "negative_duration")
    )
    return c.select("ivr_id", "start_date", "end_date", "total_duration", issue.alias("issue")) \
        .where(F.col("issue").isNotNull())


def source_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per text column of the three logs: rows, NULLs, sentinels, empty strings, distinct values.

    All columns of a table go through one unpivot and one two-level grouping
    (value counts, then per column), so each table is scanned once.
    """
    calls, modules, steps = _ivr(spark, base)
    out = None
    for name, df in (("ivr_calls", calls), ("ivr_modules", modules), ("ivr_steps", steps)):
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text
        ])).alias("kv")).select("kv.column_name", "kv.value")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        prof = counts.groupBy("column_name").agg(
            F.sum("_n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("value") == "UNKNOWN", F.col("_n"))), F.lit(0)).alias("unknown_rows"),
            F.coalesce(F.sum(F.when(F.col("value") == "DESCONOCIDO", F.col("_n"))), F.lit(0))
            .alias("desconocido_rows"),
            F.coalesce(F.sum(F.when(F.col("value") == "", F.col("_n"))), F.lit(0)).alias("empty_rows"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = prof if out is None else out.unionByName(prof)
    # a log without rows still has its columns
    listed = spark.createDataFrame(
        [(name, f.name) for name, df in (("ivr_calls", calls), ("ivr_modules", modules), ("ivr_steps", steps))
         for f in df.schema.fields if f.dataType.simpleString() == "string"], "table_name string, column_name string")
    keys = ["table_name", "column_name"]
    return listed.join(out, keys, "left").select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns if c not in keys])


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source table: rows as given, distinct rows and exact repeats."""
    from callmart.schemas import ENROLMENT_RAW, IVR_SOURCES

    out = None
    for name, schema in list(IVR_SOURCES.items()) + list(ENROLMENT_RAW.items()):
        df = sources.read_table(spark, base, name, schema)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        rep = per_row.agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")) \
            .select(F.lit(name).alias("table_name"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.col("distinct_rows").cast("long"))
        out = rep if out is None else out.unionByName(rep)
    return out.withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


# ---------------------------------------------------------------- paths and identity

def module_path_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How many calls followed each ordered sequence of module names.

    A call's path is built from its own module rows only (bounded by the call),
    then paths are counted with map-side partial aggregation.
    """
    calls, modules, _ = _ivr(spark, base)
    m = distinct_modules(modules, by_call=True, columns=["module_name"]).join(
        distinct_calls(calls, []), "ivr_id", "left_semi")
    paths = m.groupBy("ivr_id").agg(
        F.sort_array(F.collect_list(F.struct("module_sequece", "module_name"))).alias("_mods"))
    return paths.groupBy(F.transform("_mods", lambda x: x["module_name"]).alias("module_path")) \
        .agg(F.count(F.lit(1)).alias("calls"))


def call_log_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose own step count or module path disagrees with the module and step logs.

    The path is the call's module names in order, joined by ``;``.  Steps are
    counted per module before they meet the module log; modules and steps of
    unknown calls, and steps of unknown modules, do not count.
    """
    calls, modules, steps = _ivr(spark, base)
    per_module = distinct_steps(steps, by_module=True).groupBy("ivr_id", "module_sequece").agg(
        F.count(F.lit(1)).alias("_steps"))
    logged = distinct_modules(modules, columns=["module_name"]).join(per_module, ["ivr_id", "module_sequece"], "left") \
        .groupBy("ivr_id").agg(
            F.sum("_steps").alias("_steps"),
            F.sort_array(F.collect_list(F.struct("module_sequece", "module_name"))).alias("_mods"))
    path = F.array_join(F.transform("_mods", lambda m: F.coalesce(m["module_name"], F.lit(""))), ";")
    own = distinct_calls(calls, ["steps_module", "module_aggregation"])
    return own.join(logged, "ivr_id", "left").select(
        "ivr_id", "steps_module", F.coalesce("_steps", F.lit(0)).alias("logged_steps"),
        "module_aggregation", F.coalesce(path, F.lit("")).alias("logged_path"),
    ).where(~F.col("steps_module").eqNullSafe(F.col("logged_steps"))
            | ~F.col("module_aggregation").eqNullSafe(F.col("logged_path")))


def _known_steps(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """Matched steps with at least one known identity value."""
    any_known = _doc_known() | is_known("customer_phone") | is_known("billing_account_id")
    return matched_steps(calls, modules, steps.where(any_known))


def calls_per_document(spark: SparkSession, base: str) -> DataFrame:
    """Per known identity document: calls showing it, first and last call start."""
    calls, modules, steps = _ivr(spark, base)
    c = distinct_calls(calls, ["start_date"])
    docs = matched_steps(c, modules, steps.where(_doc_known())) \
        .select("ivr_id", "document_type", "document_identification").distinct()
    j = docs.join(c.select("ivr_id", "start_date"), "ivr_id", "inner")
    return j.groupBy("document_type", "document_identification").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )


def identity_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose steps show more than one known document, customer phone or billing account."""
    calls, modules, steps = _ivr(spark, base)
    s = _known_steps(calls, modules, steps)
    values = s.select("ivr_id", F.explode(F.array(
        F.struct(F.lit("document").alias("field"),
                 F.when(_doc_known(), F.array("document_type", "document_identification")).alias("v")),
        F.struct(F.lit("customer_phone").alias("field"),
                 F.when(is_known("customer_phone"), F.array("customer_phone")).alias("v")),
        F.struct(F.lit("billing_account_id").alias("field"),
                 F.when(is_known("billing_account_id"), F.array("billing_account_id")).alias("v")),
    )).alias("kv")).select("ivr_id", "kv.field", "kv.v").where(F.col("v").isNotNull())
    return values.groupBy(F.col("ivr_id").alias("calls_ivr_id"), "field") \
        .agg(F.count_distinct("v").alias("distinct_values")) \
        .where(F.col("distinct_values") > 1)


def billing_account_call_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per known billing account: calls showing it, their calling numbers and known documents."""
    calls, modules, steps = _ivr(spark, base)
    c = distinct_calls(calls, ["phone_number"])
    s = _known_steps(c, modules, steps)
    bills = s.where(is_known("billing_account_id")).select("ivr_id", "billing_account_id").distinct()
    docs = s.where(_doc_known()).select(
        "ivr_id", F.struct("document_type", "document_identification").alias("doc")).distinct()
    per_bill = bills.join(c.select("ivr_id", "phone_number"), "ivr_id", "inner") \
        .groupBy("billing_account_id").agg(
            F.count(F.lit(1)).alias("calls"), F.count_distinct("phone_number").alias("phones"))
    bill_docs = bills.join(docs, "ivr_id", "inner").groupBy("billing_account_id") \
        .agg(F.count_distinct("doc").alias("documents"))
    return per_bill.join(bill_docs, "billing_account_id", "left") \
        .select("billing_account_id", "calls", "phones",
                F.coalesce("documents", F.lit(0)).alias("documents"))


# ---------------------------------------------------------------- repeat calls

def previous_call_gap(spark: SparkSession, base: str) -> DataFrame:
    """Each call's previous call from the same number and the gap in seconds."""
    return previous_in_sequence(_ivr(spark, base)[0])


def recall_chains(spark: SparkSession, base: str) -> DataFrame:
    """Chains of a number's calls, each starting within 24 hours of the one before."""
    return chains(_ivr(spark, base)[0])


def top_repeat_callers(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` calling numbers by calls (ties by number): rank, calls, first and last start.

    The limit is the feature here; Spark keeps a per-partition top-k before the
    final merge, so no partition is sorted whole.
    """
    c = _calls(spark, base, "phone_number", "start_date").where(F.col("phone_number").isNotNull())
    per = c.groupBy("phone_number").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    best = per.orderBy(F.desc("calls"), F.asc("phone_number")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("calls"), F.asc("phone_number")))
    return best.select(rank.cast("long").alias("caller_rank"), "phone_number", "calls",
                       "first_start", "last_start")


def _with_flags(spark: SparkSession, base: str) -> DataFrame:
    raw = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    return distinct_calls(raw, ["vdn_label", "start_date"]).join(recall_flags(raw), "ivr_id", "inner")


def recall_rate_by_vdn(spark: SparkSession, base: str) -> DataFrame:
    """Per routing group: calls, repeat calls and calls followed by a recall within 24 hours."""
    f = _with_flags(spark, base)
    return f.groupBy(vdn_group("vdn_label").alias("vdn_aggregation")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("repeated_phone_24H") == 1).alias("repeated_calls"),
        F.count_if(F.col("cause_recall_phone_24H") == 1).alias("recall_calls"),
    )


def recall_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC start day: calls, repeat calls and calls followed by a recall within 24 hours."""
    f = _with_flags(spark, base)
    return f.groupBy(date_id("start_date").alias("start_date_id")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("repeated_phone_24H") == 1).alias("repeated_calls"),
        F.count_if(F.col("cause_recall_phone_24H") == 1).alias("recall_calls"),
    )


def recall_rate_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Per customer segment and menu language: calls and calls followed by a recall within 24 hours.

    Shows which customers the menu serves worst.  Segments and languages count
    as stored, NULL included.
    """
    calls, _, _ = _ivr(spark, base)
    groups = distinct_calls(calls, ["customer_segment", "ivr_language"])
    flags = recall_flags(calls).select("ivr_id", "cause_recall_phone_24H")
    return groups.join(flags, "ivr_id", "left").groupBy("customer_segment", "ivr_language").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("cause_recall_phone_24H") == 1).alias("recall_calls"))


def outage_recall_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC start day: calls through the mass-outage module and how many were followed by a recall.

    A caller who hears the outage announcement and calls again within 24
    hours was not settled by it; the share shows how well the announcement
    deflects calls.  The outage calls are a semi-join on the call id, so the
    flags are computed once over all calls (a recall may come from any call).
    """
    _, modules, _ = _ivr(spark, base)
    outage = modules.where(F.col("module_name") == OUTAGE_MODULE).select("ivr_id")
    f = _with_flags(spark, base).join(outage, "ivr_id", "left_semi")
    return f.groupBy(date_id("start_date").alias("start_date_id")).agg(
        F.count(F.lit(1)).alias("outage_calls"),
        F.count_if(F.col("cause_recall_phone_24H") == 1).alias("recalled_outage_calls"),
    )


TRANSFERRED = "TRANSFERIDA"  # IVR result of a call handed over to an agent


def lookup_failure_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Per customer-lookup step (by phone, by document): how failed lookups end.

    Counts the calls that ran the lookup, those where it never returned
    ``OK``, how many of those ended transferred to an agent, and the transfers
    after a successful lookup for comparison.  A failed lookup leaves the menu
    without the customer's data; the report shows which lookup sends callers
    to agents.  Lookup names and results match exactly, as in the lookup flags.
    """
    calls, modules, steps = _ivr(spark, base)
    c = distinct_calls(calls, ["ivr_result"])
    look = steps.where(F.col("step_name").isin(LOOKUP_BY_PHONE, LOOKUP_BY_DNI))
    per_call = matched_steps(c, modules, look).groupBy("ivr_id", "step_name").agg(
        F.max(F.coalesce(F.col("step_result") == LOOKUP_OK, F.lit(False))).alias("_ok"))
    transferred = F.coalesce(F.col("ivr_result") == TRANSFERRED, F.lit(False))
    return per_call.join(c, "ivr_id", "inner").groupBy("step_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("_ok")).alias("failed_calls"),
        F.count_if(~F.col("_ok") & transferred).alias("failed_transferred"),
        F.count_if(F.col("_ok") & transferred).alias("ok_transferred"),
    )


def recall_by_last_module(spark: SparkSession, base: str) -> DataFrame:
    """Per name of the last module visited: calls and calls followed by a recall."""
    calls, modules, _ = _ivr(spark, base)
    last = distinct_modules(modules, by_call=True, columns=["module_name"]).groupBy("ivr_id").agg(
        F.max(F.struct("module_sequece", "module_name")).alias("_last"))
    j = last.join(recall_flags(calls), "ivr_id", "inner")
    return j.groupBy(F.col("_last.module_name").alias("module_name")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("cause_recall_phone_24H") == 1).alias("recall_calls"),
    )


def ivr_result_by_vdn(spark: SparkSession, base: str) -> DataFrame:
    """Outcome mix of each route: calls per (routing group, IVR result) and their share of the group.

    Shows, for instance, how often each route ends in a transfer to an agent
    rather than inside the menu.  The share divides by the group's calls,
    taken from the small grouped table, not from a second pass over calls.
    """
    c = _calls(spark, base, "vdn_label", "ivr_result")
    per = c.groupBy(vdn_group("vdn_label").alias("vdn_aggregation"), "ivr_result") \
        .agg(F.count(F.lit(1)).alias("calls"))
    totals = per.groupBy("vdn_aggregation").agg(F.sum("calls").alias("_group_calls"))
    return per.join(totals, "vdn_aggregation").select(
        "vdn_aggregation", "ivr_result", "calls",
        (F.col("calls") / F.col("_group_calls")).alias("share"))


def module_exit_points(spark: SparkSession, base: str) -> DataFrame:
    """Where calls end: calls per (last module visited, IVR result).

    The last module is the module row with the greatest sequence number of a
    call that exists; calls without modules are counted under a NULL module.
    """
    calls, modules, _ = _ivr(spark, base)
    c = distinct_calls(calls, ["ivr_result"])
    last = distinct_modules(modules, by_call=True, columns=["module_name"]).groupBy("ivr_id").agg(
        F.max(F.struct("module_sequece", "module_name")).alias("_last"))
    j = c.select("ivr_id", "ivr_result").join(last, "ivr_id", "left")
    return j.groupBy(F.col("_last.module_name").alias("last_module"), "ivr_result") \
        .agg(F.count(F.lit(1)).alias("calls"))


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Dense caller keys 1..N for the distinct calling numbers, in binary order."""
    c = sources.read_table(spark, base, "ivr_calls", IVR_CALLS)
    return dense_keys(c, "phone_number", "caller_key")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_W = "WITH" + _SOURCES_SQL
_WD = "WITH" + _SOURCES_SQL + "," + _DETAIL_SQL
_DOC_KNOWN = _KNOWN.format(c="document_type") + " AND " + _KNOWN.format(c="document_identification")
_FLAGS = """,
flags AS (SELECT a.*, """ + _BACK + """ AS repeated_phone_24H, """ + _FORWARD + """ AS cause_recall_phone_24H
          FROM c AS a)"""

CALLS_BY_DAY_AND_VDN_SQL = _W + """
SELECT """ + _DATE_ID.format(ts="start_date") + """ AS start_date_id, """ + _VDN.format(c="vdn_label") + """ AS vdn_aggregation,
       count(*) AS calls
FROM c GROUP BY ALL"""

HOURLY_CALL_VOLUME_SQL = _W + """
SELECT CAST(hour(timezone('UTC', start_date)) AS INTEGER) AS start_hour, count(*) AS calls,
       avg(total_duration) AS avg_duration
FROM c WHERE start_date IS NOT NULL GROUP BY ALL"""

LANGUAGE_SEGMENT_MIX_SQL = _W + """
SELECT ivr_language, customer_segment, count(*) AS calls, avg(total_duration) AS avg_duration
FROM c GROUP BY ALL"""

IDENTIFICATION_RATE_BY_VDN_SQL = _WD + """,
per_call AS (
  SELECT calls_ivr_id, any_value(calls_vdn_label) AS vdn_label,
         count(*) FILTER (WHERE """ + _DOC_KNOWN + """) > 0 AS d,
         count(*) FILTER (WHERE """ + _KNOWN.format(c="customer_phone") + """) > 0 AS p,
         count(*) FILTER (WHERE """ + _KNOWN.format(c="billing_account_id") + """) > 0 AS b
  FROM detail GROUP BY calls_ivr_id)
SELECT """ + _VDN.format(c="vdn_label") + """ AS vdn_aggregation, count(*) AS calls,
       count(*) FILTER (WHERE d) AS with_document, count(*) FILTER (WHERE p) AS with_phone,
       count(*) FILTER (WHERE b) AS with_billing, count(*) FILTER (WHERE d OR p OR b) AS with_any
FROM per_call GROUP BY 1"""

OUTAGE_CALLS_BY_DAY_SQL = _W + """,
outage AS (SELECT ivr_id, max(CASE WHEN module_name = 'AVERIA_MASIVA' THEN 1 ELSE 0 END) AS masiva_lg
           FROM ivr_modules GROUP BY ivr_id)
SELECT """ + _DATE_ID.format(ts="c.start_date") + """ AS start_date_id, count(*) AS calls,
       count(*) FILTER (WHERE masiva_lg = 1) AS outage_calls,
       count(*) FILTER (WHERE masiva_lg IS NULL) AS no_module_calls
FROM c LEFT JOIN outage USING (ivr_id) GROUP BY 1"""

MODULE_VISIT_STATS_SQL = _W + """
SELECT module_name, count(*) AS visits, count(DISTINCT ivr_id) AS calls,
       CAST(sum(module_duration) AS BIGINT) AS total_duration,
       count(*) FILTER (WHERE module_result = 'OK') AS ok_visits
FROM m GROUP BY module_name"""

STEP_OUTCOME_STATS_SQL = _W + """
SELECT step_name, step_result, count(*) AS steps, count(DISTINCT ivr_id) AS calls
FROM s GROUP BY ALL"""

STEP_ERROR_CATALOG_SQL = _W + """
SELECT step_description_error, count(*) AS steps, count(DISTINCT ivr_id) AS calls,
       CAST(max(length(step_description_error)) AS INTEGER) AS max_length
FROM s WHERE step_description_error IS NOT NULL AND step_description_error <> 'UNKNOWN'
GROUP BY step_description_error"""

CALL_DURATION_PERCENTILES_SQL = _W + """,
ranked AS (
  SELECT """ + _VDN.format(c="vdn_label") + """ AS vdn_aggregation, total_duration,
         row_number() OVER (PARTITION BY """ + _VDN.format(c="vdn_label") + """ ORDER BY total_duration) AS r,
         count(*) OVER (PARTITION BY """ + _VDN.format(c="vdn_label") + """) AS n
  FROM c WHERE total_duration IS NOT NULL)
SELECT vdn_aggregation, any_value(n) AS calls,
       max(total_duration) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(total_duration) FILTER (WHERE r = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM ranked GROUP BY vdn_aggregation"""

IVR_CALLS_KEY_AUDIT_SQL = """
WITH v AS (SELECT ivr_id, count(*) AS n FROM ivr_calls GROUP BY ALL)
SELECT ivr_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS versions
FROM v GROUP BY ivr_id HAVING sum(n) >= 2"""

ORPHAN_MODULES_SQL = _W + """
SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM ivr_calls k WHERE k.ivr_id = m.ivr_id)"""

ORPHAN_STEPS_SQL = _W + """
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM ivr_modules k WHERE k.ivr_id = s.ivr_id AND k.module_sequece = s.module_sequece)"""

CALLS_WITHOUT_MODULES_SQL = _W + """
SELECT ivr_id, phone_number, vdn_label, start_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM ivr_modules k WHERE k.ivr_id = c.ivr_id)"""

DETAIL_GRAIN_CHECK_SQL = _WD + """
SELECT (SELECT count(*) FROM detail) AS detail_rows,
       (SELECT count(*) FROM s JOIN m USING (ivr_id, module_sequece) JOIN c USING (ivr_id)) AS matched_steps,
       (SELECT count(*) FROM m JOIN c USING (ivr_id)
        WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ivr_id = m.ivr_id AND s.module_sequece = m.module_sequece))
         AS childless_modules,
       (SELECT count(*) FROM c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.ivr_id = c.ivr_id)) AS childless_calls"""

CALL_INTERVAL_AUDIT_SQL = _W + """
SELECT * FROM (
  SELECT ivr_id, start_date, end_date, total_duration,
         CASE WHEN start_date IS NULL THEN 'no_start'
              WHEN end_date IS NULL THEN 'no_end'
              WHEN end_date < start_date THEN 'end_before_start'
              WHEN total_duration IS NULL THEN 'no_duration'
              WHEN total_duration < 0 THEN 'negative_duration' END AS issue
  FROM c)
WHERE issue IS NOT NULL"""

_PROFILE_ONE = """
SELECT '{t}' AS table_name, '{col}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {col} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {col} = 'UNKNOWN') AS unknown_rows,
       count(*) FILTER (WHERE {col} = 'DESCONOCIDO') AS desconocido_rows,
       count(*) FILTER (WHERE {col} = '') AS empty_rows,
       count(DISTINCT {col}) AS distinct_values
FROM {t}"""

SOURCE_PROFILE_SQL = "\nUNION ALL".join(
    _PROFILE_ONE.format(t=t, col=f.name)
    for t, sch in (("ivr_calls", IVR_CALLS), ("ivr_modules", IVR_MODULES), ("ivr_steps", IVR_STEPS))
    for f in sch.fields if f.dataType.simpleString() == "string"
)

_DUP_ONE = """
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL".join(_DUP_ONE.format(t=t) for t in (
    "ivr_calls", "ivr_modules", "ivr_steps", "estudiantes", "pagos", "certificados", "profesores",
    "cursos", "bootcamps", "empleados"))

MODULE_PATH_FREQUENCY_SQL = _W + """,
paths AS (
  SELECT m.ivr_id, list(m.module_name ORDER BY m.module_sequece, m.module_name NULLS FIRST) AS module_path
  FROM m JOIN c USING (ivr_id) GROUP BY m.ivr_id)
SELECT module_path, count(*) AS calls FROM paths GROUP BY module_path"""

CALL_LOG_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT ivr_id, steps_module, module_aggregation FROM ivr_calls),
m AS (SELECT DISTINCT * FROM ivr_modules),
path AS (SELECT ivr_id, string_agg(coalesce(module_name, ''), ';' ORDER BY module_sequece) AS p FROM m GROUP BY 1),
took AS (SELECT ivr_id, count(*) AS n FROM (SELECT DISTINCT * FROM ivr_steps)
         SEMI JOIN m USING (ivr_id, module_sequece) GROUP BY 1)
SELECT ivr_id, steps_module, coalesce(n, 0) AS logged_steps, module_aggregation, coalesce(p, '') AS logged_path
FROM c LEFT JOIN path USING (ivr_id) LEFT JOIN took USING (ivr_id)
WHERE steps_module IS DISTINCT FROM coalesce(n, 0) OR module_aggregation IS DISTINCT FROM coalesce(p, '')"""

CALLS_PER_DOCUMENT_SQL = _WD + """,
pairs AS (SELECT DISTINCT calls_ivr_id, calls_start_date, document_type, document_identification
          FROM detail WHERE """ + _DOC_KNOWN + """)
SELECT document_type, document_identification, count(*) AS calls,
       min(calls_start_date) AS first_start, max(calls_start_date) AS last_start
FROM pairs GROUP BY document_type, document_identification"""

IDENTITY_CONFLICTS_SQL = _WD + """
SELECT * FROM (
  SELECT calls_ivr_id, 'document' AS field,
         count(DISTINCT [document_type, document_identification]) AS distinct_values
  FROM detail WHERE """ + _DOC_KNOWN + """ GROUP BY calls_ivr_id
  UNION ALL
  SELECT calls_ivr_id, 'customer_phone', count(DISTINCT customer_phone)
  FROM detail WHERE """ + _KNOWN.format(c="customer_phone") + """ GROUP BY calls_ivr_id
  UNION ALL
  SELECT calls_ivr_id, 'billing_account_id', count(DISTINCT billing_account_id)
  FROM detail WHERE """ + _KNOWN.format(c="billing_account_id") + """ GROUP BY calls_ivr_id)
WHERE distinct_values > 1"""

BILLING_ACCOUNT_CALL_COUNTS_SQL = _WD + """,
bills AS (SELECT DISTINCT calls_ivr_id, calls_phone_number, billing_account_id FROM detail
          WHERE """ + _KNOWN.format(c="billing_account_id") + """),
docs AS (SELECT DISTINCT calls_ivr_id, document_type, document_identification FROM detail
         WHERE """ + _DOC_KNOWN + """)
SELECT b.billing_account_id, count(DISTINCT b.calls_ivr_id) AS calls,
       count(DISTINCT b.calls_phone_number) AS phones,
       count(DISTINCT [d.document_type, d.document_identification])
         FILTER (WHERE d.document_type IS NOT NULL) AS documents
FROM bills b LEFT JOIN docs d ON d.calls_ivr_id = b.calls_ivr_id
GROUP BY b.billing_account_id"""

PREVIOUS_CALL_GAP_SQL = _W + """
SELECT ivr_id, phone_number,
       lag(ivr_id) OVER w AS previous_ivr_id,
       (epoch_us(start_date) - lag(epoch_us(start_date)) OVER w) / 1000000.0 AS gap_seconds
FROM c WHERE phone_number IS NOT NULL AND start_date IS NOT NULL
WINDOW w AS (PARTITION BY phone_number ORDER BY start_date, ivr_id)"""

RECALL_CHAINS_SQL = _W + """,
o AS (SELECT ivr_id, phone_number, start_date,
             CASE WHEN lag(start_date) OVER w IS NULL
                    OR epoch_us(start_date) - epoch_us(lag(start_date) OVER w) > 86400000000
                  THEN 1 ELSE 0 END AS new_chain
      FROM c WHERE phone_number IS NOT NULL AND start_date IS NOT NULL
      WINDOW w AS (PARTITION BY phone_number ORDER BY start_date, ivr_id)),
g AS (SELECT *, sum(new_chain) OVER (PARTITION BY phone_number ORDER BY start_date, ivr_id
                                     ROWS UNBOUNDED PRECEDING) AS chain_no FROM o)
SELECT phone_number, arg_min(ivr_id, (start_date, ivr_id)) AS first_ivr_id, min(start_date) AS chain_start,
       max(start_date) AS chain_end, count(*) AS calls
FROM g GROUP BY phone_number, chain_no"""

TOP_REPEAT_CALLERS_SQL = _W + """
SELECT row_number() OVER (ORDER BY count(*) DESC, phone_number) AS caller_rank, phone_number,
       count(*) AS calls, min(start_date) AS first_start, max(start_date) AS last_start
FROM c WHERE phone_number IS NOT NULL GROUP BY phone_number
ORDER BY calls DESC, phone_number LIMIT 100"""

RECALL_RATE_BY_VDN_SQL = _W + _FLAGS + """
SELECT """ + _VDN.format(c="vdn_label") + """ AS vdn_aggregation, count(*) AS calls,
       count(*) FILTER (WHERE repeated_phone_24H = 1) AS repeated_calls,
       count(*) FILTER (WHERE cause_recall_phone_24H = 1) AS recall_calls
FROM flags GROUP BY 1"""

RECALL_RATE_BY_DAY_SQL = _W + _FLAGS + """
SELECT """ + _DATE_ID.format(ts="start_date") + """ AS start_date_id, count(*) AS calls,
       count(*) FILTER (WHERE repeated_phone_24H = 1) AS repeated_calls,
       count(*) FILTER (WHERE cause_recall_phone_24H = 1) AS recall_calls
FROM flags GROUP BY 1"""

OUTAGE_RECALL_BY_DAY_SQL = _W + _FLAGS + """
SELECT """ + _DATE_ID.format(ts="start_date") + """ AS start_date_id, count(*) AS outage_calls,
       count(*) FILTER (WHERE cause_recall_phone_24H = 1) AS recalled_outage_calls
FROM flags WHERE ivr_id IN (SELECT ivr_id FROM ivr_modules WHERE module_name = 'AVERIA_MASIVA')
GROUP BY 1"""

LOOKUP_FAILURE_TRANSFERS_SQL = _W + """,
per AS (SELECT ivr_id, step_name, bool_or(coalesce(step_result = 'OK', false)) AS ok
        FROM s
        WHERE step_name IN ('CUSTOMERINFOBYPHONE.TX', 'CUSTOMERINFOBYDNI.TX')
          AND EXISTS (SELECT 1 FROM m WHERE m.ivr_id = s.ivr_id AND m.module_sequece = s.module_sequece)
          AND ivr_id IN (SELECT ivr_id FROM c)
        GROUP BY ALL)
SELECT step_name, count(*) AS calls, count(*) FILTER (WHERE NOT ok) AS failed_calls,
       count(*) FILTER (WHERE NOT ok AND coalesce(ivr_result = 'TRANSFERIDA', false)) AS failed_transferred,
       count(*) FILTER (WHERE ok AND coalesce(ivr_result = 'TRANSFERIDA', false)) AS ok_transferred
FROM per JOIN (SELECT DISTINCT ivr_id, ivr_result FROM c) AS cr USING (ivr_id)
GROUP BY step_name"""

RECALL_BY_LAST_MODULE_SQL = _W + _FLAGS + """,
last AS (SELECT ivr_id, module_name FROM (
           SELECT ivr_id, module_name,
                  row_number() OVER (PARTITION BY ivr_id ORDER BY module_sequece DESC) AS rn
           FROM m) WHERE rn = 1)
SELECT last.module_name, count(*) AS calls,
       count(*) FILTER (WHERE cause_recall_phone_24H = 1) AS recall_calls
FROM flags JOIN last USING (ivr_id) GROUP BY last.module_name"""

SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY phone_number) AS caller_key, phone_number
FROM (SELECT DISTINCT phone_number FROM ivr_calls WHERE phone_number IS NOT NULL)"""

IVR_RESULT_BY_VDN_SQL = _W + """,
per AS (SELECT """ + _VDN.format(c="vdn_label") + """ AS vdn_aggregation, ivr_result, count(*) AS calls
        FROM c GROUP BY ALL)
SELECT vdn_aggregation, ivr_result, calls,
       calls / sum(calls) OVER (PARTITION BY vdn_aggregation) AS share
FROM per"""

MODULE_EXIT_POINTS_SQL = _W + """,
last AS (SELECT ivr_id, module_name FROM (
           SELECT ivr_id, module_name,
                  row_number() OVER (PARTITION BY ivr_id ORDER BY module_sequece DESC) AS rn
           FROM m) WHERE rn = 1)
SELECT last.module_name AS last_module, c.ivr_result, count(*) AS calls
FROM c LEFT JOIN last USING (ivr_id) GROUP BY ALL"""
