"""Flatten a call -> module -> step hierarchy into one detail row per leaf."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.functions import date_id
from callmart.schemas import IVR_CALLS, IVR_MODULES, IVR_STEPS


def distinct_calls(calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per call id; rows sharing an id are copies of one call.

    Because repeats are exact copies, the exact distinct after hash-partitioning
    on the id gives one row per id.  It runs as a hash aggregate on the rows
    (no sort, no per-column ``first`` buffers), and the result stays
    partitioned on the id for the joins and groupings that follow.  Pass the
    ``columns`` a job needs (besides the id): the projection goes below the
    distinct, so the scan reads only those columns.
    """
    if columns is not None:
        calls = calls.select("ivr_id", *[c for c in columns if c != "ivr_id"])
    return calls.repartition("ivr_id").distinct()


def distinct_modules(modules: DataFrame, by_call: bool = False,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per (call id, module sequence); rows sharing it are copies.

    Partitioned on the call id with ``by_call`` (for a join on the call id),
    else on the module key.  ``columns`` limits the result (and the scan) to
    the key and those columns.
    """
    if columns is not None:
        modules = modules.select("ivr_id", "module_sequece",
                                 *[c for c in columns if c not in ("ivr_id", "module_sequece")])
    keys = ["ivr_id"] if by_call else ["ivr_id", "module_sequece"]
    return modules.repartition(*keys).distinct()


def distinct_steps(steps: DataFrame, by_module: bool = False) -> DataFrame:
    """Exact distinct step rows.

    With ``by_module`` the rows are first hash-partitioned on (call id, module
    sequence): the distinct then needs no shuffle of its own and the result is
    laid out for the join with modules.
    """
    if by_module:
        steps = steps.repartition("ivr_id", "module_sequece")
    return steps.distinct()


def modules_with_steps(modules: DataFrame, steps: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``ivr_id, module_sequece, _modules, _step``: each step with its module, each module without steps alone.

    A join on both columns would lay the rows out by both, and a later join on
    the call id would move them all again.  So both logs go through one shuffle
    by call id, and each step takes its module from the rows sorted before it.
    ``_modules`` is an array with one entry, or several if module rows share a key.
    """
    key = ["ivr_id", "module_sequece"]
    module = F.struct(*[f.name for f in IVR_MODULES.fields if f.name not in key])
    step = F.struct(*[f.name for f in IVR_STEPS.fields if f.name not in key])
    rows = modules.select(*key, F.lit(False).alias("_is_step"), module.alias("_module")).unionByName(
        steps.where(F.col("module_sequece").isNotNull()).select(*key, F.lit(True).alias("_is_step"), step.alias("_step")),
        allowMissingColumns=True).repartition("ivr_id")
    if deduplicate:
        rows = rows.distinct()
    w = Window.partitionBy(*key).orderBy("_is_step")
    before = F.collect_list("_module").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    has_steps = F.max("_is_step").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        rows.select("*", before.alias("_before"), has_steps.alias("_has_steps"))
        .where(F.when(F.col("_is_step"), F.size("_before") > 0).otherwise(~F.col("_has_steps")))
        .select(*key, F.when(F.col("_is_step"), F.col("_before")).otherwise(F.array("_module")).alias("_modules"), "_step")
    )


def build_detail(calls: DataFrame, modules: DataFrame, steps: DataFrame,
                 deduplicate: bool = True) -> DataFrame:
    """Detail rows: each call left-joined to its modules, each module to its steps.

    A module without steps gives one row with NULL step columns, a call
    without modules one row with NULL module and step columns.  Orphan modules
    and steps fall away.  Call columns get the prefix ``calls_``; the call id
    keeps its source type, and UTC ``YYYYMMDD`` keys of the call's start and
    end are added.

    Shuffles: every log is laid out by call id once; joined rows stay in place.
    """
    if deduplicate:
        calls = distinct_calls(calls)
    call_cols = [F.col(f.name).alias(f"calls_{f.name}") for f in IVR_CALLS.fields]
    c = calls.select(*call_cols)
    ms = modules_with_steps(modules, steps, deduplicate)
    cms = c.join(ms, c.calls_ivr_id == ms.ivr_id, "left").select("*", F.explode_outer("_modules").alias("_module")) \
        .select(*c.columns, "module_sequece", "_module.*", "_step.*")
    return cms.select(
        "calls_ivr_id",
        "calls_phone_number",
        "calls_ivr_result",
        "calls_vdn_label",
        "calls_start_date",
        date_id("calls_start_date").alias("calls_start_date_id"),
        "calls_end_date",
        date_id("calls_end_date").alias("calls_end_date_id"),
        "calls_total_duration",
        "calls_customer_segment",
        "calls_ivr_language",
        "calls_steps_module",
        "calls_module_aggregation",
        "module_sequece",
        "module_name",
        "module_duration",
        "module_result",
        "step_sequence",
        "step_name",
        "step_result",
        "step_description_error",
        "document_type",
        "document_identification",
        "customer_phone",
        "billing_account_id",
    )


def matched_steps(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """Step rows whose module exists and whose call exists (the detail's matched leaves).

    Semi-joins only: each step appears once, because module keys and call ids
    are made unique first.
    """
    module_keys = modules.select("ivr_id", "module_sequece").distinct()
    call_ids = calls.select("ivr_id").distinct()
    return (
        steps.join(module_keys, ["ivr_id", "module_sequece"], "left_semi")
        .join(call_ids, "ivr_id", "left_semi")
    )
