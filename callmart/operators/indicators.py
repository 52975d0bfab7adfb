"""Per-call indicators derived from modules and steps in one grouping.

A call's identity (document, customer phone, billing account) is the smallest
known value among its steps; its step flags say whether one step carried a
given name and result; its outage flag whether one module carried a given
name.  Instead of one grouping per indicator, the steps are reduced per module
key (map-side partial aggregation), joined to the modules on the same key
without a reshuffle, and reduced once more per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.functions import SENTINELS, is_known

OUTAGE_MODULE = "AVERIA_MASIVA"  # module of the mass-outage announcement
LOOKUP_BY_PHONE = "CUSTOMERINFOBYPHONE.TX"  # customer lookup by calling number
LOOKUP_BY_DNI = "CUSTOMERINFOBYDNI.TX"  # customer lookup by national identity document
LOOKUP_OK = "OK"

_KEY = ["ivr_id", "module_sequece"]


def step_indicators(steps: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """One row per (call id, module sequence) of the steps with partial indicators.

    Minima and maxima ignore repeated rows, so the steps need no deduplication.
    The lookup flags are integer maxima over every step, which Spark
    aggregates by hashing.  The identity picks are string minima, which it
    can only aggregate by sorting, so they are taken over the steps that carry
    a known value (usually a small share) and joined back on the module key;
    both sides are already partitioned on that key, so the join adds no
    shuffle.
    """
    doc_known = is_known("document_type", sentinels) & is_known("document_identification", sentinels)
    phone_known = is_known("customer_phone", sentinels)
    bill_known = is_known("billing_account_id", sentinels)
    flags = steps.groupBy(*_KEY).agg(
        F.max(((F.col("step_name") == LOOKUP_BY_PHONE) & (F.col("step_result") == LOOKUP_OK))
              .cast("int")).alias("_by_phone"),
        F.max(((F.col("step_name") == LOOKUP_BY_DNI) & (F.col("step_result") == LOOKUP_OK))
              .cast("int")).alias("_by_dni"),
    )
    picks = steps.where(doc_known | phone_known | bill_known).groupBy(*_KEY).agg(
        F.min(F.when(doc_known, F.struct(
            F.col("document_type").alias("document_type"),
            F.col("document_identification").alias("document_identification"),
        ))).alias("_doc"),
        F.min(F.when(phone_known, F.col("customer_phone"))).alias("_phone"),
        F.min(F.when(bill_known, F.col("billing_account_id"))).alias("_bill"),
    )
    return flags.join(picks, _KEY, "left").select(*_KEY, "_doc", "_phone", "_bill", "_by_phone", "_by_dni")


def module_indicators(modules: DataFrame) -> DataFrame:
    """One row per (call id, module sequence) with the outage flag of that module."""
    return modules.groupBy(*_KEY).agg(
        F.max(F.coalesce((F.col("module_name") == OUTAGE_MODULE).cast("int"), F.lit(0))).alias("_outage"),
    )


def call_indicators(modules: DataFrame, steps: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """One row per call id that has a module: the call's identity and flags.

    Steps count only through an existing module (orphan steps drop out).  The
    result still holds ids of calls that may not exist; join it to the calls.
    Columns: ``ivr_id, masiva_lg, document_type, document_identification,
    customer_phone, billing_account_id, info_by_phone_lg, info_by_dni_lg``;
    step flags are 0 for a call whose modules have no steps.
    """
    m = module_indicators(modules)
    s = step_indicators(steps, sentinels)
    ms = m.join(s, _KEY, "left")
    per_call = ms.groupBy("ivr_id").agg(
        F.max("_outage").cast("long").alias("masiva_lg"),
        F.min("_doc").alias("_doc"),
        F.min("_phone").alias("customer_phone"),
        F.min("_bill").alias("billing_account_id"),
        F.coalesce(F.max("_by_phone"), F.lit(0)).cast("long").alias("info_by_phone_lg"),
        F.coalesce(F.max("_by_dni"), F.lit(0)).cast("long").alias("info_by_dni_lg"),
    )
    return per_call.select(
        "ivr_id",
        "masiva_lg",
        F.col("_doc.document_type").alias("document_type"),
        F.col("_doc.document_identification").alias("document_identification"),
        "customer_phone",
        "billing_account_id",
        "info_by_phone_lg",
        "info_by_dni_lg",
    )


def outage_flags(modules: DataFrame) -> DataFrame:
    """Per call id of the module log (orphans included): 1 if it visited the outage module."""
    return modules.groupBy("ivr_id").agg(
        F.max(F.coalesce((F.col("module_name") == OUTAGE_MODULE).cast("int"), F.lit(0)))
        .cast("long").alias("masiva_lg")
    )
