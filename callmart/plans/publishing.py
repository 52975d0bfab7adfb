"""Publishing the call mart: both tables together, and a pseudonymised copy of the summary."""

from __future__ import annotations

import hashlib
import os
import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import sources
from callmart.functions import id_string, is_known
from callmart.operators.neighbours import recall_flags
from callmart.plans.mart import detail_with_summary, summary_frame, summary_part
from callmart.schemas import IVR_DETAIL, IVR_SUMMARY
from callmart.session import small_parts

SECRET_VARIABLE = "CALLMART_TOKEN_SECRET"


def publish_mart(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Publish tables ``ivr_detail`` and ``ivr_summary``, or neither.

    Both are written aside first.  Unless the summary has one row per call and
    both hold the same calls, this raises and the published tables stay as they
    were.  Returns ``table_name, rows_published, calls`` for each.
    """
    return _publish_staged({"ivr_detail": sources.stage_table(_typed(detail, IVR_DETAIL), "ivr_detail"),
                            "ivr_summary": sources.stage_table(_typed(summary, IVR_SUMMARY), "ivr_summary")})


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _publish_staged(staged: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    per_call = (
        staged["ivr_detail"][0].groupBy(id_string("calls_ivr_id").alias("ivr_id")).agg(F.count(F.lit(1)).alias("_detail"))
        .join(staged["ivr_summary"][0].groupBy("ivr_id").agg(F.count(F.lit(1)).alias("_summary")), "ivr_id", "full"))
    found = per_call.agg(
        F.count("_detail").alias("detail_calls"), F.count("_summary").alias("summary_calls"),
        F.count_if(F.col("_detail").isNull() | F.col("_summary").isNull()).alias("in_one_only"),
        F.coalesce(F.sum("_detail"), F.lit(0)).alias("detail_rows"),
        F.coalesce(F.sum("_summary"), F.lit(0)).alias("summary_rows")).first()
    if found.summary_rows != found.summary_calls or found.in_one_only:
        raise RuntimeError(f"not published: {found.summary_rows} summary rows for {found.summary_calls} calls, "
                           f"{found.in_one_only} calls in only one of the tables")
    for name, (written, path) in staged.items():
        sources.point_table(name, written, path)
    return staged["ivr_detail"][0].sparkSession.createDataFrame(
        [("ivr_detail", found.detail_rows, found.detail_calls), ("ivr_summary", found.summary_rows, found.summary_calls)],
        "table_name string, rows_published long, calls long")


def call_mart_publish(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the detail and summary tables from the three logs and publish them together.

    The logs are laid out by call once, for both tables.
    """
    logs = sources.read_ivr(spark, base)
    with small_parts(spark):
        rows, path = sources.stage_table(detail_with_summary(*logs, recall_flags(logs[0])), "ivr_detail")
        return _publish_staged({"ivr_detail": (_typed(rows, IVR_DETAIL), path),
                                "ivr_summary": sources.stage_table(summary_part(rows), "ivr_summary")})


def keyed_token(value: str, kind: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hex; sentinels and NULL stay.

    Equal texts of one ``kind`` get equal tokens, others different ones.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(f"{kind}:").cast("binary"), F.col(value).cast("binary"))
    token = F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)
    return F.when(is_known(value), token).otherwise(F.col(value))


def pseudonymised_summary(spark: SparkSession, base: str, secret: str | None = None,
                          table: str = "pseudonymised_summary") -> DataFrame:
    """Publish the per-call summary with tokens for phone numbers, documents and billing accounts.

    Analysts can group, join and count on the tokens but not trace them back.
    The secret comes from the argument or from environment variable
    ``CALLMART_TOKEN_SECRET``; the same secret gives the same tokens in later
    runs.  Without one, a random secret serves this run alone.  The secret is not
    stored with the table, but the plan of the writing job holds a key made
    from it: guard Spark's event logs of this job like the secret itself.
    """
    secret = secret or os.environ.get(SECRET_VARIABLE)
    if not secret:
        warnings.warn(f"{SECRET_VARIABLE} is not set: these tokens will not match those of other runs", stacklevel=2)
        secret = secrets.token_hex(32)
    kinds = {"phone_number": "phone", "customer_phone": "phone", "document_identification": "document",
             "billing_account_id": "account"}
    tokens = {column: keyed_token(column, kind, secret) for column, kind in kinds.items()}
    return sources.publish_table(summary_frame(spark, base).withColumns(tokens), table)
