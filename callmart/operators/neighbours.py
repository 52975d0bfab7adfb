"""Ordered neighbours within a key, and the flags, gaps and chains built on them.

The question "is there another call from the same number within 24 hours?"
is a self-join on a time range, quadratic in the calls of a busy number.  Only
the nearest neighbours in (time, id) order matter, so a sorted window answers
it in one pass.  A plain window partitioned by the number would still put a
hot number - one caller can hold a large share of all calls - into a single
task, so the window is partitioned by (number, time bucket).  The first and
last row of each bucket take their outside neighbour from a second window
over just those edge rows, partitioned by number: at most two rows per
non-empty bucket, so it grows with the time span, not with the calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.functions import MICROS_PER_HOUR, epoch_micros

DAY_MICROS = 24 * MICROS_PER_HOUR

# Width of the time buckets that split each key's window partitions.
DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def ordered_neighbours(df: DataFrame, key: str, t: str, order_id: str,
                       bucket_micros: int = DEFAULT_BUCKET_MICROS, deduplicate: bool = False) -> DataFrame:
    """Add the previous and next row of the same ``key`` in (``t``, ``order_id``) order.

    ``t`` is a non-NULL long (for instance epoch microseconds) and ``order_id``
    a unique, non-NULL tiebreaker.  Adds ``prev_t``, ``prev_id``, ``next_t``
    and ``next_id`` (NULL at either end of a key's sequence).  With
    ``deduplicate``, exact repeated rows are dropped inside the same layout.

    Plan: one exchange on (key, bucket) and a window inside each bucket.  The
    rows that lack a neighbour inside their bucket - the first and last of
    each bucket, at most two per bucket - take it from a second window over
    those edge rows alone, partitioned by key, and rejoin by union.
    """
    b = "_bucket"
    d = df.withColumn(b, F.floor(F.col(t) / F.lit(bucket_micros)).cast("long")).repartition(key, b)
    if deduplicate:
        d = d.distinct()
    me = F.struct(F.col(t).alias("t"), F.col(order_id).alias("id"))
    w = Window.partitionBy(key, b).orderBy(t, order_id)
    d = d.withColumn("_prev", F.lag(me).over(w)).withColumn("_next", F.lead(me).over(w))
    inner = d.where(F.col("_prev").isNotNull() & F.col("_next").isNotNull())
    edge = d.where(F.col("_prev").isNull() | F.col("_next").isNull())
    wk = Window.partitionBy(key).orderBy(t, order_id)
    edge = (
        edge.withColumn("_prev", F.coalesce(F.col("_prev"), F.lag(me).over(wk)))
        .withColumn("_next", F.coalesce(F.col("_next"), F.lead(me).over(wk)))
    )
    return (
        inner.unionByName(edge)
        .withColumn("prev_t", F.col("_prev.t"))
        .withColumn("prev_id", F.col("_prev.id"))
        .withColumn("next_t", F.col("_next.t"))
        .withColumn("next_id", F.col("_next.id"))
        .drop("_prev", "_next", b)
    )


def _timed_calls(calls: DataFrame, phone: str, start: str, call_id: str,
                 ignore: tuple[str, ...] = ()) -> DataFrame:
    """Calls that can match another: non-NULL number and start, not an ignored number."""
    keep = F.col(phone).isNotNull() & F.col(start).isNotNull()
    if ignore:
        keep = keep & ~F.col(phone).isin(*ignore)
    return calls.where(keep).select(
        F.col(call_id).alias("_id"), F.col(phone).alias("_key"), epoch_micros(start).alias("_t"),
    )


def recall_flags(calls: DataFrame, hours: int = 24, recall: str = "documented",
                 phone: str = "phone_number", start: str = "start_date", call_id: str = "ivr_id",
                 ignore_phones: tuple[str, ...] = (),
                 bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Repeat-call flags per call: ``(call_id, repeated_phone_24H, cause_recall_phone_24H)``.

    ``calls`` may repeat a call only as exact copies.  Two calls match when their ids differ
    and their numbers are equal (exact text); bounds are inclusive and times
    compare as elapsed microseconds.  ``repeated_phone_24H`` looks back
    ``[t - h, t]`` and ``cause_recall_phone_24H`` forward ``[t, t + h]``.  With
    ``recall="as_written"`` both columns look forward, as the original warehouse
    script does.  Calls with a NULL number or start, or an ignored number, get 0.
    """
    if recall not in ("documented", "as_written"):
        raise ValueError("recall must be 'documented' or 'as_written'")
    h = hours * MICROS_PER_HOUR
    timed = _timed_calls(calls, phone, start, call_id, ignore_phones)
    n = ordered_neighbours(timed, "_key", "_t", "_id", bucket_micros, deduplicate=True)
    t, pt, nt = F.col("_t"), F.col("prev_t"), F.col("next_t")
    back = F.coalesce((t - pt <= h) | (nt == t), F.lit(False))
    forward = F.coalesce((nt - t <= h) | (pt == t), F.lit(False))
    if recall == "as_written":
        back = forward
    flagged = n.select(
        F.col("_id").alias(call_id),
        back.cast("long").alias("repeated_phone_24H"),
        forward.cast("long").alias("cause_recall_phone_24H"),
    )
    untimed = F.col(phone).isNull() | F.col(start).isNull()
    if ignore_phones:
        untimed = untimed | F.col(phone).isin(*ignore_phones)
    rest = calls.where(untimed).select(call_id).distinct().select(
        call_id,
        F.lit(0).cast("long").alias("repeated_phone_24H"),
        F.lit(0).cast("long").alias("cause_recall_phone_24H"),
    )
    return flagged.unionByName(rest)


def previous_in_sequence(calls: DataFrame, phone: str = "phone_number", start: str = "start_date",
                         call_id: str = "ivr_id",
                         bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """For calls with a number and a start: the same number's previous call and the gap.

    Returns ``(call_id, phone, previous_<call_id>, gap_seconds)``; the gap is
    in seconds with microsecond precision, NULL for a number's first call.
    """
    timed = _timed_calls(calls, phone, start, call_id)
    n = ordered_neighbours(timed, "_key", "_t", "_id", bucket_micros, deduplicate=True)
    return n.select(
        F.col("_id").alias(call_id),
        F.col("_key").alias(phone),
        F.col("prev_id").alias(f"previous_{call_id}"),
        ((F.col("_t") - F.col("prev_t")) / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


def chains(calls: DataFrame, hours: int = 24, phone: str = "phone_number",
           start: str = "start_date", call_id: str = "ivr_id",
           bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Group each number's calls into chains of calls at most ``hours`` apart.

    A chain starts at a number's first call and wherever a call starts more
    than ``hours`` (elapsed) after the previous one.  Returns one row per chain:
    ``(phone, first_<call_id>, chain_start, chain_end, calls)``.

    Each call finds its chain's first call without a per-number window: inside
    a (number, bucket) partition a running ``last`` over chain starts; across
    buckets the same running ``last`` over one summary row per bucket.
    """
    h = hours * MICROS_PER_HOUR
    timed = _timed_calls(calls, phone, start, call_id)
    n = ordered_neighbours(timed, "_key", "_t", "_id", bucket_micros, deduplicate=True)
    starts_chain = F.col("prev_t").isNull() | (F.col("_t") - F.col("prev_t") > h)
    n = n.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)).cast("long"))
    n = n.withColumn("_head", F.when(starts_chain, F.struct(F.col("_t").alias("t"), F.col("_id").alias("id"))))
    w = Window.partitionBy("_key", "_b").orderBy("_t", "_id").rowsBetween(Window.unboundedPreceding, 0)
    n = n.withColumn("_in_head", F.last("_head", ignorenulls=True).over(w))
    # Last chain head of each bucket, carried forward to later buckets.
    heads = n.groupBy("_key", "_b").agg(F.max("_head").alias("_bucket_head"))
    wb = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select("_key", "_b", F.last("_bucket_head", ignorenulls=True).over(wb).alias("_carried"))
    n = n.join(heads, ["_key", "_b"], "left")
    head = F.coalesce(F.col("_in_head"), F.col("_carried"))
    return (
        n.groupBy(F.col("_key").alias(phone), head["id"].alias(f"first_{call_id}"))
        .agg(
            F.timestamp_micros(F.min("_t")).alias("chain_start"),
            F.timestamp_micros(F.max("_t")).alias("chain_end"),
            F.count(F.lit(1)).alias("calls"),
        )
    )


def latest_before(events: DataFrame, versions: DataFrame, key: str, t: str, value: str,
                  bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Add to each event the ``value`` of its key's latest version at or before ``t`` (NULL if there is none).

    ``versions`` holds ``key``, ``t`` and ``value``, with one row per key and
    instant.  ``t`` is a non-NULL long.  Events with a NULL key are left out.

    Events and versions are laid in one order inside (key, bucket) partitions,
    and each bucket takes over the last version of the earlier ones from a
    table with one row per bucket, so a busy key is dealt to many tasks.
    """
    version = F.struct(F.col(t).alias("t"), F.col(value).alias("value"))
    rows = (events.where(F.col(key).isNotNull()).withColumns({"_event": F.lit(True), "_version": F.lit(None)})
            .unionByName(versions.select(key, t, version.alias("_version")), allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col(t) / F.lit(bucket_micros))))
    inside = Window.partitionBy(key, "_bucket").orderBy(t).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(key, "_bucket").agg(F.max("_version").alias("_last"))
               .select(key, "_bucket", F.max("_last").over(earlier).alias("_carried")))
    return (rows.withColumn("_version", F.max("_version").over(inside)).where("_event").join(carried, [key, "_bucket"])
            .withColumn(value, F.coalesce("_version", "_carried")["value"]).drop("_event", "_version", "_bucket", "_carried"))
