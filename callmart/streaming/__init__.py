"""Structured Streaming jobs that keep the mart current as call logs arrive.

The three logs arrive as file streams, in any order and batching: modules
and steps may come before their call or long after it, and rows may repeat.
Exact results under such arrival need state that outlives any watermark, and
outputs that can change rows already written (a call's NULL-padded detail row
disappears when its first module arrives; an earlier call's recall flag turns
on when a later call arrives).  So each job is one streaming query whose
``foreachBatch``:

1. adds the batch's rows to state tables in shared storage, all partitioned
   by the UTC start day of the call they belong to; rows of a replayed batch are
   stored again and count once; modules and steps whose call is still unknown
   wait in tables of their own until it arrives;
2. takes the start days the batch can change (days of its calls and of the
   calls that received modules or steps, and for the 24-hour flags the days
   either side of them);
3. recomputes the output for those days only, from those days of the state,
   with the same builders as the batch jobs, and replaces just those day
   partitions of the output (dynamic partition overwrite).

So a batch costs what its days hold, however long the history is.  Only
modules or steps whose call is not in their own batch need more: one scan of
the stored call ids to find the day.

Replaying a batch after a failure repeats steps 1 to 3 with the same result,
so the output is exactly-once; restarting from the checkpoint resumes after
the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callmart import sources
from callmart.functions import date_id
from callmart.operators.flatten import build_detail, distinct_calls
from callmart.operators.indicators import OUTAGE_MODULE
from callmart.operators.neighbours import recall_flags
from callmart.schemas import IVR_CALLS, IVR_MODULES, IVR_STEPS
from callmart.session import reliable_checkpoint, scratch_path

NULL_DAY = -1  # day partition of calls without a start

_TAGS = {"ivr_calls": ("c", IVR_CALLS), "ivr_modules": ("m", IVR_MODULES), "ivr_steps": ("s", IVR_STEPS)}


def log_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet log files in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _tagged_union(streams: Mapping[str, DataFrame]) -> DataFrame:
    """One stream with a source tag and one struct column per log (NULL for the others)."""
    out = None
    for name, df in streams.items():
        tag, _ = _TAGS[name]
        cols = [F.lit(tag).alias("_src")]
        for other, (otag, oschema) in _TAGS.items():
            if other == name:
                cols.append(F.struct(*[F.col(f.name) for f in oschema.fields]).alias(otag))
            else:
                cols.append(F.lit(None).cast(oschema).alias(otag))
        tagged = df.select(*cols)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _day(ts: str = "start_date") -> F.Column:
    return F.coalesce(date_id(ts), F.lit(NULL_DAY).cast("long"))


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(batch.where(F.col("_src") == tag).select(f"{tag}.*") for tag, _ in _TAGS.values())


def _with_neighbours(days: list[int]) -> list[int]:
    """``days`` and the calendar days either side of each."""
    near = set(days)
    for day_id in near - {NULL_DAY}:
        day = dt.date(day_id // 10000, day_id // 100 % 100, day_id % 100).toordinal()
        near |= {int(dt.date.fromordinal(d).strftime("%Y%m%d")) for d in (day - 1, day + 1)
                 if 1 <= d <= dt.date.max.toordinal()}
    return sorted(near)


def _replace_days(result: DataFrame, out: str) -> None:
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_day").parquet(out))


_OUTPUTS: dict[str,] = {
}


def read_output(spark: SparkSession, work: str) -> DataFrame:
    """The maintained output of a job, without its partition column."""
    return spark.read.parquet(f"{work}/output").drop("_day")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the maintained outputs hold once every row has arrived.

CALLS_PER_HOUR_SQL = """
WITH c AS (SELECT DISTINCT * FROM ivr_calls)
SELECT to_timestamp(floor(epoch(start_date) / 3600) * 3600) AS window_start, count(*) AS calls,
       count(DISTINCT phone_number) AS callers
FROM c WHERE start_date IS NOT NULL GROUP BY 1"""

OUTAGE_CALLS_15MIN_SQL = """
WITH c AS (SELECT DISTINCT * FROM ivr_calls)
SELECT to_timestamp(floor(epoch(start_date) / 900) * 900) AS window_start, count(*) AS calls,
       count(*) FILTER (WHERE ivr_id IN (SELECT ivr_id FROM ivr_modules WHERE module_name = 'AVERIA_MASIVA'))
         AS outage_calls
FROM c WHERE start_date IS NOT NULL GROUP BY 1"""
