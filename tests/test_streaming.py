"""Streaming upkeep: out-of-order files, repeats and a restart give the batch answer."""

import os
import re

import pytest
from pyspark.sql import functions as F

from callmart import streaming
from summary import summary_rows

LOGS = ("ivr_calls", "ivr_modules", "ivr_steps")


def _chunks(df, n, seed):
    tagged = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n)))
    return [tagged.where(F.col("_chunk") == k).drop("_chunk") for k in range(n)]


def _deliver(frames, folder, name, start, stop):
    for k in range(start, stop):
        frames[k].coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name, f"part{k:02d}"))


def test_days_beside_the_last_day():
    assert streaming._with_neighbours([-1, 20240301, 99991231]) == \
        [-1, 20240229, 20240301, 20240302, 99991230, 99991231]
