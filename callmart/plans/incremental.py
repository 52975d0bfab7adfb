"""Incremental upkeep of the per-call summary as daily call logs arrive.

Each day's delivery (calls that started that UTC day, with their modules and
steps; possibly rows of calls already seen) is applied as one batch.  The
summary is stored partitioned by UTC start day, so upserting by call id means
replacing the day partitions a batch can change: the days of its calls, the
days either side of them (24-hour flags of earlier and later calls), and the
days of calls that received modules or steps.  The logs themselves are kept in
shared storage, so any batch can be applied again - after a restart, or twice -
without changing the result, and batches may come in any order.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from callmart.streaming import LogState, apply_batch, read_output


class SummaryUpserter:
    """Keeps ``<work>/output``, shown as ``table``, equal to the summary of every batch applied so far."""

    def __init__(self, spark: SparkSession, work: str, table: str = "ivr_summary"):
        self.spark = spark
        self.work = work.rstrip("/")
        self.name = table
        self.state = LogState(spark, f"{self.work}/state")

    def apply(self, calls: DataFrame, modules: DataFrame, steps: DataFrame) -> list[int]:
        """Upsert one delivery; returns the UTC days (YYYYMMDD, -1 for no start) rewritten."""
        return apply_batch(self.state, "summary", calls, modules, steps, f"{self.work}/output", self.name)

    def catch_up(self, deliveries: Iterable[tuple[DataFrame, DataFrame, DataFrame]], at_once: int = 8) -> None:
        """Upsert waiting deliveries, each by itself, ``at_once`` at a time.

        A small delivery leaves most of a cluster idle while it is planned, so
        others run beside it; those that touch the same days wait for each other.
        """
        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(lambda logs: self.apply(*logs), deliveries))

    def table(self) -> DataFrame:
        """The maintained summary: one row per call, the 20 summary columns."""
        return read_output(self.spark, self.work)
