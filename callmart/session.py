"""Session construction and the shared storage locations jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "callmart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the mart: UTC clock, adaptive execution, no web UI.

    On a cluster, leave ``master`` unset so that the launcher decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the running context (``SparkContext.setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting.  Only when neither is set (a bare local
    session, as in tests) does this fall back to a folder under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/callmart/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read twice and must not be recomputed differently (for
    example positions that depend on partitioning), and in iterative jobs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_parts(spark: SparkSession) -> Iterator[None]:
    """Deal shuffled rows to parts that a task can sort in memory, however large the tables are.

    Adaptive execution joins small parts but never splits one by itself, so a
    fixed number of them would grow with the input until every sort spills.
    Build and run the frames inside; the session's own settings come back after.
    """
    wanted = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
