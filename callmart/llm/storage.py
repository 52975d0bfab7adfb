"""Row ids and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.operators.ranking import sequence_numbers
from callmart.session import scratch_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts lineage, so that a lost executor costs one read and not the work
    before it, and lets several later steps read one result.  The shuffle files
    behind it are freed at once: otherwise they stay on the executors' disks
    beside those of later steps, until Spark's driver happens to collect garbage.
    """
    path = scratch_path(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(docs: DataFrame, id_col: str, name: str = "_id") -> DataFrame:
    """``docs`` with a unique, non-NULL row id in the order of ``id_col``.

    Usually that is the column itself.  Where it holds NULLs or repeats, rows
    are numbered by it (NULLs first, ties by the other columns), so that equal
    or unnamed rows stay apart.  A column already called ``name`` is replaced.
    """
    n, distinct = docs.agg(F.count(F.lit(1)), F.count_distinct(F.col(id_col))).first()
    if n == distinct:
        return docs.withColumn(name, F.col(id_col).cast("long"))
    plain = [c for c, kind in docs.dtypes if c != id_col and not kind.startswith(("map", "variant"))]
    return sequence_numbers(docs, [id_col, *plain], name)


def keeping_columns(docs: DataFrame, change: Callable[..., DataFrame], *columns: str) -> DataFrame:
    """``change(docs, *columns)`` with the columns of ``docs``, whatever they are called.

    Inside, columns have plain numbered names, so none clashes with those an
    operator adds for itself.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return change(docs.toDF(*names.values()), *(names[c] for c in columns)).select(*names.values()).toDF(*docs.columns)
