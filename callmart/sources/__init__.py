"""Reading sources with declared schemas, and writing and maintaining tables.

Sources are files (Parquet or CSV) read with an explicit schema, never
inferred.  Tables are written through the session catalog, so their location
is the cluster's warehouse; overwrites replace the whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import schemas
from callmart.sources.delimited import read_csv


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, path: str, schema: T.StructType | None = None,
         fmt: str = "parquet") -> DataFrame:
    """Read files at ``path`` with a declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV files need a header line; their
    timestamps are read as UTC instants in ISO form, and text is kept byte for
    byte (no trimming); quoted text may hold line breaks and doubled quotes.
    Large files are read by many tasks.  A malformed row fails the load.
    """
    if fmt == "csv" and schema is not None:
        return read_csv(spark, path, schema)
    if fmt != "parquet":
        raise ValueError(f"unsupported source format {fmt!r}, or CSV without a schema")
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a folder of Parquet tables, projected to ``schema`` when given."""
    return load(spark, table_path(base, name), schema)


def read_ivr(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three IVR logs (calls, modules, steps) with their declared schemas."""
    return (
        read_table(spark, base, "ivr_calls", schemas.IVR_CALLS),
        read_table(spark, base, "ivr_modules", schemas.IVR_MODULES),
        read_table(spark, base, "ivr_steps", schemas.IVR_STEPS),
    )


def read_enrolment(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The seven enrolment tables as exported (payments with raw text amounts and dates)."""
    return {name: read_table(spark, base, name, schema)
            for name, schema in schemas.ENROLMENT_RAW.items()}


# ---------------------------------------------------------------- table maintenance

def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 replace: bool = False) -> None:
    """Create an empty Parquet table with ``schema`` in the session catalog."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source="parquet", schema=schema)


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the table as written.

    A rerun replaces the contents rather than appending a second copy.  ``df``
    must not read the table it replaces.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def stage_table(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a folder of its own, for table ``name``; returns the rows as written, and the folder."""
    spark = df.sparkSession
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_published/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path), path


def _kind(spark: SparkSession, name: str) -> str | None:
    """``VIEW``, ``EXTERNAL``, ``MANAGED``, or None if nothing has that name."""
    return spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None


def show_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace view ``name``; a table of that name makes way."""
    if _kind(spark, name) not in (None, "VIEW"):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def point_table(name: str, written: DataFrame, path: str) -> None:
    """Make table ``name`` read the staged folder ``path`` from now on.

    A table published before with the same columns only changes its location,
    so readers find it at every moment.
    """
    spark = written.sparkSession
    kind = _kind(spark, name)
    if kind == "EXTERNAL" and spark.table(name).schema == written.schema \
            and not any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    if kind:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=written.schema)


def publish_table(df: DataFrame, name: str, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write ``df`` to a folder of its own, check it there, then point table ``name`` at it.

    If ``check`` raises, the table keeps its old contents.  The returned frame
    reads the new folder, so it stays good when the table is published again.
    """
    written, path = stage_table(df, name)
    if check:
        check(written)
    point_table(name, written, path)
    return written


def append_by_name(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> None:
    """Append rows into the listed columns of an existing table; others get NULL."""
    spark = df.sparkSession
    target = spark.table(name).schema
    if columns is not None:
        df = df.toDF(*columns)
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    df.select(*cols).write.insertInto(name)


def append_by_position(df: DataFrame, name: str) -> None:
    """Append rows to a table matching columns by position, as ``INSERT INTO t SELECT``."""
    df.write.insertInto(name)


def truncate(spark: SparkSession, name: str) -> None:
    """Delete every row of a table and keep its schema."""
    spark.sql(f"TRUNCATE TABLE {name}")


def refresh(df: DataFrame, name: str) -> None:
    """Replace the rows of an existing table by ``df``, keeping the table's schema."""
    df.write.insertInto(name, overwrite=True)


def rename_column(spark: SparkSession, name: str, old: str, new: str, new_name: str) -> DataFrame:
    """Rename a column of a filled table by rewriting it as table ``new_name``.

    Parquet tables cannot rename columns in place, and rewriting the table that
    is being read is unsafe, so the renamed copy goes to a new table.
    """
    renamed = spark.table(name).withColumnRenamed(old, new)
    return write_table(renamed, new_name)
