"""Key and unique rules checked as rows are delivered, against counts of all earlier deliveries.

For every value of a key or unique column a small table keeps how many rows
each delivery brought.  A new delivery looks up only its own values there, so
earlier rows are neither read nor grouped again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import schemas, sources
from callmart.session import reliable_checkpoint
from callmart.sources.ledger import BatchTable, state_folder

_L, _S = T.LongType(), T.StringType()
COUNTS = T.StructType([T.StructField("delivery_id", _L), T.StructField("column_name", _S), T.StructField("value", _S),
                       T.StructField("rows_before", _L), T.StructField("rows_delivered", _L)])


class KeyCounts:
    """Rows per value of the ``columns`` that must not repeat, kept below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        self.columns = list(columns)
        self.counts = BatchTable(spark, folder, COUNTS, T.StructType([T.StructField("delivery_id", _L)]))

    def add(self, rows: DataFrame) -> None:
        """Take in the deliveries of ``rows`` (by ``delivery_id``) that were not taken in before.

        Several at once count in the order of their ids, after all that came in earlier runs.
        """
        waiting = rows.join(self.counts.ledger().distinct(), "delivery_id", "left_anti")
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in self.columns])
        fresh = reliable_checkpoint(waiting.select("delivery_id", F.inline(values)).groupBy("delivery_id", "column_name", "value")
                                    .agg(F.count(F.lit(1)).alias("rows_delivered")))
        if fresh.isEmpty():
            return
        key = ["column_name", "value"]
        known = (self.counts.read().join(fresh.select(*key), key, "left_semi").groupBy(*key)
                 .agg(F.sum("rows_delivered").alias("_known")))
        earlier = Window.partitionBy(*key).orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce("_known", F.lit(0)) + F.coalesce(F.sum("rows_delivered").over(earlier), F.lit(0))
        # NULL stands for no value: it is noted, so that its delivery is known, but collides with nothing
        counted = fresh.join(known, key, "left").withColumn("rows_before", F.when(F.col("value").isNull(), 0).otherwise(before))
        self.counts.insert(counted.select(*COUNTS.names), lambda written: written.select("delivery_id").distinct())

    def collisions(self) -> DataFrame:
        """Values that a delivery brought although an earlier one, or another row of its own, has them."""
        return self.counts.read().where(F.col("value").isNotNull() & (F.col("rows_before") + F.col("rows_delivered") > 1))


def delivered_key_audit(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Certificate ids and validation codes that repeat, found in the month whose certificates bring them.

    The certificates issued in one month are one delivery (``delivery_id`` as
    YYYYMM, 0 for those without a date).  A later run reads only new months;
    exact repeated rows count, as in the audit of the whole table.
    """
    columns = [schemas.PRIMARY_KEYS["certificados"], *schemas.UNIQUE["certificados"]]
    month = F.year("fecha_emision") * 100 + F.month("fecha_emision")
    certificates = sources.read_table(spark, base, "certificados", schemas.CERTIFICADOS)
    audit = KeyCounts(spark, folder or state_folder(spark, "delivered_key_audit", base), columns)
    audit.add(certificates.select(F.coalesce(month, F.lit(0)).cast("long").alias("delivery_id"), *columns))
    return audit.collisions()


# ---------------------------------------------------------------- reference SQL (DuckDB)

DELIVERED_KEY_AUDIT_SQL = """
WITH d AS (SELECT coalesce(year(fecha_emision) * 100 + month(fecha_emision), 0) AS delivery_id, * FROM certificados),
v AS (SELECT delivery_id, 'id_certificado' AS column_name, CAST(id_certificado AS VARCHAR) AS value FROM d
      UNION ALL SELECT delivery_id, 'codigo_validacion', codigo_validacion FROM d),
n AS (SELECT delivery_id, column_name, value, count(*) AS rows_delivered FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT delivery_id, column_name, value,
       CAST(coalesce((SELECT sum(o.rows_delivered) FROM n o WHERE o.column_name = n.column_name AND o.value = n.value
                      AND o.delivery_id < n.delivery_id), 0) AS BIGINT) AS rows_before, rows_delivered
FROM n WHERE rows_before + rows_delivered > 1"""
