"""Dense global numbering and exact rank statistics without a single-task window.

A window with no partition (``row_number().over(Window.orderBy(...))``) sends
every row to one task.  Here rows are range-partitioned and sorted, each row
takes its position inside its partition, and the positions are shifted by the
running total of the partition sizes - a table with one row per partition,
which is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.session import reliable_checkpoint

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sequence_numbers(df: DataFrame, order_by: Sequence[str | Column], name: str = "seq",
                     start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, with no gaps.

    ``order_by`` should make the order total (add a unique tiebreaker), so that
    equal keys cannot pile up in one range partition and the numbering is
    repeatable.  The sorted, tagged rows are checkpointed once so that both
    uses below see the same partitioning.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = reliable_checkpoint(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return numbered.withColumn(name, F.col("_offset") + pos + F.lit(start)).drop("_mid", "_part", "_offset")


def dense_keys(values: DataFrame, column: str, key_name: str, start: int = 1) -> DataFrame:
    """Surrogate keys ``start..N`` for the distinct non-NULL values of ``column``.

    Keys follow ascending binary order of the value, with no gaps.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return sequence_numbers(distinct, [column], key_name, start).select(key_name, column)


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, tiebreak: str,
                           quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``group``.

    For ``q`` and a group of ``n`` non-NULL values, the result is the ``ceil(q n)``-th
    smallest value: the smallest value with at least ``q`` of the group at or
    below it.  Returns ``group, calls`` and one column per entry of ``quantiles``.
    ``tiebreak`` is a unique column that makes the global order total.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, value, tiebreak)
    ranked = sequence_numbers(rows, [group, value, tiebreak], "_pos")
    stats = ranked.groupBy(group).agg(F.min("_pos").alias("_base"), F.count(F.lit(1)).alias("calls"))
    # The wanted places in the overall order: positions are unique, so no group is gathered in one task.
    places = [F.struct(F.lit(name).alias("_name"), (F.col("_base") - 1 + F.ceil(F.lit(q) * F.col("calls"))).cast("long").alias("_pos"))
              for name, q in quantiles.items()]
    wanted = stats.select(F.col(group).alias("_group"), "calls", F.explode(F.array(*places)).alias("_at")) \
        .select("_group", "calls", "_at.*")
    return wanted.join(ranked.select("_pos", value), "_pos").groupBy(F.col("_group").alias(group), "calls").agg(
        *[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in quantiles])
