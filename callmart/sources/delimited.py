"""Large CSV files, read by many tasks though their texts hold line breaks.

A task that starts in the middle of a file cannot tell whether it starts inside
a quoted text.  Counting quotes can: a first pass counts them in each range of
the file, and a range starts inside a text if an odd number came before.  A
second pass puts lines together into records.  Only the pieces of a record that
runs over the end of a range leave their task, at most two for each range.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {
    "mode": "FAILFAST", "escape": '"', "nullValue": "\u0000", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "maxCharsPerColumn": "-1",
}


def _assembled(header: Sequence[str]):
    """Records of each range; ``starts`` is NULL for whole ones and tells of a piece whether its record starts with it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []
        here, inside, begun = None, False, True  # the range, whether in a quoted text, whether the record began in it
        rows: list[tuple] = []

        def end_of_range() -> None:
            if held:
                rows.append((*here, "\n".join(held), begun))
                held.clear()

        for batch in batches:
            for file, at, starts_inside, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                first = (file, at) != here
                if first:
                    end_of_range()
                    here, inside, begun = (file, at), starts_inside, not starts_inside
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if inside:
                    continue
                record = "\n".join(held).removesuffix("\r")
                held.clear()
                if first and at == 0:
                    found = next(csv.reader([record]), [])
                    if found != list(header):
                        raise ValueError(f"{file} has columns {found}, not {list(header)}")
                elif record or not begun:
                    rows.append((*here, record, None if begun else False))
                begun = True
            yield _rows(rows)
            rows.clear()
        end_of_range()
        yield _rows(rows)
    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "at", "record", "starts"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of CSV files with a header line that names the columns of ``schema``, in its order.

    Text is kept byte for byte; quoted text may hold line breaks and doubled
    quotes.  A malformed row fails the job.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # one short row for each range of a file
    ranges = lines.groupBy("file", "at").agg(F.sum(quotes).alias("quotes")).select(
        "file", "at", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    records = lines.join(F.broadcast(ranges), ["file", "at"]).select("file", "at", "inside", "value").mapInArrow(
        _assembled(schema.names), "file string, at long, record string, starts boolean")
    # the rest of a record comes first in its range, the start of the next one last
    order = Window.partitionBy("file").orderBy("at", "starts")
    pieces = records.where(F.col("starts").isNotNull()).withColumn("number", F.count_if("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("at", "starts", "record"))).alias("p")).select(
        F.array_join(F.col("p.record"), "\n").alias("record"))
    whole = records.where(F.col("starts").isNull()).select("record").unionByName(joined)
    return whole.select(F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), OPTIONS).alias("row")).select("row.*")
