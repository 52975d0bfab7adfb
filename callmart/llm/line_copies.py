"""Lines that an earlier document already has, as per-document keep maps.

Menus, licence notes and quotations repeat line by line.  Every line is
reduced to a 128-bit hash of its key.  The hashes are range-partitioned and
sorted by document and position, so that the first document with a line is
the first row of its run, and every later row is a copy.

A line that very many documents carry would be one run for one task.  So the
ranges also cut by a slice of the documents: a run covers one line in one
slice, and only its first document, of at most ``SLICES`` per line, is compared
with those of the other slices.

The result names line ranges to keep, not text: a run-length compressed bitmap
of the lines of each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.storage import keeping_columns, stored, with_row_id

MIN_CHARS = 10
SLICES = 256
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: str) -> Column:
    """The lines of a text; a NULL or empty text has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_key(line: str) -> Column:
    """A line without blanks at its ends, A-Z in lower case."""
    bare = F.btrim(F.col(line), F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)  # without other letters, lower() is the same and faster
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _copies(rows: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """``(_id, pos)`` of every line whose key an earlier ``_id`` has."""
    lines = (rows.select("_id", F.posexplode(text_lines(text_col)).alias("pos", "line"))
             .select("_id", "pos", line_key("line").alias("key")).where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     F.pmod(F.xxhash64("_id"), F.lit(SLICES)).cast("int").alias("slice"), "_id", "pos"))
    # stored, because finding the ranges reads the hashes once more
    run = ["h1", "h2", "slice"]
    ranged = stored(lines, "line-hashes").repartitionByRange(*run).sortWithinPartitions(*run, "_id", "pos")
    first = F.first("_id").over(Window.partitionBy(*run).orderBy("_id", "pos"))
    streamed = ranged.withColumn("first", first)
    across = F.first("_id").over(Window.partitionBy("h1", "h2").orderBy("_id", "pos"))
    leading = streamed.where(F.col("first") == F.col("_id")).select("h1", "h2", "_id", "pos").withColumn("first", across)
    return (streamed.select("_id", "pos", "first").unionByName(leading.select("_id", "pos", "first"))
            .where(F.col("first") < F.col("_id")).select("_id", "pos"))


def _kept_runs(dropped: str, n_lines: str) -> Column:
    """The complement of ascending line numbers, as runs ``(start, length)``."""
    at = F.col(dropped)
    starts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
    after = F.transform(F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != x + 1)), lambda x: x + 1)
    between = F.arrays_zip(F.concat(F.array(F.lit(0)), after).alias("a"), F.concat(starts, F.array(F.col(n_lines).cast("int"))).alias("b"))
    runs = F.transform(between, lambda x: F.struct(x["a"].alias("start"), (x["b"] - x["a"]).alias("length")))
    return F.filter(runs, lambda x: x["length"] > 0)


def _keep_maps(rows: DataFrame, text_col: str, min_chars: int, *others: str) -> DataFrame:
    none = F.array().cast("array<int>")
    dropped = _copies(rows, text_col, min_chars).groupBy("_id").agg(F.sort_array(F.collect_list("pos")).alias("dropped"))
    return (rows.select("_id", *others, F.size(text_lines(text_col)).cast("long").alias("n_lines"))
            .join(dropped, "_id", "left").withColumn("dropped", F.coalesce("dropped", none))
            .select("_id", *others, "n_lines", F.size("dropped").cast("long").alias("n_dropped"),
                    _kept_runs("dropped", "n_lines").alias("keep")))


def kept_text(text_col: str, keep: str) -> Column:
    """The text made of the lines that a keep map names."""
    # the text is split once, as a lambda's argument, and not again for every run
    kept = F.transform(F.array(text_lines(text_col)), lambda lines: F.flatten(
        F.transform(F.col(keep), lambda run: F.slice(lines, run["start"] + 1, run["length"]))))
    return F.array_join(F.get(kept, F.lit(0)), "\n")


def line_keep_maps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Per row of ``docs``: its id, ``n_lines``, ``n_dropped`` and ``keep``, the runs of lines that stay.

    A line goes if the smallest id with an equal key is another one.  Keys
    ignore blanks at the ends of a line and the case of A-Z; keys under
    ``min_chars`` characters always stay, as do repeats inside one document.
    A NULL or empty text has one line, which stays.  Where ids are NULL or
    repeat, rows count as documents of their own in the order of
    ``with_row_id``.  Other columns of ``docs`` take no part.
    """
    rows = with_row_id(docs.select(F.col(id_col).alias("_own"), F.col(text_col).alias("_text")), "_own")
    return _keep_maps(rows, "_text", min_chars, "_own").select(F.col("_own").alias(id_col), "n_lines", "n_dropped", "keep")


def without_copied_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs``, all columns, with the lines taken out that ``line_keep_maps`` drops; untouched texts stay as they are."""
    def change(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        rows = with_row_id(docs, id_col)
        maps = _keep_maps(rows, text_col, min_chars).where("n_dropped > 0").select("_id", "keep")
        text = F.when(F.col("keep").isNull(), F.col(text_col)).otherwise(kept_text(text_col, "keep"))
        return rows.join(maps, "_id", "left").withColumn(text_col, text)

    return keeping_columns(docs, change, id_col, text_col)


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """Each document's lines, how many an earlier document has, and a digest of the text without those."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    maps = line_keep_maps(docs)
    text = F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(kept_text("text", "keep"))
    return docs.join(maps, "doc_id").select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
