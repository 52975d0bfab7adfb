"""Loading, writing and maintaining tables through the catalog."""

import datetime as dt

from pyspark.sql import functions as F

from callmart import schemas, sources


def test_csv_and_parquet_load_with_declared_schema(spark, sf0001, tmp_path):
    calls = sources.read_table(spark, sf0001, "ivr_calls", schemas.IVR_CALLS)
    out = str(tmp_path / "calls_csv")
    calls.write.option("header", "true").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out)
    back = sources.load(spark, out, schemas.IVR_CALLS, "csv")
    assert back.schema == calls.schema
    assert back.exceptAll(calls).count() == 0 and calls.exceptAll(back).count() == 0


def test_create_append_truncate_refresh_rename(spark):
    s = schemas.IVR_MODULES
    sources.create_table(spark, "t_modules", s, replace=True)
    rows = spark.createDataFrame([(1, 1, "WELCOME", 5, "OK")], s)
    sources.append_by_position(rows, "t_modules")
    sources.append_by_name(spark.createDataFrame([(2, 1)], "a long, b long"), "t_modules",
                           ["ivr_id", "module_sequece"])
    got = sorted(tuple(r) for r in spark.table("t_modules").collect())
    assert got == [(1, 1, "WELCOME", 5, "OK"), (2, 1, None, None, None)]
    sources.truncate(spark, "t_modules")
    assert spark.table("t_modules").count() == 0
    assert spark.table("t_modules").schema == s
    sources.refresh(rows, "t_modules")
    sources.refresh(rows, "t_modules")
    assert spark.table("t_modules").count() == 1
    renamed = sources.rename_column(spark, "t_modules", "module_name", "name", "t_modules_renamed")
    assert "name" in renamed.columns and renamed.count() == 1


def test_write_table_overwrites(spark):
    df = spark.range(3).withColumn("t", F.lit(dt.datetime(2024, 1, 1)))
    sources.write_table(df, "t_overwrite")
    assert sources.write_table(df, "t_overwrite").count() == 3
