"""Published tables, and values at the edge of what their columns hold."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callmart import sources
from callmart.functions import conform_decimal, date_id
from callmart.plans import enrolment, publishing
from summary import summary_rows


def test_a_failed_check_leaves_the_table(spark):
    sources.publish_table(spark.range(3), "checked_numbers")

    def refuse(written):
        raise RuntimeError(f"{written.count()} rows")

    with pytest.raises(RuntimeError, match="5 rows"):
        sources.publish_table(spark.range(5), "checked_numbers", refuse)
    assert spark.table("checked_numbers").count() == 3


def test_csv_text_is_kept(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,text\n1,"two\nlines, ""quoted"""\n2, plain \n', encoding="utf-8")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    assert [tuple(r) for r in sources.load(spark, str(tmp_path / "x.csv"), schema, "csv").collect()] == \
        [(1, 'two\nlines, "quoted"'), (2, " plain ")]
    (tmp_path / "y.csv").write_text("id,text\nnone,a\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED"):
        sources.load(spark, str(tmp_path / "y.csv"), schema, "csv").collect()


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    # made-up texts with quotes and line breaks, one longer than several ranges
    texts = [None if i % 11 == 0 else "" if i % 7 == 0 else f'{i} says ""hi""\n\n,"\r\n' * (i % 5) + "x" for i in range(3000)]
    texts[1234] = 'a "long" text\n' * 900
    with open(tmp_path / "big.csv", "w", encoding="utf-8", newline="") as file:
        file.write("id,text\r\n")
        for i, text in enumerate(texts):
            file.write(f"{i}," + ("" if text is None else '"' + text.replace('"', '""') + '"') + ("\r\n" if i % 2 else "\n"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = sources.load(spark, str(tmp_path / "big.csv"), schema, "csv")
        assert dict(map(tuple, rows.collect())) == dict(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_omitted_course_flag_gets_its_default(spark, sf0001, tmp_path):
    for name in ("estudiantes", "pagos", "certificados", "profesores", "bootcamps", "empleados", "cursos"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.drop("requiere_entrega").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert enrolment.column_default(spark, str(tmp_path)).where(~F.col("requiere_entrega")).count() == 64
    enrolment.enrolment_validated_load(spark, str(tmp_path))
    assert spark.table("enrolment_cursos").where(F.col("requiere_entrega").isNull()).count() == 0


def test_both_mart_tables_come_from_one_pass_over_the_steps(spark, sf0001, monkeypatch):
    staged, stage = [], sources.stage_table
    monkeypatch.setattr(sources, "stage_table", lambda df, name: staged.append(df.inputFiles()) or stage(df, name))
    publishing.call_mart_publish(spark, sf0001)
    assert [any("ivr_steps" in file for file in files) for files in staged] == [True, False]
