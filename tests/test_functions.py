import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from callmart import functions as cf


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_date_id_is_utc_whatever_the_session_zone(spark):
    ts = [(dt.datetime(2024, 1, 31, 23, 59, 30, tzinfo=dt.timezone.utc),), (None,)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Madrid", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, ts, "t timestamp", cf.date_id("t")) == [20240131, None]
            assert _one(spark, ts, "t timestamp", cf.utc_hour("t")) == [23, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_vdn_group_rules(spark):
    labels = ["ATC_GENERAL", "TECH_FIBRA", "TECHNICAL_SUPPORT", "ABSORPTION", "ABSORPTION_2",
              "atc_general", " ATC_GENERAL", None, "VENTAS"]
    got = _one(spark, [(x,) for x in labels], "v string", cf.vdn_group("v"))
    assert got == ["FRONT", "TECH", "TECH", "ABSORPTION", "RESTO", "RESTO", "RESTO", "RESTO", "RESTO"]


def test_round_half_away_from_zero(spark):
    got = _one(spark, [(2.5,), (3.5,), (60.4,), (-2.5,), (None,), (float("nan"),)], "d double",
               cf.round_to_long("d"))
    assert got == [3, 4, 60, -3, None, None]


def test_is_known_is_exact_and_never_null(spark):
    vals = ["UNKNOWN", "DESCONOCIDO", None, "", "unknown", "T100"]
    assert _one(spark, [(v,) for v in vals], "v string", cf.is_known("v")) == \
        [False, False, False, True, True, True]


def test_conform_decimal(spark):
    vals = ["1.005", " 12 ", "99999999.99", "100000000", "100000000.00", "1,5", "12.50 €", "", None,
            "-12.50", "0", ".5", "5.", "+7.1", "0.004", "1.0049999"]
    got = _one(spark, [(v,) for v in vals], "v string", cf.conform_decimal("v"))
    assert got == [Decimal("1.01"), Decimal("12.00"), Decimal("99999999.99"), None, None, None, None,
                   None, None, Decimal("-12.50"), Decimal("0.00"), None, None, Decimal("7.10"),
                   Decimal("0.00"), Decimal("1.00")]


def test_conform_date(spark):
    vals = ["2024-02-29", "2024-02-30", "2023-13-01", "15/04/2024", " 2024-01-05 ", None, ""]
    got = _one(spark, [(v,) for v in vals], "v string", cf.conform_date("v"))
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2024, 1, 5), None, None]


def test_clean_integ_column_and_sql_function(spark):
    rows = [(None,), (0,), (-5,)]
    assert _one(spark, rows, "x bigint", cf.clean_integ("x")) == [-999999, 0, -5]
    cf.register_clean_integ(spark, persistent=False)
    assert _one(spark, rows, "x bigint", F.expr("clean_integ(x)")) == [-999999, 0, -5]


def test_id_string_has_no_fraction_or_exponent(spark):
    assert _one(spark, [(1234567890123456789,)], "i bigint", cf.id_string("i")) == ["1234567890123456789"]
    assert _one(spark, [(1667251234.0,)], "d double", cf.id_string("d", floating=True)) == ["1667251234"]
