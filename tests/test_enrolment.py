"""Constraint audits and the validated load on small made-up enrolment rows."""

import collections
import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from callmart import schemas
from callmart.plans import enrolment


def _empty(spark, name):
    return spark.createDataFrame([], schemas.ENROLMENT_RAW[name])


def _tables(spark, **rows):
    return {name: spark.createDataFrame(rows[name], schemas.ENROLMENT_RAW[name]) if name in rows
            else _empty(spark, name) for name in schemas.ENROLMENT_RAW}


def test_validated_load_cascades_and_accounts_for_every_row(spark):
    d = dt.date(2024, 1, 5)
    t = _tables(
        spark,
        # student 1 and payment 1 refer to each other; student 2 has no payment row
        estudiantes=[(1, "Ana", "Ruiz", None, None, "ES", "a@example.com", None, None, None, 1, None),
                     (2, "Luis", "Paz", None, None, "ES", "l@example.com", None, None, None, 99, None),
                     (3, None, "Sol", None, None, "ES", "s@example.com", None, None, None, None, None)],
        pagos=[(1, None, 1, "10.00", "2024-01-05", "MATRICULA", "TARJETA"),
               (2, None, 2, "0", "2024-01-05", "MATRICULA", "TARJETA"),
               (3, None, None, "1.005", "2024-02-30", "MATRICULA", "TARJETA")],
        certificados=[(1, "Cert", 1, None, d, None, "C1"), (2, "Cert", 2, None, d, None, "C2")],
    )
    accepted, rejected, report = enrolment.validate(t)
    assert {r[0] for r in accepted["estudiantes"].collect()} == {1}
    assert {r[0] for r in accepted["pagos"].collect()} == {1}
    assert {r[0] for r in accepted["certificados"].collect()} == {1}
    pago = accepted["pagos"].first()
    assert pago["monto"] == Decimal("10.00") and pago["fecha_pago"] == d
    rep = {(r[0], r[1]): r[2] for r in report.collect()}
    assert len(rep) == 49
    assert rep[("estudiantes", "foreign_key")] == 1 and rep[("estudiantes", "not_null")] == 1
    assert rep[("pagos", "check")] == 1 and rep[("pagos", "type")] == 1
    assert rep[("certificados", "foreign_key")] == 1
    for name, df in t.items():
        n_rej = rejected.where(F.col("table_name") == name).count()
        assert accepted[name].count() + n_rej == df.count()


def test_validated_load_over_the_tables(spark, sf0001):
    tables = enrolment._tables(spark, sf0001)
    accepted, rejected, report = enrolment.validate(tables)
    assert report.count() == 49
    for name, df in tables.items():
        assert accepted[name].count() + rejected.where(F.col("table_name") == name).count() == df.count()


def test_rejected_rows_are_traced_to_the_nearest_fault(spark, sf0001):
    tables = enrolment._tables(spark, sf0001)
    _, rejected, _ = enrolment.validate(tables)
    present = {(name, r[0]) for name, df in tables.items() for r in df.select(enrolment.PK[name]).collect()}
    parents, level = collections.defaultdict(set), {}
    for r in rejected.collect():
        row, node = json.loads(r.row_json), (r.table_name, r.row_id)
        named = {(parent, row[column]) for child, column, parent in schemas.FOREIGN_KEYS if child == r.table_name and row.get(column) is not None}
        parents[node] |= named
        if set(r.reasons) - {"foreign_key"} or named - present:
            level[node] = node
    expected, distance = {}, 0
    while level:
        expected |= {node: (distance, *cause) for node, cause in level.items()}
        distance += 1
        ahead = {node: [level[p] for p in named if p in level] for node, named in parents.items() if node not in expected}
        level = {node: min(causes) for node, causes in ahead.items() if causes}
    assert expected.keys() == parents.keys()
    found = enrolment.enrolment_rejection_causes(spark, sf0001).collect()
    assert len(found) == len(expected) and {(r.table_name, r.row_id): tuple(r)[2:] for r in found} == expected


def test_student_deduplication_keeps_one_row_per_id(spark, sf001):
    raw = enrolment._tables(spark, sf001)["estudiantes"]
    cur = enrolment.student_deduplication(spark, sf001)
    assert cur.count() == cur.select("id_estudiante").distinct().count() == \
        raw.select("id_estudiante").distinct().count()
    # every current row is one of the stored versions
    cols = [c for c in raw.columns]
    assert cur.select(*cols).subtract(raw.select(*cols)).count() == 0
