"""Keys of each delivery against maintained counts."""

import pytest
from pyspark.sql import functions as F

from callmart.plans.key_counts import DELIVERED_KEY_AUDIT_SQL, KeyCounts, delivered_key_audit
from compare import assert_same


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_months_are_checked_against_earlier_ones(spark, request, tmp_path, scale):
    base = request.getfixturevalue(scale)
    early = str(tmp_path / "early")
    certificates = spark.read.parquet(f"{base}/certificados.parquet")
    middle = certificates.agg(F.median(F.year("fecha_emision"))).first()[0]
    certificates.where(F.col("fecha_emision").isNull() | (F.year("fecha_emision") < middle)).write.parquet(f"{early}/certificados.parquet")
    folder = str(tmp_path / "counts")
    first = set(map(tuple, delivered_key_audit(spark, early, folder).collect()))
    for _ in range(2):  # the second run finds nothing new
        found = delivered_key_audit(spark, base, folder)
        assert_same(found, base, DELIVERED_KEY_AUDIT_SQL)
        assert first < set(map(tuple, found.collect()))


def test_a_delivery_given_again_changes_nothing(spark, tmp_path):
    keys = KeyCounts(spark, str(tmp_path), ["code"])
    one = spark.createDataFrame([(1, "a"), (1, None), (1, None)], "delivery_id long, code string")
    for rows in (one, one, one.limit(0), spark.createDataFrame([(2, None)], one.schema)):
        keys.add(rows)
        assert keys.collisions().isEmpty()
    keys.add(spark.createDataFrame([(3, "a"), (3, "b"), (4, "b"), (4, "c"), (4, "c")], one.schema))
    assert sorted(map(tuple, keys.collisions().collect())) == [(3, "code", "a", 1, 1), (4, "code", "b", 1, 1), (4, "code", "c", 0, 2)]
