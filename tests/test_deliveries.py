"""Jobs that take in deliveries: exactly once, in versions, and with keys that stay."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from callmart.plans import deliveries
from compare import assert_same
from summary import summary_rows

LOGS = ("ivr_calls", "ivr_modules", "ivr_steps")


def until(spark, base, folder, last):
    """A copy of the logs in which only the deliveries up to ``last`` have happened."""
    for name in LOGS:
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    given = spark.read.parquet(f"{base}/ivr_deliveries.parquet")
    given.where(F.col("delivered_at") < last).coalesce(1).write.parquet(f"{folder}/ivr_deliveries.parquet")
    return folder


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_keys_stay_when_numbers_arrive(spark, request, tmp_path, scale):
    base = request.getfixturevalue(scale)
    folder = str(tmp_path / "keys")
    early = until(spark, base, str(tmp_path / "early"), "2024-02-15")
    first = set(map(tuple, deliveries.caller_key_registry(spark, early, folder).collect()))
    for _ in range(2):
        every = deliveries.caller_key_registry(spark, base, folder)
        assert_same(every, base, deliveries.CALLER_KEY_REGISTRY_SQL)
        assert first < set(map(tuple, every.collect()))
