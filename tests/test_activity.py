"""Callers counted from daily bitmaps."""

import pytest
from pyspark.sql import functions as F

from callmart import sources
from callmart.plans.activity import ACTIVE_CALLERS_SQL, CallerActivity, active_callers
from compare import assert_same


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_days_are_added_without_earlier_calls(spark, request, tmp_path, scale):
    base = request.getfixturevalue(scale)
    calls = sources.read_ivr(spark, base)[0]
    folder = str(tmp_path / "activity")
    activity = CallerActivity(spark, folder)
    late = F.pmod(F.xxhash64("ivr_id"), F.lit(9)) == 0
    month = F.month("start_date")
    for part in (calls.where((month == 2) & ~late), calls.where((month == 1) | (late & (month == 2))), calls.limit(0)):
        activity.add(part)
    for _ in range(2):  # March is still missing, then nothing
        assert_same(active_callers(spark, base, folder), base, ACTIVE_CALLERS_SQL)
