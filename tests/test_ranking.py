import math
import random

from pyspark.sql import functions as F

from callmart.operators.ranking import dense_keys, nearest_rank_quantiles, sequence_numbers


def test_sequence_numbers_are_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randrange(50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = sequence_numbers(df, ["g", "v", "id"], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 2001))
    assert [(r["g"], r["v"], r["id"]) for r in got] == sorted(rows)


def test_dense_keys_skip_nulls_and_follow_binary_order(spark):
    vals = ["b", "a", None, "B", "a", "+34 1", "1 ", "á"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [tuple(r) for r in dense_keys(df, "p", "k").orderBy("k").collect()]
    exp = sorted({v for v in vals if v is not None}, key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(exp, start=1))


def test_nearest_rank_quantiles(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice(["x", "y", "z"]), rnd.choice([None, rnd.randrange(100) / 4]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, id int")
    got = {r["g"]: (r["calls"], r["p50"], r["p90"])
           for r in nearest_rank_quantiles(df, "g", "v", "id", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in "xyz":
        vals = sorted(v for gg, v, _ in rows if gg == g and v is not None)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])
