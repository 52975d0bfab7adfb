import random

from pyspark.sql import functions as F

from callmart.operators.components import SHARES, _arcs, _labels_of_labels, connected_components


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 400))
    edges = [(rnd.choice(nodes), rnd.choice(["k", "j"]), str(rnd.randrange(150))) for _ in range(300)]
    # a long chain, to exercise pointer jumping
    edges += [(n, "chain", str(n // 2)) for n in range(1000, 1200)] + [(n, "chain", str((n + 1) // 2)) for n in range(1000, 1200)]
    nodes += list(range(1000, 1200))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, a, b in edges:
        if (a, b) in first:
            x, y = find(first[(a, b)]), find(n)
            if x != y:
                parent[max(x, y)] = min(x, y)
        else:
            first[(a, b)] = n
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    exp = {n: min(g) for g in groups.values() for n in g}
    nd = spark.createDataFrame([(n,) for n in nodes], "id long")
    ed = spark.createDataFrame(edges, "id long, a string, b string")
    got = {r[0]: r[1] for r in connected_components(nd, ed, "id", ["a", "b"]).collect()}
    assert got == exp


def test_hot_key_and_isolated_nodes(spark):
    # a third of the nodes share one key; the rest pair up; some nodes have no key at all
    hot = [(n, "k", "hot") for n in range(1, 301)]
    pairs = [(n, "p", str(n // 2)) for n in range(301, 901)]
    nodes = list(range(1, 1001))
    nd = spark.createDataFrame([(n,) for n in nodes], "id long")
    ed = spark.createDataFrame(hot + pairs, "id long, a string, b string")
    got = {r[0]: r[1] for r in connected_components(nd, ed, "id", ["a", "b"]).collect()}
    exp = {n: 1 for n in range(1, 301)}
    exp.update({n: n - (n % 2) if n > 301 else n for n in range(301, 901)})
    exp.update({n: n for n in range(901, 1001)})
    assert got == exp


def test_no_node_holds_all_arcs_of_a_key(spark):
    count = 20_000
    edges = spark.range(count).select("id", F.lit("hot").alias("key"))
    degrees = _arcs(edges, "id", ["key"]).groupBy("_d").count()
    most, arcs = degrees.agg(F.max("count"), F.sum("count")).first()
    assert most < SHARES + 3 * count / SHARES and arcs == count - 1


def test_labels_do_not_pass_through_the_driver(spark):
    step = spark.range(100).select("id", (F.col("id") % 7).alias("_l"))
    assert "Broadcast" not in _labels_of_labels(step, "id")._jdf.queryExecution().executedPlan().toString()
