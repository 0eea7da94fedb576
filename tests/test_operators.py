import math
import random

import pytest
from pyspark.sql import functions as F
from montelake.operators.joins import bounded_broadcast, join_lookup
from montelake.operators.quantiles import nearest_rank_quantiles
from montelake.operators.rows import derive, keep_rows, keep_rows_python, sample_rows


def test_filter_pushes_down(spark, sf001):
    df = keep_rows(spark.read.parquet(f"{sf001}/orders.parquet"), F.col("o_totalprice") > 250000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_totalprice), GreaterThan(o_totalprice,250000.0)]" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_python_predicate_matches_column_predicate(spark):
    rows = [(0.1, 0.1), (0.9, 0.9), (None, 0.2), (1.0, 0.0), (-0.5, 0.5)]
    df = spark.createDataFrame(rows, "x double, y double")

    def inside(x, y):
        if x is None or y is None:
            return None
        return x * x + y * y < 1

    got = sorted(map(tuple, keep_rows_python(df, inside, ["x", "y"]).collect()))
    assert got == [(-0.5, 0.5), (0.1, 0.1)]
    plan = keep_rows_python(df, inside, ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan or "BatchEvalPython" in plan


def test_vectorized_python_predicate(spark):
    df = spark.createDataFrame([(0.1, 0.1), (0.9, 0.9)], "x double, y double")
    got = keep_rows_python(df, lambda x, y: x * x + y * y < 1, ["x", "y"], vectorized=True).collect()
    assert [tuple(r) for r in got] == [(0.1, 0.1)]


def test_derive_replaces_in_place_and_appends(spark):
    df = spark.createDataFrame([(1, " A ")], "id long, Worker string")
    out = derive(df, {"worker": F.lower(F.trim("Worker")), "two": F.col("id") * 2})
    assert out.columns == ["id", "worker", "two"]
    assert tuple(out.first()) == (1, "a", 2)


def test_keyed_sample_laws(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k").union(spark.createDataFrame([(None,)], "k long"))
    assert sample_rows(df, 0.0, key="k").count() == 0
    assert sample_rows(df, 1.0, key="k").count() == 20000
    small = {r.k for r in sample_rows(df, 0.05, key="k").collect()}
    large = {r.k for r in sample_rows(df.repartition(7), 0.2, key="k").collect()}
    assert small <= large
    assert abs(len(large) / 20000 - 0.2) < 0.02
    again = {r.k for r in sample_rows(df.repartition(3), 0.05, key="k").collect()}
    assert again == small
    with pytest.raises(ValueError):
        sample_rows(df, 1.5, key="k")


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_nearest_rank_quantiles_are_exact(spark, accuracy):
    rng = random.Random(11)
    rows = [("big", float(rng.randint(0, 300))) for _ in range(5000)]
    rows += [("small", v) for v in (3.0, 1.0, 2.0)] + [("one", 9.5)] + [("ties", 1.0)] * 40
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p95) for r in
           nearest_rank_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, accuracy=accuracy).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])
        assert got[g] == want, g


def test_lookup_join_broadcasts_only_small_sides(spark):
    fact = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    plan = join_lookup(fact, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    big = join_lookup(fact, small, "k", max_broadcast_rows=5)
    assert big.count() == 1000
    assert "ResolvedHint" not in big._jdf.queryExecution().analyzed().toString()
    assert bounded_broadcast(small, 3) is small


def test_a_lookup_too_large_to_broadcast_spreads_a_hot_key(spark):
    fact = spark.range(1000).selectExpr("id", "CAST(7 AS BIGINT) AS k")
    lookup = spark.createDataFrame([(7, "a"), (8, "b")], "k long, v string")
    joined = join_lookup(fact, lookup, "k", max_broadcast_rows=1)
    counts = joined.groupBy("k", "v").count()
    assert [tuple(r) for r in counts.collect()] == [(7, "a", 1000)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and sorted(joined.columns) == ["id", "k", "v"]
