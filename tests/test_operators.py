"""Reusable operators against brute force on small built rows."""

import random
import statistics

from pyspark.sql import functions as F

from fleetlens.operators.core import best_and_worst, exact_median, first_by, sized_broadcast, to_long


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 100))) for _ in range(3001)]  # one group holds most rows
    rows += [("even", v) for v in (1.0, 2.0, 2.0, 10.0)]
    rows += [("odd", v) for v in (5.0, 1.0, 3.0)]
    rows += [("nulls", None), ("nulls", None), ("one", 4.5), ("mixed", None), ("mixed", 8.0), ("mixed", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    med = exact_median(df, ["k"], "v", "m")
    got = {r["k"]: r["m"] for r in df.select("k").distinct().join(med, "k", "left").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        want[k] = statistics.median(vals) if vals else None
    assert got == want


def test_first_by_and_best_and_worst(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, None)], "k string, o int, v string")
    assert {r["k"]: r["v"] for r in first_by(df, ["k"], "o", ["v"]).collect()} == {"a": "y", "b": None}
    counts = spark.createDataFrame([("Noida", 2), ("Delhi", 2), ("Gurugram", 1)], "city string, n bigint")
    got = {r["role"]: (r["city"], r["n"]) for r in best_and_worst(counts, "city", "n").collect()}
    assert got == {"best": ("Delhi", 2), "worst": ("Gurugram", 1)}


def test_sized_broadcast_only_below_bound(spark):
    small = spark.range(5)
    plan = spark.range(100).join(sized_broadcast(small, 10), "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan.lower()
    big = sized_broadcast(spark.range(50), 10)
    plan = spark.range(100).join(big, "id")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan.lower()


def test_to_long_round_trip(spark):
    df = spark.createDataFrame([("d1", 1, 2.5), ("d2", 3, None)], "k string, a bigint, b double")
    long = to_long(df, ["k"], ["a", "b"])
    back = long.groupBy("k").pivot("metric", ["a", "b"]).agg(F.first("value"))
    assert sorted(map(tuple, back.collect())) == [("d1", 1.0, 2.5), ("d2", 3.0, None)]
