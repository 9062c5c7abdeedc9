"""Exact quantiles, histograms, ranks and splits against brute-force NumPy/Python versions."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tableaudit.operators.encoding import rank_codes
from tableaudit.operators.quantiles import approx_quantiles, exact_quantiles
from tableaudit.operators.sampling import cap_rows, split_rows

values = st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values)
def test_exact_quantiles_match_numpy(spark, xs):
    df = spark.createDataFrame([(1, x) for x in xs], "g int, x double")
    got = {r["prob"]: r["q"] for r in exact_quantiles(df, ["g"], [0.25, 0.5, 0.75]).collect()}
    for p in (0.25, 0.5, 0.75):
        assert got[p] == np.quantile(np.array(xs), p)


def test_quantile_fixture_values(spark):
    df = spark.createDataFrame([(1, float(x)) for x in [1, 2, 3, 4, 7, 100]], "g int, x double")
    got = {r["prob"]: r["q"] for r in exact_quantiles(df, ["g"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 2.25, 0.5: 3.5, 0.75: 6.25}


def test_exact_quantiles_many_groups_and_big_group(spark):
    rng = np.random.default_rng(7)
    big = rng.normal(size=20000)
    rows = [(0, float(x)) for x in big] + [(g, float(x)) for g in range(1, 30) for x in rng.integers(0, 5, 40)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r["g"], r["prob"]): r["q"] for r in exact_quantiles(df, ["g"], [0.1, 0.5, 0.9], accuracy=100).collect()}
    arr = {}
    for g, x in rows:
        arr.setdefault(g, []).append(x)
    for (g, p), q in got.items():
        assert q == np.quantile(np.array(arr[g]), p)


def test_approx_quantiles_rank_error(spark):
    xs = np.arange(10000, dtype=float)
    df = spark.createDataFrame([(1, float(x)) for x in xs], "g int, x double")
    for r in approx_quantiles(df, ["g"], [0.25, 0.75]).collect():
        assert abs(r["q"] - r["prob"] * 9999) <= 0.01 * 10000


def test_rank_codes_match_sorted_order(spark):
    words = ["b", "a", "B", "nan", "é", "aa", "", "Z"] + [f"w{i:04d}" for i in range(300)]
    df = spark.createDataFrame([(1, w) for w in words] + [(2, "x"), (2, "y")], "g int, t string")
    got = {(r["g"], r["t"]): r["code"] for r in rank_codes(df, ["g"], "t").collect()}
    for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8"))):
        assert got[(1, w)] == i
    assert got[(2, "x")] == 0 and got[(2, "y")] == 1


def _split_table(spark, n=997):
    rows = [(i, "a" if i % 7 else ("b" if i % 2 else "c")) for i in range(n)] + [(5, "a")] * 3
    return spark.createDataFrame(rows, "id long, label string")


def test_stratified_split_sizes_and_repartition_invariance(spark):
    df = _split_table(spark)
    n = df.count()
    a = split_rows(df, F.col("label"), 42)
    b = split_rows(df.repartition(5), F.col("label"), 42)
    ta = sorted((r["id"], r["label"]) for r in a.where("is_test").collect())
    tb = sorted((r["id"], r["label"]) for r in b.where("is_test").collect())
    assert ta == tb
    assert len(ta) == (n + 4) // 5
    assert a.count() == n
    per = {r["label"]: (r["m"], r["t"]) for r in a.groupBy("label").agg(
        F.count("*").alias("m"), F.count_if("is_test").alias("t")).collect()}
    t = (n + 4) // 5
    for m, k in per.values():
        assert m * t // n <= k <= m * t // n + 1


def test_unstratified_when_a_class_has_one_row(spark):
    df = spark.createDataFrame([(i, "a") for i in range(20)] + [(99, "b")], "id long, label string")
    out = split_rows(df, F.col("label"), 42)
    assert out.where("is_test").count() == 5


def test_cap_is_exact_and_independent(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    capped = cap_rows(df, 1000, 42)
    assert capped.where("in_sample").count() == 1000
    assert cap_rows(df, 5000, 42).where("in_sample").count() == 3000


def test_exact_quantiles_fall_back_when_the_bracket_misses(spark, monkeypatch):
    from tableaudit.operators import quantiles as qq
    xs = [5.0, 1.0, 9.0, 3.0, 7.0, 2.0, 8.0, 4.0, 6.0, 10.0]
    df = spark.createDataFrame([(1, x) for x in xs], "g int, x double")
    original = qq._targets

    def wrong_bracket(*args, **kwargs):
        # A bracket around the largest value, far from the wanted ranks.
        return original(*args, **kwargs).withColumn("a", F.lit(10.0)).withColumn("b", F.lit(10.0))

    monkeypatch.setattr(qq, "_targets", wrong_bracket)
    res = qq._select(df, qq._targets(df, ["g"], [0.5], 10000, 4e-4), ["g"]).collect()
    assert not res[0]["ok"]
    for few in (True, False):
        got = {r["prob"]: r["q"] for r in qq.exact_quantiles(df, ["g"], [0.25, 0.5], few_groups=few).collect()}
        assert got == {0.25: np.quantile(np.array(xs), 0.25), 0.5: np.quantile(np.array(xs), 0.5)}


def test_wide_brackets_are_narrowed_and_stay_exact(spark, monkeypatch):
    from tableaudit.operators import quantiles as qq
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.normal(size=6000), np.full(500, 0.25), rng.integers(0, 20, 500).astype(float)])
    df = spark.createDataFrame([(1, float(x)) for x in xs] + [(2, float(x)) for x in xs[:40]], "g int, x double")
    calls = []
    original = qq._narrow

    def counting(*args, **kwargs):
        calls.append(1)
        return original(*args, **kwargs)

    monkeypatch.setattr(qq, "_narrow", counting)
    arr = {1: xs, 2: xs[:40]}
    for few in (True, False):
        got = qq.exact_quantiles(df, ["g"], [0.1, 0.5, 0.75], accuracy=100, few_groups=few, bracket_rows=50).collect()
        for r in got:
            assert r["q"] == np.quantile(arr[r["g"]], r["prob"])
    assert len(calls) == 2
    # The narrowed brackets hold the wanted ranks themselves (no fallback needed) and are much smaller.
    vals = df.where("g = 1").select("g", "x")
    wide = qq._targets(vals, ["g"], [0.1, 0.5, 0.75], 100, 0.04)
    narrow = original(vals, wide, ["g"], 100, 1000)
    assert all(r["ok"] for r in qq._select(vals, narrow, ["g"]).collect())

    def sizes(t):
        return sorted(r["count"] for r in t.join(vals, "g").where("x between a and b").groupBy("pi").count().collect())

    assert max(sizes(narrow)) * 10 < min(sizes(wide))
