"""Jobs whose exact rows are left open: check the laws they promise instead."""

import os

import duckdb
from pyspark.sql import functions as F

from tableaudit.plans import baseline, loan_audit, model_scores


def _duck(sql):
    return duckdb.sql(sql).fetchall()


def test_approximate_distinct_columns_within_five_percent(spark, sf001):
    got = {r["column_name"]: r["approx_distinct"] for r in loan_audit.approx_column_profile(spark, sf001).collect()}
    exact = {r["column_name"]: r["distinct_count"] for r in loan_audit.column_profile(spark, sf001)
             .where(F.col("table_name") == "loan_applications").collect()}
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


def test_approximate_duplicates_within_two_percent(spark, sf001):
    r = loan_audit.approx_duplicate_rows(spark, sf001).first()
    path = os.path.join(sf001, "loan_applications.parquet")
    exact = _duck(f"""SELECT count(*) FROM (SELECT DISTINCT * REPLACE (
        CASE WHEN isnan(employment_years) THEN NULL ELSE employment_years END AS employment_years)
        FROM read_parquet('{path}'))""")[0][0]
    assert abs(r["approx_distinct_rows"] - exact) <= 0.02 * exact
    assert r["total_rows"] == r["approx_distinct_rows"] + r["approx_duplicate_count"]


def test_random_split_size_and_rerun(spark, sf001):
    a = baseline.random_split(spark, sf001)
    n = a.count()
    t = a.where("is_test").count()
    assert t == (n + 4) // 5
    b = baseline.random_split(spark, sf001)
    assert sorted(r[0] for r in a.where("is_test").collect()) == sorted(r[0] for r in b.where("is_test").collect())


def test_predict_row_counts_follow_the_cap(spark, sf001):
    cap = baseline.training_cap(spark, sf001).first()
    counts = {r["split"]: r["count"] for r in baseline.predict(spark, sf001).groupBy("split").count().collect()}
    assert counts == {"train": cap["sampled_rows"], "test": cap["test_rows"]}


def test_tree_fairness_rows_are_consistent(spark, sf001):
    rows = baseline.bias_audit_with_tree(spark, sf001).collect()
    assert rows
    by_attr = {}
    for r in rows:
        assert r["group_rows"] >= 5
        by_attr.setdefault(r["attribute"], []).append(r)
    for attr, group in by_attr.items():
        accs = [g["accuracy"] for g in group]
        gap = round(max(accs) - min(accs), 4)
        assert abs(group[0]["max_minus_min"] - gap) < 1e-9
        assert group[0]["disparity"] == (group[0]["max_minus_min"] > 0.1)


def test_prediction_sample_range(spark, sf001):
    rows = model_scores.prediction_sample(spark, sf001).collect()
    assert 0 < len(rows) <= 200
    lo = min(min(r["actual"], r["predicted"]) for r in rows)
    hi = max(max(r["actual"], r["predicted"]) for r in rows)
    assert all(r["range_min"] == lo and r["range_max"] == hi for r in rows)
