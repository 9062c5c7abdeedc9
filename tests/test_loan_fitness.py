"""Drift between periods, one spelling per category, weak groups and label weights.

All rows here are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from oracle import rows_of
from tableaudit.operators.drift import drift
from tableaudit.operators.group_search import weak_groups
from tableaudit.operators.spellings import category_columns, respell, spelling_changes
from tableaudit.plans import loan_fitness


def test_drift_is_0_for_equal_and_1_for_disjoint_periods(spark):
    rows = ([("2025-01", float(i), "a", True) for i in range(10)] + [("2025-02", float(i), "a", None) for i in range(10)]
            + [("2025-03", 100.0 + i, "b", False) for i in range(5)] + [("2025-04", float("nan"), None, True), (None, 7.0, "z", True)])
    table = spark.createDataFrame(rows, "month string, x double, kind string, flag boolean")
    # Ranges of three values make sums cross from one range to the next.
    found = {(r["month"], r["column_name"]): r for r in drift(table, "month", ["x"], ["kind", "flag"], range_values=3).collect()}
    assert len(found) == 9
    assert [found[m, "x"]["distance"] for m in ("2025-02", "2025-03", "2025-04")] == [0.0, 1.0, None]
    assert [found[m, "kind"]["distance"] for m in ("2025-02", "2025-03", "2025-04")] == [0.0, 1.0, None]
    assert [found[m, "flag"]["distance"] for m in ("2025-02", "2025-03", "2025-04")] == [None, 1.0, 0.3333]
    last = found["2025-04", "x"]
    assert (last["rows"], last["earlier_rows"], last["missing_share"], last["earlier_missing_share"]) == (1, 25, 1.0, 0.0)


def test_drift_of_an_empty_table_has_no_rows(spark):
    table = spark.createDataFrame([], "month string, x double, kind string")
    assert drift(table, "month", ["x"], ["kind"]).count() == 0


def test_a_category_gets_its_most_frequent_spelling(spark):
    texts = ["Yes", "yes", " yes", "YES\n", "no", "No", "N o", "", " ", None, "NA"]
    table = spark.createDataFrame([(t, f"id{i}") for i, t in enumerate(texts)], "answer string, `the id` string")
    assert category_columns(table, most=10) == ["answer"]
    found = spelling_changes(table, ["answer"])
    # ' yes' and 'yes' both count for 'yes'; 'No' wins its tie with 'no' by code points.
    assert rows_of(found.select("spelling", "replacement", "rows").collect()) == rows_of(
        [("Yes", "yes", 1), (" yes", "yes", 1), ("YES\n", "yes", 1), ("no", "No", 1), (" ", "", 1)])
    after = respell(table, {"answer": {r["spelling"]: r["replacement"] for r in found.collect()}})
    assert after.columns == table.columns and after.count() == len(texts)
    assert spelling_changes(after, ["answer"]).count() == 0
    assert after.where("answer is null").count() == 1


def test_spellings_are_written_for_both_tables(spark, odd):
    loan_fitness.merge_category_spellings(spark, odd)
    root = spark.conf.get("tableaudit.output.dir")
    out = max((os.path.join(root, f) for f in os.listdir(root) if f.startswith("merge_category_spellings")), key=os.path.getmtime)
    for name in ("loan_applications", "career_profiles"):
        written, stored = spark.read.parquet(f"{out}/{name}"), spark.read.parquet(f"{odd}/{name}.parquet")
        assert written.schema == stored.schema and written.count() == stored.count()
        assert spelling_changes(written, category_columns(written)).count() == 0


def test_weak_groups_leave_out_groups_explained_by_fewer_conditions(spark):
    rows = []
    for i in range(400):
        sex, town, plan = "FM"[i % 2], "ab"[i // 2 % 2], "xyz"[i % 3]
        wrong = (sex == "F" and town == "a") or i % 10 == 0
        rows.append(("m", not wrong, sex, None if i % 50 == 1 else town, plan))
    table = spark.createDataFrame(rows, "model string, ok boolean, sex string, town string, plan string")
    found = weak_groups(table, "model", "ok", ["sex", "town", "plan"], least_gap=0.7).collect()
    assert [r["conditions"] for r in found] == [["sex=F", "town=a"]]
    # With a smaller gap, each condition alone is weak and stands for both.
    found = weak_groups(table, "model", "ok", ["sex", "town", "plan"], least_gap=0.3).collect()
    assert sorted(r["conditions"] for r in found) == [["sex=F"], ["town=a"]]
    assert weak_groups(table.limit(0), "model", "ok", ["sex", "town", "plan"]).count() == 0


def test_weights_free_the_label_from_the_group(spark, odd):
    weights = loan_fitness.fair_training_weights(spark, odd).collect()
    total = sum(r["rows"] for r in weights)
    labels, groups = {}, {}
    for r in weights:
        labels[r["loan_status"]] = labels.get(r["loan_status"], 0) + r["rows"]
        groups.setdefault((r["gender"], r["race"]), {})[r["loan_status"]] = r["rows"] * r["weight"]
    full = [g for g in groups.values() if len(g) == len(labels)]
    assert full
    for g in full:
        for label, weight in g.items():
            assert abs(weight / sum(g.values()) - labels[label] / total) < 1e-9
    root = spark.conf.get("tableaudit.output.dir")
    out = max((os.path.join(root, f) for f in os.listdir(root) if f.startswith("fair_training_weights")), key=os.path.getmtime)
    written = spark.read.parquet(f"{out}/weighted_rows")
    assert written.count() == total and written.where(F.col("weight").isNull()).count() == 0
