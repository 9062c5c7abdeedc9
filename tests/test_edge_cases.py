"""Edge cases of the audit rules, on small tables built here."""

import math

from pyspark.sql import functions as F

import tableaudit
from tableaudit.operators import profile as prof_ops
from tableaudit.operators import quality as q
from tableaudit.plans.loan_audit import _problem_type
from tableaudit.plans.tables import TableAudit


def test_numeric_target_with_ten_then_eleven_values(spark):
    ten = spark.createDataFrame([(i % 10, i) for i in range(40)], "y long, x long")
    eleven = spark.createDataFrame([(i % 11, i) for i in range(44)], "y long, x long")
    assert _problem_type(TableAudit(ten, "t", "y"), "t").first()["problem_type"] == "classification"
    assert _problem_type(TableAudit(eleven, "t", "y"), "t").first()["problem_type"] == "regression"


def test_imbalance_thresholds(spark):
    quarter = spark.createDataFrame([("t", "a")] * 25 + [("t", "b")] * 75, "ds string, label string")
    single = spark.createDataFrame([("t", "a")] * 10, "ds string, label string")
    skewed = spark.createDataFrame([("t", "a")] * 24 + [("t", "b")] * 76, "ds string, label string")
    assert not q.class_imbalance(q.class_counts(quarter)).first()["is_imbalanced"]
    assert not q.class_imbalance(q.class_counts(single)).first()["is_imbalanced"]
    assert q.class_imbalance(q.class_counts(skewed)).first()["is_imbalanced"]


def test_fifty_values_kept_fifty_one_dropped(spark):
    rows = [(f"v{i % 50}", f"w{i % 51}", i % 2) for i in range(204)]
    df = spark.createDataFrame(rows, "a string, b string, label long")
    audit = TableAudit(df, "t", "label")
    got = {r["column_name"]: r["dropped"] for r in prof_ops.high_cardinality(audit.profile()).collect()}
    assert got == {"a": False, "b": True}


def test_exactly_thirty_percent_missing_has_no_penalty(spark):
    rows = [(None if i < 3 else "x" if i % 2 else "y", i) for i in range(10)]
    df = spark.createDataFrame(rows, "c string, n long")
    terms = {r["column_name"]: r["missing_points"] for r in
             prof_ops.target_score_terms(prof_ops.profile(TableAudit(df, "t").cells())).collect()}
    assert terms["c"] == 0


def test_report_survives_empty_and_infinite_columns(spark):
    rows = [(float(i), None, math.inf if i == 3 else float(i % 7), "F" if i % 2 else "M", "yes" if i % 3 else "no")
            for i in range(60)]
    df = spark.createDataFrame(rows, "x double, empty double, wild double, gender string, label string")
    report = tableaudit.analyze(df, "label").to_dict()
    assert report["validation_status"] == "passed"
    assert "model_metrics" in report and report["recommendations"]
    assert any("wild holds infinite" in w for w in report["warnings"])
    assert any("empty has no present value" in w for w in report["warnings"])
    assert {r["column_name"] for r in report["feature_distributions"]} == {"x"}
    assert F is not None


def test_too_few_labels_and_unknown_target(spark):
    df = spark.createDataFrame([(i, "a" if i < 9 else None) for i in range(12)], "x long, label string")
    assert tableaudit.analyze(df, "label").validation_status == "error"
    assert tableaudit.analyze(df, "nope").validation_status == "error"
    assert tableaudit.analyze(df, "").validation_status == "failed"


def test_names_differing_only_by_case_are_refused(spark):
    import pytest
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.createDataFrame([(1, 2)], "a long, A long")
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    with pytest.raises(ValueError):
        TableAudit(df, "t")


def test_awkward_column_names(spark):
    rows = [(float(i % 13), f"c{i % 3}" if i % 7 else None, "y" if i % 4 else "n") for i in range(80)]
    df = spark.createDataFrame(rows, "`my col` double, `a.b` string, `label x` string")
    report = tableaudit.analyze(df, "label x").to_dict()
    assert report["validation_status"] == "passed"
    assert {r["column_name"] for r in report["missing_values"]} == {"a.b"}
    cleaned = tableaudit.clean(df)
    assert cleaned.table.columns == ["my col", "a.b", "label x"]
    assert [c for _, c, _, _ in cleaned.modes] == ["a.b"]
    top = tableaudit.suggest_targets(df).orderBy("rank").first()
    assert top["column_name"] == "label x"
