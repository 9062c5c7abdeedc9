"""A twelve-row table small enough to check every audit figure by hand."""

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import cleaning as cl
from tableaudit.operators import profile as prof_ops
from tableaudit.operators import quality as q
from tableaudit.plans.tables import TableAudit

SCHEMA = "gender string, age bigint, income bigint, city string, flag bigint, leak bigint, label string"
ROWS = [
    ("F", 25, 40, "Oslo", 0, 0, "no"),
    ("M", 30, 42, "Lima", 0, 0, "no"),
    ("F", None, 44, "Oslo", 0, 0, "no"),
    ("M", 40, 46, None, 0, 0, "no"),
    ("F", 45, 48, "Lima", 0, 0, "no"),
    ("M", 50, 50, "Pune", 0, 0, "no"),
    ("F", 55, 52, None, 0, 0, "no"),
    ("M", 60, 54, "Oslo", 0, 0, "no"),
    ("F", 35, 500, "Lima", 1, 1, "yes"),
    ("M", 28, 56, "Pune", 0, 1, "yes"),
    ("M", 50, 50, "Pune", 0, 0, "no"),
    ("F", 33, 45, "Kyiv", 0, 0, None),
]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def audit(tiny):
    return TableAudit(tiny, "tiny", "label")


def test_unlabelled_row_is_dropped(audit):
    assert audit.df.count() == 11


def test_missing_values_and_completeness(audit):
    prof = audit.profile()
    rows = {r["column_name"]: (r["missing_count"], r["missing_percent"]) for r in q.missing_by_column(prof).collect()}
    assert rows == {"age": (1, 9.09), "city": (2, 18.18)}
    c = q.completeness(prof).first()
    assert (c["missing_cells"], c["completeness_percent"]) == (3, 96)


def test_duplicates(audit):
    d = q.table_duplicates(audit.df, "tiny").first()
    assert (d["duplicate_count"], d["duplicate_percent"], d["has_duplicates"]) == (1, 9.09, True)


def test_class_balance(audit):
    counts = q.class_counts(audit.labels())
    assert {r["label"]: r["row_count"] for r in counts.collect()} == {"no": 9, "yes": 2}
    imb = q.class_imbalance(counts).first()
    assert (imb["minority_class"], imb["minority_share"], imb["is_imbalanced"]) == ("yes", 0.182, True)


def test_outliers_with_zero_iqr(audit):
    cells = audit.cells(features_only=True)
    fences = {r["column_name"]: (r["lower"], r["upper"]) for r in q.iqr_bounds(cells).collect()}
    assert fences["income"] == (33.0, 65.0)
    out = {r["column_name"]: r["outlier_count"] for r in q.outliers(cells, audit.rows).collect()}
    assert out == {"income": 1, "flag": 1, "leak": 2}


def test_leakage(audit):
    from tableaudit.plans.loan_audit import _correlations
    r = {row["column_name"]: row["r"] for row in _correlations(audit).collect()}
    assert round(r["gender"], 4) == -0.0430
    assert round(r["age"], 4) == -0.4473
    assert round(r["income"], 4) == 0.6845
    assert round(r["city"], 4) == -0.1605
    assert round(r["flag"], 4) == 0.6708
    assert round(r["leak"], 4) == 1.0
    flagged = [row["column_name"] for row in q.leakage(_correlations(audit)).collect()]
    assert flagged == ["leak"]


def test_target_suggestions(tiny):
    raw = TableAudit(tiny, "tiny")
    top = prof_ops.suggest_targets(prof_ops.profile(raw.cells())).orderBy("rank").collect()
    assert [(r["column_name"], r["score"]) for r in top] == [("label", 80), ("city", 60), ("age", 25)]


def test_cleaning(tiny):
    result = cl.clean(tiny)
    assert result.table.count() == 11
    assert [(c, v, n) for _, c, v, n in result.medians] == [("age", 37.5, 1)]
    assert [(c, v) for _, c, v, _ in result.modes] == [("city", "Lima"), ("label", "no")]
    income = {r["income"] for r in result.table.select("income").collect()}
    assert 65.75 in income and 500 not in income
    stats = cl.before_after(tiny, result.table).first()
    assert (stats["missing_before"], stats["missing_percent_before"], stats["missing_after"]) == (4, 4.76, 0)
    assert result.table.schema["age"].dataType.simpleString() == "double"
    assert result.table.schema["flag"].dataType.simpleString() == "bigint"


def test_change_log_lists_every_step(tiny):
    log = cl.clean(tiny).change_log.orderBy("step_order", "position").collect()
    steps = [(r["step"], r["column_name"]) for r in log]
    assert steps[0] == ("drop_duplicates", None)
    assert ("impute_median", "age") in steps and ("cap_outliers", "income") in steps


def test_clean_table_is_already_clean_after_cleaning(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "a")], "x double, y string")
    log = cl.clean(df).change_log.collect()
    assert [(r["step"], r["affected"]) for r in log] == [("already_clean", 0)]


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (None, "a"), (1.0, "a")], "x double, y string")
    a = TableAudit(df, "t")
    prof = {r["column_name"]: r["missing"] for r in a.profile().collect()}
    assert prof["x"] == 2
    assert q.table_duplicates(df, "t").first()["duplicate_count"] == 1
    assert F is not None


def test_cleaning_can_leave_the_label_alone(tiny):
    result = cl.clean(tiny, exclude=("label", "income"))
    assert [c for _, c, _, _ in result.modes] == ["city"]
    assert all(c != "income" for _, c, _, _, _ in result.fences)
    labels = {r["label"] for r in result.table.select("label").collect()}
    assert None in labels
