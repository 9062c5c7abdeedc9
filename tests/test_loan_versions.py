"""Comparing versions of a table, cleaning without the label, and classes without a limit."""

from datetime import datetime

from pyspark.sql import functions as F

from oracle import rows_of
from tableaudit.operators.versions import changed_rows, first_and_last
from tableaudit.plans import baseline, loan_cleaning
from tableaudit.plans.tables import TableAudit


def test_only_first_and_last_versions_are_compared(spark):
    day = lambda d: datetime(2025, 1, d)
    nan = float("nan")
    rows = [
        (1, day(1), "a", 1.0), (1, day(2), "b", 2.0), (1, day(3), "a", 1.0),    # back to what it was
        (2, day(1), "a", nan), (2, day(4), "a", None),                          # missing either way
        (3, day(5), "a ", 3.0), (3, day(1), None, 3.0), (3, day(5), "a ", 3.0),  # a copy, stored out of order
        (4, day(1), "x", None),
    ]
    table = spark.createDataFrame(rows, "id long, seen timestamp_ntz, text string, x double")
    ends = first_and_last(table, "id", "seen")
    assert ends.count() == 4
    assert [tuple(r) for r in changed_rows(ends, "id", "seen").collect()] == [(3, 2, day(1), day(5), ["text"])]


def test_cleaning_can_leave_the_label_alone(spark, odd):
    kept = loan_cleaning.clean_loan_applications_excluding_label(spark, odd)
    full = loan_cleaning.clean_loan_applications(spark, odd)
    assert kept.columns == full.columns
    assert rows_of(kept.drop("loan_status").collect()) == rows_of(full.drop("loan_status").collect())
    labels = lambda df: rows_of(df.groupBy("loan_status").count().collect())
    assert labels(kept) == labels(loan_cleaning.drop_duplicates(spark, odd))
    assert kept.where("loan_status is null").count() > 0


def test_a_target_may_have_hundreds_of_classes(spark):
    table = spark.range(3000).select("id", (F.col("id") % 150).alias("x"), F.concat(F.lit("c"), F.col("id") % 150).alias("y"))
    b = baseline.run_baseline(TableAudit(table, "t", "y"))
    assert b.scored.where("is_test").count() == 600
    assert b.scored.where("actual is null or predicted is null").isEmpty()


def test_compared_models_beat_the_largest_class(spark, sf001):
    rows = baseline.compare_baseline_models(spark, sf001).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert {r["model_type"] for r in rows} == {"decision_tree", "random_forest", "boosted_trees"}
    assert len({(r["training_rows"], r["test_rows"]) for r in rows}) == 1
    assert all(r["test_score"] > 0.7 for r in rows)
