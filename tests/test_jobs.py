"""Jobs whose results no SQL can state, held against what must be true of them."""

import math

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import profile as prof_ops
from tableaudit.plans import baseline, loan_cleaning, report, upload_jobs
from tableaudit.plans.tables import TableAudit, read_table


@pytest.mark.parametrize("job, table, target", [
    ("baseline_model", "loan_applications", "loan_status"), ("baseline_regressor_salary", "career_profiles", "salary"),
    ("career_path_classifier", "career_profiles", "recommended_career_path")])
def test_baseline_metrics(spark, sf001, job, table, target):
    found = getattr(baseline, job)(spark, sf001).collect()
    labelled = read_table(spark, sf001, table).where(F.col(target).isNotNull()).count()
    assert len(found) == 1
    row, training = found[0], labelled - math.ceil(labelled / 5)
    assert row["training_sample_size"] == min(training, 20_000) and row["capped"] == (training > 20_000)
    assert 0 < row["train_score"] <= 1 and row["train_test_gap"] == pytest.approx(row["train_score"] - row["test_score"], abs=1e-9)


def test_salary_predictions_cover_the_test_rows(spark, sf001):
    found = baseline.tree_regressor(spark, sf001)
    labelled = read_table(spark, sf001, "career_profiles").where("salary is not null").count()
    assert found.count() == math.ceil(labelled / 5) and found.where("predicted is null or isnan(predicted)").count() == 0


def test_cleaning_again_ends_without_a_change(spark, sf0001):
    row = loan_cleaning.clean_until_stable(spark, sf0001).first()
    assert row["stable"] and 1 < row["passes"] <= 10
    assert 0 < row["rows_final"] <= loan_cleaning.drop_duplicates(spark, sf0001).count()


def test_workbook_cells_fill_their_tables(spark, sf001):
    cells = upload_jobs.xlsx_scan(spark, sf001).groupBy("upload_id").agg(F.count("*").alias("cells"), F.count_distinct("row_number", "column_position").alias("places"))
    tables = upload_jobs.standardize_uploads(spark, sf001).where("extension = 'xlsx' and status = 'converted'")
    both = tables.join(cells, "upload_id", "left").collect()
    assert both and all(r["cells"] == r["places"] == r["columns"] * r["data_rows"] for r in both)


def test_cleaned_uploads_lose_their_gaps_and_copies(spark, sf001):
    before = {(r[0], r[1]): (r[2], r[3]) for r in upload_jobs.quality_summary_per_upload(spark, sf001).collect()}
    found = upload_jobs.reanalyze_cleaned_uploads(spark, sf001).collect()
    assert {(r["request_id"], r["check_name"]): (r["flagged_before"], r["magnitude_before"]) for r in found} == before
    assert not any(r["flagged_after"] for r in found if r["check_name"] == "missing")


def test_report_of_the_loan_table_has_every_section(spark, sf0001):
    found = {r["section"] for r in report.audit_report(spark, sf0001).collect()}
    assert {"validation_status", "warnings", "dataset_statistics", "missing_values", "completeness", "duplicates", "class_distribution",
            "class_imbalance", "outliers", "potential_leakage", "quality_summary", "feature_distributions", "model_metrics",
            "prediction_vs_actual", "bias_metrics", "recommendations"} <= found


def test_profiles_of_few_values_are_exact_up_to_their_limit(spark):
    df = spark.range(3_000).select(*[(F.col("id") % n).alias(f"c{n}") for n in (1, 2, 10, 11, 19, 20, 21, 22, 30, 60, 3_000)],
                                   F.lit(None).cast("string").alias("none"), F.when(F.col("id") % 2 == 0, "x").alias("half"))
    cells = TableAudit(df, "t").cells()
    exact = {r["column_name"]: r.asDict() for r in prof_ops.profile(cells).collect()}
    for row in prof_ops.few_value_profile(cells).collect():
        want = exact[row["column_name"]]
        assert (row["rows"], row["missing"], row["kind"]) == (want["rows"], want["missing"], want["kind"])
        assert row["distinct_count"] == want["distinct_count"] or min(row["distinct_count"], want["distinct_count"]) > 20
