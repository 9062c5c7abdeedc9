"""Jobs over users' own model predictions: loan classifiers in ``loan_scores``
and salary regressors in ``salary_scores``.

Metrics, overfitting, confusion counts and fairness work on any scored table,
so these jobs audit models trained anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..operators import fairness as fair
from ..operators import metrics as m
from ..operators.report import ADVICE_SCHEMA, advice
from .tables import read_table

LOAN_SCORES = "loan_scores"
SALARY_SCORES = "salary_scores"
# The label that applicants hope for; a user loan model is judged by who gets it.
FAVOURABLE_LABEL = "approved"
SCORE_COLUMNS = ("score_id", "application_id", "model_name", "split", "actual", "predicted",
                 "predicted_proba", "scored_at")


def _loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAN_SCORES).where(F.col("actual").isNotNull())


def _salary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALARY_SCORES).where(
        F.col("actual_salary").isNotNull() & ~F.isnan("actual_salary"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each user loan model on its training and test rows."""
    return m.accuracy(_loan_scores(spark, data_dir), ["model_name", "split"])


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination of each user salary model per split."""
    return m.r2(_salary_scores(spark, data_dir), ["model_name", "split"], "actual_salary", "predicted_salary")


def _overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = m.overfitting(accuracy(spark, data_dir), ["model_name"], "accuracy", DEFAULT.overfitting_threshold)
    fit = m.overfitting(r2_score(spark, data_dir), ["model_name"], "r2", DEFAULT.overfitting_threshold)
    return (acc.select(F.lit(LOAN_SCORES).alias("table_name"), "model_name", F.lit("accuracy").alias("metric"),
                       "train_score", "test_score", "gap", "overfitting")
            .unionByName(fit.select(F.lit(SALARY_SCORES).alias("table_name"), "model_name",
                                    F.lit("r2").alias("metric"), "train_score", "test_score", "gap", "overfitting")))


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training minus test score of every user model, flagged above 0.15."""
    return _overfitting(spark, data_dir)


# ------------------------------------------------------------------ fairness

def _scored_attributes(spark: SparkSession, data_dir: str):
    scores = _loan_scores(spark, data_dir)
    attributes = fair.sensitive_columns(scores, SCORE_COLUMNS)
    distinct = fair.distinct_values(scores, attributes)
    eligible = distinct.where(F.col("distinct_values") <= DEFAULT.max_groups)
    return scores, attributes, distinct, eligible


def _fairness(spark: SparkSession, data_dir: str):
    scores, attributes, distinct, eligible = _scored_attributes(spark, data_dir)
    test = (scores.where(F.col("split") == "test")
            .withColumn("correct", F.col("actual") == F.col("predicted")))
    groups = fair.group_accuracy(test, ["model_name"], attributes, eligible, DEFAULT)
    return scores, attributes, distinct, groups


def group_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of each user loan model per group of each sensitive attribute."""
    _, _, _, groups = _fairness(spark, data_dir)
    return groups.select("model_name", "attribute", "group_value", "group_rows", "percent", "accuracy")


def fairness_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval, true positive and false positive rate of each user loan model per group of each
    sensitive attribute, with the gaps between groups."""
    scores, attributes, _, eligible = _scored_attributes(spark, data_dir)
    test = scores.where(F.col("split") == "test")
    return fair.group_rates(test, ["model_name"], attributes, eligible, FAVOURABLE_LABEL, DEFAULT)


def _disparity(spark: SparkSession, data_dir: str):
    scores, attributes, distinct, groups = _fairness(spark, data_dir)
    return scores, distinct, fair.accuracy_disparity(groups, ["model_name"], DEFAULT)


def accuracy_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-minus-worst group accuracy per user loan model and attribute."""
    _, _, disp = _disparity(spark, data_dir)
    return disp.select("model_name", "attribute", "groups", "max_minus_min", "disparity")


def bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitive attributes per user loan model: evaluated or not, gaps, and any disparity."""
    scores, distinct, disp = _disparity(spark, data_dir)
    attributes = fair.sensitive_columns(scores, SCORE_COLUMNS)
    models = scores.select("model_name").distinct()
    grid = (models.select("model_name", F.explode(F.array(*[F.lit(a) for a in attributes])).alias("attribute"))
            .join(distinct, "attribute"))
    rep = grid.join(disp.select("model_name", "attribute", "max_minus_min", "disparity"),
                    ["model_name", "attribute"], "left")
    any_disp = F.max(F.coalesce(F.col("disparity"), F.lit(False)).cast("int")).over(
        Window.partitionBy("model_name")) == 1
    return rep.select("model_name", "attribute", "distinct_values",
                      F.col("max_minus_min").isNotNull().alias("evaluated"),
                      "max_minus_min", "disparity", any_disp.alias("any_disparity"))


# ------------------------------------------------------------------ charts

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts on each user loan model's test rows, zeros included."""
    test = _loan_scores(spark, data_dir).where(F.col("split") == "test")
    cm = m.with_share_of_max(m.confusion_matrix(test, ["model_name"]), ["model_name"])
    return cm.select("model_name", "actual", "predicted", "row_count", "share_of_max")


def prediction_sample(spark: SparkSession, data_dir: str, model: str = "tree_depth8") -> DataFrame:
    """Up to 200 actual/predicted salary pairs of one model's test rows, by a seeded shuffle."""
    test = _salary_scores(spark, data_dir).where((F.col("model_name") == model) & (F.col("split") == "test"))
    sample = (test.orderBy(m.seeded_order(DEFAULT.seed, F.col("score_id")), F.col("score_id"))
              .limit(DEFAULT.scatter_points)
              .select(F.col("actual_salary").alias("actual"), F.col("predicted_salary").alias("predicted")))
    return m.with_joint_range(sample)


# ------------------------------------------------------------------ advice

def recommendations(spark: SparkSession, data_dir: str, model: str = "tree_depth7") -> DataFrame:
    """Ordered advice from the loan quality checks and one user model's overfitting and fairness."""
    from .findings import table_findings
    from .loan_audit import loan_audit
    found = table_findings(loan_audit(spark, data_dir))
    summary = {r["check_name"]: r for r in found.summary.collect()}
    dup = found.duplicates.first() if summary["duplicates"]["flagged"] else None
    outliers, leaking = ([r["column_name"] for r in t.orderBy("position").collect()] for t in (found.outliers, found.leakage))
    gaps = {r["model_name"]: r["gap"] for r in
            _overfitting(spark, data_dir).where(F.col("table_name") == LOAN_SCORES).collect()}
    _, _, disp = _disparity(spark, data_dir)
    flagged = [(r["attribute"], r["max_minus_min"]) for r in
               disp.where((F.col("model_name") == model) & F.col("disparity")).orderBy("attr_position").collect()]
    rows = advice(
        missing_cells=int(summary["missing"]["magnitude"]) if summary["missing"]["flagged"] else 0,
        duplicate_count=int(dup["duplicate_count"]) if dup else 0,
        duplicate_percent=dup["duplicate_percent"] if dup else None,
        minority_share=summary["imbalance"]["magnitude"], imbalanced=bool(summary["imbalance"]["flagged"]),
        outlier_columns=outliers, leaking_columns=leaking, gap=gaps.get(model), disparities=flagged,
        overfitting_threshold=DEFAULT.overfitting_threshold)
    return spark.createDataFrame(rows, ADVICE_SCHEMA)
