"""Baseline-model jobs: splits, training cap, trees on the loan and career
tables, their scores, and fairness of the loan tree's test predictions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.columns import col, round_half_up
from ..functions.session import durable, new_output_dir
from ..operators import fairness as fair
from ..operators import metrics as m
from ..operators import model as mdl
from ..operators.profile import profile, sensitive_attributes
from ..operators.sampling import split_rows
from .loan_audit import CAREER_PATH, CAREERS, LOAN_TARGET, LOANS, SALARY
from .tables import TableAudit, read_table


@dataclass
class Baseline:
    audit: TableAudit
    prep: mdl.Prepared
    rows: DataFrame          # prepared test rows (is_test) and training sample (in_sample), saved
    scored: DataFrame        # sample and test rows with actual and predicted
    model: object


def run_baseline(audit: TableAudit, keep: str | None = None) -> Baseline:
    """Prepare, split, cap, fit and score; with ``keep`` the model and scored
    test rows are written under a fresh results folder named after it."""
    prep = mdl.prepare(audit.df, audit.target, audit.roles, audit.config)
    rows = mdl.split_and_cap(prep, audit.config)
    assembler, model, codes = mdl.fit(prep, rows, audit.config)
    scored = mdl.score(prep, assembler, model, codes, rows.where(F.col("in_sample") | F.col("is_test")))
    scored = scored.withColumn("split", F.when(F.col("is_test"), "test").otherwise("train"))
    if keep:
        out = new_output_dir(audit.df.sparkSession, keep)
        model.write().save(f"{out}/model")
        raw = [c for c in audit.df.columns]
        scored.where(F.col("is_test")).select(*[col(c) for c in raw], "actual", "predicted").write.parquet(
            f"{out}/scored_test_rows")
    return Baseline(audit, prep, rows, scored, model)


def _loans(spark, data_dir) -> TableAudit:
    return TableAudit(read_table(spark, data_dir, LOANS), LOANS, LOAN_TARGET)


def _salary(spark, data_dir) -> TableAudit:
    return TableAudit(read_table(spark, data_dir, CAREERS), CAREERS, SALARY)


def _paths(spark, data_dir) -> TableAudit:
    return TableAudit(read_table(spark, data_dir, CAREERS), CAREERS, CAREER_PATH)


# ------------------------------------------------------------------ splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and training rows per loan class from the seeded stratified split."""
    audit = _loans(spark, data_dir)
    label = col(LOAN_TARGET)
    split = split_rows(audit.df, label, DEFAULT.seed, DEFAULT.test_share_denominator)
    return split.groupBy(label.alias("class_label")).agg(
        F.count("*").alias("class_rows"),
        F.count_if("is_test").alias("test_rows"),
        F.count_if(~F.col("is_test")).alias("train_rows"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded one-fifth test split of the labelled career profiles (salary target)."""
    audit = _salary(spark, data_dir)
    split = split_rows(audit.df, None, DEFAULT.seed, DEFAULT.test_share_denominator)
    return split.select("profile_id", "is_test")


def training_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows before and after the 20,000-row cap, and test rows."""
    audit = _loans(spark, data_dir)
    prep = mdl.prepare(audit.df, audit.target, audit.roles, audit.config)
    rows = mdl.split_and_cap(prep, audit.config)
    agg = rows.agg(F.count_if(F.col("in_sample")).alias("sampled_rows"), F.count_if("is_test").alias("test_rows"))
    training = F.lit(audit.df.count()) - F.col("test_rows")
    return agg.select(training.alias("training_rows"), "sampled_rows", "test_rows",
                      (training > F.lit(DEFAULT.training_cap)).alias("capped"))


# ------------------------------------------------------------------ trees

def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-7 loan tree: actual and predicted label of every test row (model kept)."""
    b = run_baseline(_loans(spark, data_dir), keep="tree_classifier")
    return b.scored.where(F.col("is_test")).select("application_id", "actual", "predicted")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan tree's predictions on the capped training sample and on the test rows."""
    b = run_baseline(_loans(spark, data_dir))
    return b.scored.select("split", "application_id", "actual", "predicted")


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-8 salary tree: actual and predicted salary of every test row (model kept)."""
    b = run_baseline(_salary(spark, data_dir), keep="tree_regressor")
    return b.scored.where(F.col("is_test")).select("profile_id", "actual", "predicted")


def _metrics(b: Baseline) -> DataFrame:
    """One row of baseline metrics from the scored rows and the split sizes."""
    if b.prep.classification:
        scores = m.accuracy(b.scored, ["split"]).select("split", F.col("accuracy").alias("score"))
        names = ("classification", "decision_tree_classifier", "accuracy")
    else:
        scores = m.r2(b.scored, ["split"]).select("split", F.col("r2").alias("score"))
        names = ("regression", "decision_tree_regressor", "r2")
    sizes = b.rows.select(F.lit("size").alias("split"), F.lit(None).cast("double").alias("score"),
                          F.col("in_sample").cast("long").alias("_s"), F.col("is_test").cast("long").alias("_t"))
    both = scores.withColumn("_s", F.lit(0).cast("long")).withColumn("_t", F.lit(0).cast("long")).unionByName(sizes)
    one = both.agg(F.max(F.when(F.col("split") == "train", F.col("score"))).alias("train_score"),
                   F.max(F.when(F.col("split") == "test", F.col("score"))).alias("test_score"),
                   F.sum("_s").alias("training_sample_size"), F.sum("_t").alias("_test"))
    cap = b.audit.config.training_cap
    capped = F.lit(b.audit.df.count()) - F.col("_test") > F.lit(cap) if cap is not None else F.lit(False)
    return one.select(
        F.lit(names[0]).alias("problem_type"), F.lit(names[1]).alias("model_type"), F.lit(names[2]).alias("metric"),
        "train_score", "test_score",
        round_half_up(F.col("train_score") - F.col("test_score"), 4).alias("train_test_gap"),
        F.col("training_sample_size").cast("long").alias("training_sample_size"),
        capped.alias("capped"))


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole loan baseline: metrics of the depth-7 tree (scored test rows kept)."""
    return _metrics(run_baseline(_loans(spark, data_dir), keep="baseline_model"))


def baseline_regressor_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary baseline: r2 of the depth-8 regression tree on training sample and test rows."""
    return _metrics(run_baseline(_salary(spark, data_dir)))


def career_path_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The career-path baseline: accuracy of a depth-7 tree on a many-class target."""
    return _metrics(run_baseline(_paths(spark, data_dir), keep="career_path_classifier"))


def compare_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a decision tree, a random forest and boosted trees by test accuracy on the loan label.

    All of them learn from every training row; the fitted models are kept.
    """
    audit = _loans(spark, data_dir)
    rows = mdl.full_split(mdl.prepare(audit.df, audit.target, audit.roles, audit.config), audit.config)
    out = new_output_dir(spark, "compare_baseline_models")
    scored = []
    for name, learner in mdl.candidate_models(audit.config).items():
        model = learner.fit(rows.where(F.col("split") == "train"))
        model.write().save(f"{out}/{name}")
        scored.append(model.transform(rows).select(F.lit(name).alias("model_type"), "split", F.col("_y").alias("actual"),
                                                   F.col("prediction").alias("predicted")))
    scores = durable(m.accuracy(reduce(DataFrame.unionByName, scored), ["model_type", "split"]))
    sizes = scores.groupBy("model_type").agg(F.max(F.when(F.col("split") == "train", F.col("rows"))).alias("training_rows"),
                                             F.max(F.when(F.col("split") == "test", F.col("rows"))).alias("test_rows"))
    gaps = m.overfitting(scores, ["model_type"], "accuracy", DEFAULT.overfitting_threshold)
    # One row per model type, so one task can rank them.
    place = F.row_number().over(Window.orderBy(F.desc("test_score"), "model_type"))
    return sizes.join(gaps, "model_type").select("model_type", "training_rows", "test_rows", "train_score", "test_score",
                                                 "gap", "overfitting", place.alias("rank"))


def bias_audit_with_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the loan tree per group of each eligible sensitive attribute, with gaps."""
    audit = _loans(spark, data_dir)
    b = run_baseline(audit)
    prof = profile(audit.cells(features_only=True))
    sens = sensitive_attributes(prof, audit.config)
    attrs = [r["column_name"] for r in sens.orderBy("position").collect()]
    eligible = sens.where("eligible").select(F.col("column_name").alias("attribute"))
    test = b.scored.where(F.col("is_test")).withColumn("correct", F.col("actual") == F.col("predicted"))
    test = test.withColumn("_model", F.lit("tree"))
    groups = fair.group_accuracy(test, ["_model"], attrs, eligible, audit.config)
    disp = fair.accuracy_disparity(groups, ["_model"], audit.config)
    return groups.join(disp.select("_model", "attribute", "max_minus_min", "disparity"), ["_model", "attribute"]).select(
        "attribute", "group_value", "group_rows", "accuracy", "max_minus_min", "disparity")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free numeric loan table the baseline trains on, in table order, plus the label code."""
    audit = _loans(spark, data_dir)
    prep = mdl.prepare(audit.df, audit.target, audit.roles, audit.config)
    cols = [F.col(mdl.Prepared.feature_col(c)).alias(c) for c in prep.features]
    codes = audit.target_dictionary().select(F.col("label").alias(mdl.LABEL_TEXT), F.col("code").cast("int").alias("label"))
    return prep.table.join(codes, mdl.LABEL_TEXT).select(*cols, "label")
