"""The full audit of one table and target: validation, statistics, the five
checks, a baseline tree, fairness of its test predictions, chart tables and
advice.

Every section is a small Spark result (per column, class or group); a model
failure becomes a warning and the other sections still return.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, AuditConfig
from ..functions.columns import CATEGORICAL, NUMERICAL, col, missing
from ..operators import distributions as dist
from ..operators import fairness as fair
from ..operators import metrics as m
from ..operators import quality as q
from ..operators.profile import profile, sensitive_attributes
from ..operators.quantiles import exact_quantiles, quartile_fences
from ..operators.report import ADVICE_SCHEMA, advice
from ..operators.report import quality_summary as summarize
from .baseline import _metrics, run_baseline
from .loan_audit import LOAN_TARGET, LOANS, _correlations
from .tables import TableAudit, read_table


@dataclass
class AuditReport:
    validation_status: str
    warnings: list[str] = field(default_factory=list)
    sections: dict[str, DataFrame] = field(default_factory=dict)

    def to_dict(self) -> dict:
        """Collect every section (each is small) into plain Python values."""
        out = {"validation_status": self.validation_status, "warnings": list(self.warnings)}
        for name, df in self.sections.items():
            out[name] = [r.asDict(recursive=True) for r in df.collect()]
        return out


def validate(df: DataFrame, target: str | None, config: AuditConfig = DEFAULT) -> tuple[str, str | None, int, int]:
    """(status, reason, rows, labelled rows): failed without a target name, error for an
    unknown target or fewer than the minimum labelled rows, else passed."""
    rows = df.count()
    if not target:
        return "failed", "no_target", rows, 0
    if target not in df.columns:
        return "error", "unknown_target", rows, 0
    labelled = df.where(~missing(col(target), df.schema[target].dataType)).count()
    if labelled < config.min_labelled_rows:
        return "error", "too_few_labels", rows, labelled
    return "passed", None, rows, labelled


def analyze(df: DataFrame, target: str, ds: str = "table", config: AuditConfig = DEFAULT) -> AuditReport:
    """Audit ``df`` with ``target`` as the label."""
    status, reason, rows, labelled = validate(df, target, config)
    report = AuditReport(status)
    if status != "passed":
        report.warnings.append(f"validation: {reason}")
        return report
    if labelled < rows:
        report.warnings.append(f"{rows - labelled} rows without a target were removed")
    spark = df.sparkSession
    audit = TableAudit(df, ds, target, config)
    numerical = audit.features(NUMERICAL)
    categorical = audit.features(CATEGORICAL)
    target_type = NUMERICAL if audit.target_is_numeric else CATEGORICAL
    s = report.sections
    s["dataset_statistics"] = audit.rows.select(
        F.col("n").alias("rows"), F.lit(len(audit.columns)).alias("columns"),
        F.lit(len(audit.columns) - 1).alias("feature_count"),
        F.array(*[F.lit(c) for c in numerical]).cast("array<string>").alias("numerical_features"),
        F.array(*[F.lit(c) for c in categorical]).cast("array<string>").alias("categorical_features"),
        F.lit(target).alias("target"), F.lit(target_type).alias("target_type"))

    miss = audit.missing_profile()
    complete = q.completeness(miss)
    dups = q.table_duplicates(audit.df, ds)
    keys = ["ds", "position", "column_name"]
    values = audit.numeric_values()
    qs = exact_quantiles(values, keys, [0.25, 0.5, 0.75], config.quantile_accuracy, few_groups=True)
    fences = quartile_fences(qs, keys, config.iqr_multiplier)
    med = qs.where(F.col("prob") == 0.5).select(*keys, F.col("q").alias("median"))
    outl = q.outliers(values, audit.rows, config, fences=fences, few_groups=True)
    leak = q.leakage(_correlations(audit, med), config)
    few = audit.df.select(col(target)).distinct().limit(config.max_classes_numeric_target + 1).count()
    classification = not audit.target_is_numeric or few <= config.max_classes_numeric_target
    counts = q.class_counts(audit.labels()) if classification else None
    imbalance = q.class_imbalance(counts, config) if classification else None
    s["missing_values"] = q.missing_by_column(miss).drop("ds")
    s["completeness"] = complete.drop("ds")
    s["duplicates"] = dups.drop("ds")
    if classification:
        s["class_distribution"] = q.class_distribution(counts).drop("ds")
        s["class_imbalance"] = imbalance.drop("ds")
    else:
        tv = audit.df.select(F.lit(ds).alias("ds"), col(target).cast("double").alias("x"))
        s["target_statistics"] = q.target_statistics(tv).drop("ds")
    s["outliers"] = outl.drop("ds")
    s["potential_leakage"] = leak.drop("ds")
    s["quality_summary"] = summarize(audit.rows, complete, dups, imbalance, outl, leak).drop("ds")

    # Chart tables.
    s["missing_series"] = q.missing_by_column(miss).select("position", "column_name", "missing_count")
    if classification:
        s["target_distribution"] = counts.select(F.col("label").alias("class_label"), "row_count")
    else:
        tv = audit.df.select(F.lit(ds).alias("ds"), col(target).cast("double").alias("x"))
        s["target_distribution"] = dist.histograms(tv, ["ds"], config.histogram_bins, few_groups=True).drop("ds")
    first = values.select("ds", "position").distinct().orderBy("position").limit(config.histogram_features)
    s["feature_distributions"] = dist.histograms(values.join(F.broadcast(first), ["ds", "position"], "left_semi"), keys,
                                                 config.histogram_bins, few_groups=True).drop("ds", "position")

    gap, disparities = None, []
    try:
        b = run_baseline(audit)
        report.warnings.extend(b.prep.warnings)
        s["model_metrics"] = _metrics(b)
        gap = s["model_metrics"].first()["train_test_gap"]
        test = b.scored.where(F.col("is_test"))
        if b.prep.classification:
            if audit.labels().distinct().limit(config.matrix_classes + 1).count() > config.matrix_classes:
                cm = m.top_label_confusion(test, config.matrix_classes).withColumn("_m", F.lit(1))
            else:
                cm = m.confusion_matrix(test.withColumn("_m", F.lit(1)), ["_m"])
            s["prediction_vs_actual"] = m.with_share_of_max(cm, ["_m"]).drop("_m")
            prof = profile(audit.cells(features_only=True))
            sens = sensitive_attributes(prof, config)
            attrs = [r["column_name"] for r in sens.orderBy("position").collect()]
            if attrs:
                eligible = sens.where("eligible").select(F.col("column_name").alias("attribute"))
                scored = test.withColumn("correct", F.col("actual") == F.col("predicted")).withColumn("_m", F.lit(1))
                groups = fair.group_accuracy(scored, ["_m"], attrs, eligible, config)
                disp = fair.accuracy_disparity(groups, ["_m"], config)
                s["bias_groups"] = groups.drop("_m", "attr_position")
                s["bias_metrics"] = disp.drop("_m")
                disparities = [(r["attribute"], r["max_minus_min"]) for r in
                               disp.where("disparity").orderBy("attr_position").collect()]
            else:
                report.warnings.append("no sensitive attribute found; fairness not evaluated")
        else:
            sample = (test.orderBy(m.seeded_order(config.seed, F.col("actual"), F.col("predicted")))
                      .limit(config.scatter_points).select("actual", "predicted"))
            s["prediction_vs_actual"] = m.with_joint_range(sample)
            report.warnings.append("regression target; fairness not evaluated")
    except Exception as exc:  # a model failure must not hide the other sections
        report.warnings.append(f"model: {exc.__class__.__name__}: {str(exc).splitlines()[0][:200]}")

    summary = {r["check_name"]: r for r in s["quality_summary"].collect()}
    dup = dups.first()
    outlier_cols = [r["column_name"] for r in outl.orderBy("position").collect()]
    leak_cols = [r["column_name"] for r in leak.orderBy("position").collect()]
    rows = advice(int(summary["missing"]["magnitude"] or 0), int(dup["duplicate_count"]), dup["duplicate_percent"],
                  summary["imbalance"]["magnitude"], bool(summary["imbalance"]["flagged"]),
                  outlier_cols, leak_cols, gap, disparities, config.overfitting_threshold)
    s["recommendations"] = spark.createDataFrame(rows, ADVICE_SCHEMA)
    return report


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full audit of the loan table with loan_status as target: one row per section,
    its rows as JSON."""
    report = analyze(read_table(spark, data_dir, LOANS), LOAN_TARGET, LOANS)
    d = report.to_dict()
    rows = [("validation_status", json.dumps(d.pop("validation_status"))),
            ("warnings", json.dumps(d.pop("warnings")))]
    rows += [(k, json.dumps(v, default=str, sort_keys=True)) for k, v in d.items()]
    return spark.createDataFrame(rows, "section string, content string")
