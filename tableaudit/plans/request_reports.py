"""The complete audit of every analyze request, for all requests at once.

Requests for the same upload and target share one audit. All audits run together, keyed by
``ds``: the quality checks, one decision tree each, fairness on its test rows, chart tables
and advice. A stored report is a list of items (request_id, section, item, content), the content
being one row of the section as JSON.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.columns import round_half_up
from ..functions.session import durable, folder_tasks, new_output_dir, together
from ..operators import distributions as dist
from ..operators import fairness as fair
from ..operators import metrics as m
from ..operators import quality as q
from ..operators.profile import sensitive_attributes
from ..operators.sampling import split_tables
from ..operators.table_trees import binned_features, grow_trees, predict
from .upload_jobs import Uploads, _analyses, _findings, _request_cells, _validation

REPORT_COLUMNS = ("request_id bigint, status string, labelled_rows bigint, issues_fired int, problem_type string, "
                  "train_score double, test_score double, unfair_attributes array<string>, advice array<string>")


def _items(section: str, df: DataFrame, *order: str | Column) -> DataFrame:
    """A section's rows as report items, numbered within their report."""
    content = F.to_json(F.struct(*[c for c in df.columns if c != "ds"]), {"ignoreNullFields": "false"})
    item = F.row_number().over(Window.partitionBy("ds").orderBy(*order)) if order else F.lit(1)
    return df.select("ds", F.lit(section).alias("section"), item.cast("int").alias("item"), content.alias("content"))


def _quality_sections(found: dict[str, DataFrame], labelled: DataFrame, features: DataFrame) -> list[DataFrame]:
    """Statistics, per-column findings and chart data of every audit."""
    prof, kinds, counts = found["profile"], found["kinds"], found["class_counts"]
    targets = labelled.groupBy("ds").agg(F.first("target_column").alias("target"))
    feature = F.col("column_name") != F.col("target")
    names = lambda *kind: F.array_sort(F.collect_list(F.when(feature & F.col("kind").isin(*kind), F.struct("position", "column_name"))))["column_name"]
    statistics = (prof.join(targets, "ds").groupBy("ds", "target")
                  .agg(F.max("rows").alias("rows"), F.count("*").alias("columns"), names("numerical").alias("numerical_features"),
                       names("categorical").alias("categorical_features"), names("boolean").alias("boolean_features"))
                  .join(kinds.select("ds", F.col("tkind").alias("target_type"), "classification"), "ds"))
    numbers = labelled.join(kinds.where(~F.col("classification")).select("ds"), "ds", "left_semi").select("ds", F.col("tnum").alias("x"))
    values = q.numeric_values(features)
    place = F.dense_rank().over(Window.partitionBy("ds").orderBy("position"))
    first = (values.select("ds", "position").distinct().withColumn("_place", place)
             .where(F.col("_place") <= DEFAULT.histogram_features).drop("_place"))
    shown = dist.histograms(values.join(first, ["ds", "position"], "left_semi"), ["ds", "position", "column_name"], DEFAULT.histogram_bins)
    return [
        _items("dataset_statistics", statistics),
        _items("missing_values", q.missing_by_column(prof), "position"),
        _items("completeness", found["completeness"]),
        _items("duplicates", found["duplicates"]),
        _items("class_distribution", q.class_distribution(counts), "rank"),
        _items("class_imbalance", found["imbalance"]),
        _items("target_statistics", q.target_statistics(numbers)),
        _items("target_distribution", dist.histograms(numbers, ["ds"], DEFAULT.histogram_bins), "bin"),
        _items("outliers", found["outliers"], "position"),
        _items("potential_leakage", found["leakage"], "position"),
        _items("quality_summary", found["summary"], "check_name"),
        _items("feature_distributions", shown, "position", "bin"),
    ]


def _model(found: dict[str, DataFrame], labelled: DataFrame, features: DataFrame) -> dict[str, DataFrame]:
    """A tree per audit, its scores, predictions and the accuracy of each sensitive group."""
    c = DEFAULT
    prof = found["profile"].join(features.select("ds", "position").distinct(), ["ds", "position"])
    rows, used = binned_features(features, prof, found["medians"], c.high_cardinality, c.max_bins)
    kinds = found["kinds"].select("ds", "classification")
    # An infinite regression target has no mean to predict.
    finite = (labelled.join(kinds, "ds").groupBy("ds", "classification").agg(F.max(F.abs("tnum")).alias("most"))
              .where(F.col("classification") | (F.col("most") < float("inf"))).select("ds", "classification"))
    known = (labelled.join(finite, "ds").select("ds", "row_id", F.when(F.col("classification"), F.col("label")).alias("label"), F.col("tnum").alias("y")))
    split = durable(split_tables(known, c.seed, c.test_share_denominator).join(rows, ["ds", "row_id"]))
    train = split.where(~F.col("is_test"))
    trees = grow_trees(train, c.classifier_depth, c.regressor_depth)
    scored = durable(predict(split, train, trees, max(c.classifier_depth, c.regressor_depth)).select(
        "ds", "row_id", F.when(F.col("is_test"), "test").otherwise("train").alias("split"), "label", "y",
        "predicted_label", "predicted_y"))
    classes, numbers = scored.where(F.col("label").isNotNull()), scored.where(F.col("label").isNull())
    scores = (m.accuracy(classes, ["ds", "split"], "label", "predicted_label").select("ds", "split", F.col("accuracy").alias("score"))
              .unionByName(m.r2(numbers, ["ds", "split"], "y", "predicted_y").select("ds", "split", F.col("r2").alias("score"))))
    metrics = durable(m.overfitting(scores, ["ds"], "score", c.overfitting_threshold))

    test = classes.where(F.col("split") == "test")
    sensitive = sensitive_attributes(prof, c)
    attributes = (features.join(sensitive.where("eligible").select("ds", "position"), ["ds", "position"], "left_semi")
                  .select("ds", "row_id", F.col("position").alias("attr_position"), F.col("column_name").alias("attribute"), F.col("val").alias("group_value"))
                  .join(test.select("ds", "row_id", (F.col("label") == F.col("predicted_label")).alias("correct")), ["ds", "row_id"]))
    groups = durable(fair.accuracies(fair.large_groups(attributes, ["ds"], [F.count_if("correct").alias("correct_rows")], c), ["ds"]))
    matrix = m.confusion_matrix(m.top_label_rows(test, ["ds"], c.matrix_classes, "label", "predicted_label"), ["ds"], "label", "predicted_label")
    order = Window.partitionBy("ds").orderBy(m.seeded_order(c.seed, F.col("row_id")), "row_id")
    points = (numbers.where(F.col("split") == "test").withColumn("_at", F.row_number().over(order))
              .where(F.col("_at") <= c.scatter_points).select("ds", F.col("y").alias("actual"), F.col("predicted_y").alias("predicted")))
    return {"metrics": metrics, "groups": groups, "disparity": fair.accuracy_disparity(groups, ["ds"], c), "sensitive": sensitive,
            "matrix": matrix, "points": points, "used": used}


def _model_sections(model: dict[str, DataFrame]) -> list[DataFrame]:
    return [
        _items("model_metrics", model["metrics"]),
        _items("model_features", model["used"], "position"),
        _items("sensitive_attributes", model["sensitive"], "position"),
        _items("bias_groups", model["groups"], "attr_position", "group_value"),
        _items("bias_metrics", model["disparity"], "attr_position"),
        _items("prediction_vs_actual", model["matrix"], "actual", "predicted"),
        _items("prediction_vs_actual", model["points"], "actual", "predicted"),
    ]


def _advice(found: dict[str, DataFrame], model: dict[str, DataFrame] | None) -> DataFrame:
    """Advice per audit in a fixed order: ds, rank, rule, subject, value."""
    none = lambda kind: F.lit(None).cast(kind)
    checks = found["summary"].where("flagged").join(found["duplicates"].select("ds", "duplicate_percent"), "ds", "left")
    value = (F.when(F.col("check_name") == "duplicates", round_half_up(F.col("duplicate_percent"), 1))
             .when(F.col("check_name") == "imbalance", round_half_up(100 * F.col("magnitude"), 1)).otherwise(F.col("magnitude")))
    first = lambda df: df.groupBy("ds").agg(F.array_join(F.slice(F.array_sort(F.collect_list(F.struct("position", "column_name")))["column_name"], 1, 3), ", ").alias("subject"))
    named = (first(found["outliers"]).withColumn("check_name", F.lit("outliers"))
             .unionByName(first(found["leakage"]).withColumn("check_name", F.lit("leakage"))))
    order = F.array_position(F.array(*[F.lit(x) for x in ("missing", "duplicates", "imbalance", "outliers", "leakage")]), F.col("check_name"))
    fired = checks.join(named, ["ds", "check_name"], "left").select(
        "ds", order.cast("int").alias("place"), F.lit(0).alias("at"), F.col("check_name").alias("rule"), "subject", value.alias("value"))
    if model:
        fired = fired.unionByName(model["metrics"].where("overfitting").select(
            "ds", F.lit(6).alias("place"), F.lit(0).alias("at"), F.lit("overfitting").alias("rule"), none("string").alias("subject"), F.col("gap").alias("value")))
        fired = fired.unionByName(model["disparity"].where("disparity").select(
            "ds", F.lit(7).alias("place"), F.col("attr_position").alias("at"), F.lit("disparity").alias("rule"), F.col("attribute").alias("subject"),
            round_half_up(F.col("max_minus_min"), 2).alias("value")))
    clear = found["rows"].join(fired, "ds", "left_anti").select(
        "ds", F.lit(8).alias("place"), F.lit(0).alias("at"), F.lit("all_clear").alias("rule"), none("string").alias("subject"), none("double").alias("value"))
    # An audit has at most a few pieces of advice: one per rule and sensitive attribute.
    rank = F.row_number().over(Window.partitionBy("ds").orderBy("place", "at")).cast("int")
    return fired.unionByName(clear).select("ds", rank.alias("rank"), "rule", "subject", "value")


def write_reports(u: Uploads, out: str) -> DataFrame:
    """Write the report of every analyze request of ``u`` under ``out``, one folder per request_id,
    and return one summary row per request (see REPORT_COLUMNS).

    Should fitting the trees fail, reports keep all other sections and say so in a warning.
    """
    requests, audits = durable(_validation(u)), durable(_analyses(u))
    kept, labelled = _request_cells(u, u.typed)
    found = _findings(kept, labelled, u.few_numeric_groups)
    reused = ("summary", "rows", "profile", "duplicates", "outliers", "leakage", "kinds", "medians")
    found |= zip(reused, together(u.spark, *[partial(durable, found[k]) for k in reused]))
    features = kept.where(F.col("column_name") != F.col("target_column"))
    target = labelled.join(audits.select("ds", "target_column").distinct(), "ds")
    warnings = []
    try:
        model = _model(found, labelled, features)
        sections = _model_sections(model)
        no_model = found["rows"].join(model["metrics"], "ds", "left_anti").select("ds", F.lit("no feature can be used by a model").alias("warning"))
        judged = found["kinds"].where("classification").select("ds").join(model["sensitive"], "ds", "left_anti")
        warnings += [no_model, judged.select("ds", F.lit("no sensitive attribute found").alias("warning")),
                     found["kinds"].where(~F.col("classification")).select("ds", F.lit("regression target: fairness is not evaluated").alias("warning"))]
    except Exception as exc:  # whatever a fit may raise, the findings are kept
        model, sections = None, []
        warnings.append(found["rows"].select("ds", F.lit(f"model: {type(exc).__name__}: {str(exc)[:200]}").alias("warning")))
    advice = durable(_advice(found, model))
    sections += [*_quality_sections(found, target, features), _items("recommendations", advice, "rank"),
                 *[_items("warnings", w) for w in warnings]]
    items = sections[0]
    for section in sections[1:]:
        items = items.unionByName(section)
    reports = audits.select("request_id", "ds").join(items, "ds").drop("ds")
    status = requests.select("request_id", F.lit("validation").alias("section"), F.lit(1).alias("item"),
                             F.to_json(F.struct("status", "reason", "rows", "labelled_rows", "target_column"), {"ignoreNullFields": "false"}).alias("content"))
    (reports.unionByName(status).repartition(folder_tasks(u.spark), "request_id")
     .sortWithinPartitions("request_id", "section", "item").write.partitionBy("request_id").parquet(out))

    fired = found["summary"].groupBy("ds").agg(F.max("issues_fired").cast("int").alias("issues_fired"))
    rules = advice.groupBy("ds").agg(F.array_distinct(F.array_sort(F.collect_list(F.struct("rank", "rule")))["rule"]).alias("advice"))
    summary = (found["rows"].select("ds", F.col("n").alias("labelled_rows")).join(fired, "ds").join(rules, "ds")
               .join(found["kinds"].select("ds", F.when(F.col("classification"), "classification").otherwise("regression").alias("problem_type")), "ds"))
    if model:
        unfair = model["disparity"].where("disparity").groupBy("ds").agg(
            F.array_sort(F.collect_list(F.struct("attr_position", "attribute")))["attribute"].alias("unfair_attributes"))
        summary = summary.join(model["metrics"].select("ds", "train_score", "test_score"), "ds", "left").join(unfair, "ds", "left")
    else:
        summary = summary.selectExpr("*", "cast(null as double) train_score", "cast(null as double) test_score", "cast(null as array<string>) unfair_attributes")
    summary = summary.withColumn("unfair_attributes", F.coalesce("unfair_attributes", F.array().cast("array<string>")))
    names = [c.split()[0] for c in REPORT_COLUMNS.split(", ")]
    return (requests.select("request_id", "status").join(audits.select("request_id", "ds"), "request_id", "left")
            .join(summary, "ds", "left").select(*names))


def analyze_request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the upload of every analyze request, store one full report per request, and return
    what each found: one row per request, with nulls where validation failed."""
    return write_reports(Uploads.requested(spark, data_dir, "analyze"), new_output_dir(spark, "analyze_request_reports"))
