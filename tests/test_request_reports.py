"""Trees grown for many tables at once against a plain tree, and the reports built on them."""

import glob
import json
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import sampling
from tableaudit.plans import request_reports
from tableaudit.plans.upload_jobs import Uploads, quality_summary_per_upload, validate_audit_requests


def _score(rows):
    """Sum over classes of the squared weight, per row."""
    weights = defaultdict(float)
    for _, label, w in rows:
        weights[label] += w
    return sum(w * w for w in weights.values()) / len(rows)


def _plain_tree(rows, depth, node=1):
    """node -> (feature, bin) of the best cuts of rows (bins, class, weight)."""
    best, whole = None, _score(rows)
    for f in range(len(rows[0][0])):
        for t in sorted({r[0][f] for r in rows})[:-1]:
            left, right = [r for r in rows if r[0][f] <= t], [r for r in rows if r[0][f] > t]
            gain = _score(left) + _score(right) - whole
            if gain > 1e-9 * (whole + 1e-9) and (best is None or gain > best[0] + 1e-9):
                best = gain, f, t, left, right
    if not best or not depth:
        return {}
    _, f, t, left, right = best
    return {node: (f, t)} | _plain_tree(left, depth - 1, 2 * node) | _plain_tree(right, depth - 1, 2 * node + 1)


def _leaf(splits, b):
    node = 1
    while node in splits:
        f, t = splits[node]
        node = 2 * node + (b[f] > t)
    return node


def _achieved(splits, rows):
    leaves = defaultdict(list)
    for r in rows:
        leaves[_leaf(splits, r[0])].append(r)
    return sum(_score(part) for part in leaves.values())


def test_each_table_is_split_by_its_own_classes(spark):
    rows = ([("a", i, "xy"[i % 10 == 0]) for i in range(100)] + [("b", i, "z" if i else "lone") for i in range(11)] + [("c", i, None) for i in range(23)])
    split = sampling.split_tables(spark.createDataFrame(rows, "ds string, row_id long, label string"), 1).where("is_test").collect()
    assert Counter(r["ds"] for r in split) == {"a": 20, "b": 3, "c": 5}
    assert Counter(r["label"] for r in split if r["ds"] == "a") == {"x": 18, "y": 2}


@pytest.fixture(scope="module")
def reports(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports") / "items")
    summary = request_reports.write_reports(Uploads.requested(spark, sf001, "analyze"), out).toPandas().set_index("request_id")
    items = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(out).orderBy("item").collect():
        items[r["request_id"]][r["section"]].append(json.loads(r["content"]))
    return summary, items


def test_every_analyze_request_has_a_report(spark, sf001, reports):
    summary, items = reports
    checked = validate_audit_requests(spark, sf001).toPandas().set_index("request_id")
    assert summary.status.to_dict() == checked.status.to_dict() and set(items) == set(summary.index)
    later = [c for c in summary.columns if c != "status"]
    assert summary[summary.status != "passed"][later].isna().all(axis=None)
    fired = quality_summary_per_upload(spark, sf001).groupBy("request_id").agg(F.count_if("flagged").alias("n")).collect()
    passed = summary[summary.status == "passed"]
    assert {r["request_id"]: r["n"] for r in fired} == passed.issues_fired.astype(int).to_dict()
    assert passed.labelled_rows.astype(int).to_dict() == checked.labelled_rows[passed.index].astype(int).to_dict()


def test_reports_hold_all_sections_and_agree_with_their_summary(reports):
    summary, items = reports
    for i, row in summary[summary.status == "passed"].iterrows():
        report = items[i]
        assert {"validation", "dataset_statistics", "completeness", "duplicates", "quality_summary", "recommendations", "model_metrics"} <= set(report)
        metrics = report["model_metrics"][0]
        assert (metrics["train_score"], metrics["test_score"]) == (row.train_score, row.test_score)
        assert 0 < row.train_score <= 1
        rows = report["dataset_statistics"][0]["rows"]
        shown = report["prediction_vs_actual"]
        if row.problem_type == "classification":
            assert sum(c["row_count"] for c in report["class_distribution"]) == rows
            assert sum(p["row_count"] for p in shown) <= -(-rows // 5)
        else:
            assert len(shown) == min(200, -(-rows // 5)) and not len(row.unfair_attributes)
            assert sum(b["row_count"] for b in report["target_distribution"]) == rows
        assert list(row.unfair_attributes) == [b["attribute"] for b in report.get("bias_metrics", []) if b["disparity"]]
        assert list(row.advice) == list(dict.fromkeys(r["rule"] for r in report["recommendations"]))
    assert any(len(a) for a in summary.unfair_attributes.dropna())


def test_reports_survive_a_failing_model(spark, sf0001, scratch, monkeypatch):
    def fail(*_):
        raise ValueError("made up for the test")
    monkeypatch.setattr(request_reports, "grow_trees", fail)
    out = os.path.join(scratch, "items")
    found = request_reports.write_reports(Uploads.requested(spark, sf0001, "analyze"), out).where("status = 'passed'").collect()
    assert found and all(r["train_score"] is None and r["advice"] and r["unfair_attributes"] == [] for r in found)
    assert glob.glob(f"{out}/request_id={found[0]['request_id']}/*.parquet")
    assert spark.read.parquet(out).where("section = 'warnings' and content like '%made up for the test%'").count() == len(found)
