"""Baseline trees, the streaming monitors across restarts, and the request queue across a stop."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tableaudit.plans import baseline


def test_loan_tree_beats_ninety_percent(spark, sf001):
    rows = baseline.tree_classifier(spark, sf001).collect()
    assert len(rows) >= 1000
    acc = sum(r["actual"] == r["predicted"] for r in rows) / len(rows)
    assert acc >= 0.9
    labels = {r["actual"] for r in rows}
    assert {r["predicted"] for r in rows} <= labels | {"Approved", "approved", "rejected"}


def test_regressor_predicts_within_training_range(spark, sf001):
    b = baseline.run_baseline(baseline._salary(spark, sf001))
    train = b.scored.where(F.col("split") == "train").agg(F.min("actual"), F.max("actual")).first()
    test = b.scored.where(F.col("split") == "test").agg(F.min("predicted"), F.max("predicted")).first()
    assert train[0] <= test[0] and test[1] <= train[1]


def test_separable_target_scores_near_one(spark):
    rows = [(float(i), "hi" if i >= 500 else "lo") for i in range(1000)]
    df = spark.createDataFrame(rows, "x double, y string")
    from tableaudit.plans.tables import TableAudit
    m = baseline._metrics(baseline.run_baseline(TableAudit(df, "t", "y"))).first()
    assert m["test_score"] >= 0.99 and m["training_sample_size"] == 800


def _arrival_files(src, dst, parts=4):
    """Split a stored table into files in arrival order, as an export would deliver them."""
    table = pq.read_table(src).sort_by("received_at")
    os.makedirs(dst)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))
