"""Training sets learned from train rows alone, and labels judged by models that never saw them."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableaudit.functions.session import durable
from tableaudit.operators.fitted_cleaning import learn_repairs, repair
from tableaudit.operators.label_errors import suspect_labels
from tableaudit.operators.spellings import category_columns
from tableaudit.plans import training_sets
from tableaudit.plans.training_sets import KEY, current_labelled_loans


@pytest.fixture(scope="module")
def current(spark, sf001):
    return durable(current_labelled_loans(spark, sf001))


def test_the_latest_row_of_each_application_counts(spark, sf001, current):
    rows = spark.read.parquet(f"{sf001}/loan_applications.parquet").toPandas()
    last = rows.sort_values("received_at").drop_duplicates("application_id", keep="last")
    last = last[last.loan_status.notna()].set_index("application_id")
    got = current.toPandas().set_index("application_id")
    assert sorted(got.index) == sorted(last.index)
    assert (got.received_at.sort_index() == last.received_at.sort_index()).all()
    assert (got.loan_status.sort_index() == last.loan_status.sort_index()).all()


def test_repairs_come_from_the_learned_rows_only(spark):
    # Made-up rows: the second table has gaps and outliers that the first has not.
    train = spark.createDataFrame([(float(i), "b" if i % 3 else "a", None, 5, None) for i in range(1, 10)],
                                  "x double, t string, none string, same int, empty double")
    later = spark.createDataFrame([(None, None, "z", 9, 1.0), (float("nan"), "q", None, None, None), (1e9, "a", None, 5, None), (-1e9, "a", None, 5, None)],
                                  train.schema)
    names = train.columns
    repairs = learn_repairs(train, names)
    assert repairs.numbers == {"x": 5.0, "same": 5.0} and repairs.texts == {"t": "b"}
    assert repairs.fences == {"x": (-3.0, 13.0)} and sorted(repairs.emptied) == ["empty", "none"]
    assert [tuple(r) for r in repair(later, repairs, names).collect()] == [
        (5.0, "b", None, 9.0, None), (5.0, "q", None, 5.0, None), (13.0, "a", None, 5.0, None), (-3.0, "a", None, 5.0, None)]
    assert repairs.as_table(spark).count() == 5


def test_training_set_matches_pandas(spark, sf001, current):
    got = training_sets.build_training_set(spark, sf001)
    raw = current.toPandas().set_index("application_id")
    frame = got.toPandas().set_index("application_id")
    assert len(frame) == len(raw)
    for label, part in frame.groupby("loan_status"):
        assert abs((part.split == "test").sum() - len(part) / 5) <= 1
    assert (frame.split == "test").sum() == math.ceil(len(frame) / 5)
    assert frame.approval_score.isna().all()
    train = frame.index[frame.split == "train"]
    for c in ("age", "annual_income", "loan_amount", "term_months", "credit_score", "employment_years", "interest_rate"):
        fill = np.nanmedian(raw.loc[train, c].astype(float))
        whole = raw[c].astype(float).fillna(fill)
        q1, q3 = np.percentile(whole.loc[train], [25, 75])
        if q1 != q3:
            whole = whole.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert np.allclose(frame[c].loc[raw.index], whole), c
    for c in ("gender", "race", "purpose", "notes"):
        counts = raw.loc[train, c].value_counts()
        fill = min(counts.index[counts == counts.max()])
        assert (frame[c].loc[raw.index] == raw[c].fillna(fill)).all(), c
    root = spark.conf.get("tableaudit.output.dir")
    out = max((os.path.join(root, f) for f in os.listdir(root) if f.startswith("build_training_set")), key=os.path.getmtime)
    written = spark.read.parquet(f"{out}/rows")
    assert written.count() == len(frame) and "approval_score" not in written.columns


def test_swapped_labels_are_found(current):
    # 1 % of the labels are swapped here on purpose.
    swap = (F.pmod(F.xxhash64(F.lit("swap"), KEY), F.lit(100)) == 0) & F.col("loan_status").isin("approved", "rejected")
    other = F.when(F.col("loan_status") == "approved", "rejected").otherwise("approved")
    rows = durable(current.withColumn("swapped", swap).withColumn("loan_status", F.when(swap, other).otherwise(F.col("loan_status"))))
    texts = [c for c in category_columns(rows) if c != "loan_status"]
    found = suspect_labels(rows.drop("swapped"), KEY, "loan_status", texts).toPandas()
    swapped = {r[0] for r in rows.where("swapped").select(KEY).collect()}
    assert len(swapped & set(found[KEY])) >= 0.8 * len(swapped)
    assert len(found) <= 0.05 * rows.count()
    assert found.confidence.between(0, 1, inclusive="right").all() and (found.recorded_label != found.suggested_label).all()


def test_no_suspects_without_rows_or_with_one_label(spark):
    rows = spark.createDataFrame([(i, float(i), "a") for i in range(9)], "id long, x double, y string")
    assert suspect_labels(rows, "id", "y", []).count() == 0
    assert suspect_labels(rows.limit(0), "id", "y", []).count() == 0
