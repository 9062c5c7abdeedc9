"""Jobs without a SQL statement, checked against brute-force computations in pandas."""

import io
import os

import numpy as np
import pandas as pd
import pytest

from tableaudit.plans import loan_audit as la
from tableaudit.plans import upload_jobs as uj
from tableaudit.sources.readers import extension


@pytest.fixture(scope="module")
def csv_frames(sf001):
    """Each stored CSV upload that pandas reads, as text cells (its missing tokens become NaN)."""
    uploads = pd.read_parquet(os.path.join(sf001, "uploads.parquet"))
    frames = {}
    for _, u in uploads.iterrows():
        if extension(u.file_name) != "csv" or not len(u.content):
            continue
        try:
            frames[u.upload_id] = pd.read_csv(io.BytesIO(bytes(u.content)), dtype=str, keep_default_na=True)
        except Exception:
            continue
    assert len(frames) > 5
    return frames


def test_missing_values_per_upload_match_pandas(spark, sf001, csv_frames):
    got = uj.missing_values_per_upload(spark, sf001).toPandas()
    for uid, frame in csv_frames.items():
        mine = got[got.upload_id == uid].set_index("column_position")
        want = {p + 1: int(frame.iloc[:, p].isna().sum()) for p in range(frame.shape[1])}
        want = {p: n for p, n in want.items() if n > 0}
        assert set(mine.index) == set(want), uid
        for p, n in want.items():
            assert mine.at[p, "missing_count"] == n
            assert mine.at[p, "missing_percent"] == pytest.approx(100.0 * n / len(frame), abs=0.0051)


def _kind(values: pd.Series) -> str:
    """The type rule spelled out cell by cell: booleans and integers need every cell present."""
    present = values.dropna()
    if present.empty:
        return "double"
    full = len(present) == len(values)
    if full and present.str.lower().isin(["true", "false"]).all():
        return "boolean"

    def is_int(s):
        t = s.strip()
        return t.lstrip("+-").isdigit()

    def is_num(s):
        try:
            return np.isfinite(float(s)) or s.strip().lower().lstrip("+-") in ("inf", "infinity", "nan")
        except ValueError:
            return False

    if full and present.map(is_int).all():
        return "bigint"
    if present.map(is_num).all():
        return "double"
    return "string"


def test_upload_schemas_follow_the_type_rule(spark, sf001, csv_frames):
    got = uj.upload_schemas(spark, sf001).toPandas()
    checked = 0
    for uid, frame in csv_frames.items():
        mine = got[got.upload_id == uid].set_index("column_position")
        assert sorted(mine.index) == list(range(1, frame.shape[1] + 1))
        for p in range(frame.shape[1]):
            assert mine.at[p + 1, "inferred_type"] == _kind(frame.iloc[:, p]), (uid, p + 1)
            checked += 1
    assert checked > 20


def test_sketch_quartiles_are_within_rank_error_and_count_exactly(spark, sf001):
    got = la.approx_iqr_outliers(spark, sf001).toPandas().set_index("column_name")
    loans = pd.read_parquet(os.path.join(sf001, "loan_applications.parquet"))
    # The audit measures labelled rows only: a missing loan_status drops the row.
    loans = loans[loans["loan_status"].notna()]
    assert len(got) > 0
    for name, r in got.iterrows():
        x = pd.to_numeric(loans[name], errors="coerce").astype(float)
        x = np.sort(x[np.isfinite(x)].to_numpy())
        n = len(x)
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            # Ranks of values equal to the sketch answer must reach the wanted rank within
            # the sketch's rank error (1/10000 of the rows), plus one row for rounding.
            lo = np.searchsorted(x, q, "left")
            hi = np.searchsorted(x, q, "right")
            slack = n / 10000 + 1
            assert lo - slack <= p * (n - 1) <= hi + slack, (name, p)
        outside = int(((x < r["lower"]) | (x > r["upper"])).sum())
        assert r["outlier_count"] == outside, name
        assert r["lower"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))
        assert r["upper"] == pytest.approx(r["q3"] + 1.5 * (r["q3"] - r["q1"]))


KEYWORDS = ("target", "label", "class", "output", "result", "outcome", "predict", "y")


def _score(frame: pd.DataFrame, p: int) -> tuple[int, str]:
    """Target score of column ``p`` (0-based) and its role, computed cell by cell."""
    name = str(frame.columns[p])
    values = frame.iloc[:, p]
    kind = _kind(values)
    present = values.dropna()
    if kind in ("bigint", "double"):
        distinct = pd.to_numeric(present, errors="coerce").nunique()
    elif kind == "boolean":
        distinct = present.str.lower().nunique()
    else:
        distinct = present.nunique()
    score = 0
    if any(k in name.lower() for k in KEYWORDS):
        score += 40
    if p == frame.shape[1] - 1:
        score += 20
    if kind in ("bigint", "double", "boolean") and 2 <= distinct <= 10:
        score += 25
    if kind == "string" and 2 <= distinct <= 20:
        score += 20
    if len(values) and values.isna().mean() > 0.3:
        score -= 30
    if distinct <= 1:
        score -= 50
    # A gap-free boolean is numeric for both the +25 rule and the reported role.
    return score, ("numerical" if kind in ("bigint", "double", "boolean") else "categorical")


def test_suggested_targets_for_uploads_match_a_cell_by_cell_score(spark, sf001, csv_frames):
    got = uj.suggest_targets_for_uploads(spark, sf001).toPandas()
    for uid, frame in csv_frames.items():
        scored = sorted(((-_score(frame, p)[0], p) for p in range(frame.shape[1])))[:3]
        mine = got[got.upload_id == uid].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(scored) + 1)), uid
        for (neg, p), (_, r) in zip(scored, mine.iterrows()):
            assert r["score"] == -neg, (uid, p)
            assert r["column_name"] == str(frame.columns[p]), (uid, p)
            assert r["column_type"] == _score(frame, p)[1], (uid, p)


def test_per_upload_checks_equal_the_wide_table_checks(spark):
    """The long-form per-upload path and the typed wide-table path audit the same table alike."""
    import datetime

    from pyspark.sql import types as T

    from tableaudit.plans.loan_cleaning import table_quality
    from tableaudit.plans.tables import TableAudit

    # Made-up table for the test: gaps, repeated rows, an outlier, a gap-free boolean and
    # a text target with two missing labels, and a score that nearly repeats the label.
    rows = []
    for i in range(40):
        amount = None if i % 7 == 3 else float(10 + (i * 37) % 23) + (500.0 if i == 5 else 0.0)
        city = None if i % 9 == 4 else ["north", "south", "east"][i % 3]
        label = None if i in (11, 29) else ("yes" if (i * 5) % 3 == 0 else "no")
        score = (1.0 if label == "yes" else 0.0) + (i % 3) * 0.01
        rows.append((amount, i % 6, city, i % 2 == 0, score, label))
    rows += rows[:4]
    text = "amount,visits,city,member,score,label\n" + "".join(
        ",".join("" if v is None else str(v) for v in r) + "\n" for r in rows)
    when = datetime.datetime(2024, 1, 1)
    uploads = spark.createDataFrame([(7, "made_up.csv", when, bytearray(text.encode()))],
                                    "upload_id bigint, file_name string, uploaded_at timestamp, content binary")
    requests = spark.createDataFrame([(70, 7, "analyze", "label", when)],
                                     "request_id bigint, upload_id bigint, action string, target_column string, "
                                     "requested_at timestamp")
    u = uj.Uploads(spark, "unused", uploads=uploads, requests=requests)
    kept, labelled = uj._request_cells(u, u.typed)
    long_form = {r["check_name"]: (r["flagged"], r["magnitude"])
                 for r in uj._request_quality(kept, labelled).collect()}

    schema = T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("visits", T.LongType()),
                           T.StructField("city", T.StringType()), T.StructField("member", T.BooleanType()),
                           T.StructField("score", T.DoubleType()), T.StructField("label", T.StringType())])
    wide_df = spark.createDataFrame(rows, schema)
    wide = {r["check_name"]: (r["flagged"], r["magnitude"])
            for r in table_quality(TableAudit(wide_df, "made_up", "label")).collect()}
    assert set(long_form) == set(wide) and len(wide) == 5
    assert wide["leakage"][0] and wide["duplicates"][0] and wide["outliers"][0]
    for name, (flagged, magnitude) in wide.items():
        assert long_form[name][0] == flagged, name
        assert long_form[name][1] == pytest.approx(magnitude, abs=1e-9), name
