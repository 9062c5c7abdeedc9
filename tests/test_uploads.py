"""Upload jobs over the stored uploads table, checked against independent readers."""

import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableaudit.plans import upload_jobs as uj
from tableaudit.sources.readers import extension


@pytest.fixture(scope="module")
def uploads(sf001):
    return pd.read_parquet(os.path.join(sf001, "uploads.parquet"))


def test_csv_cells_match_pandas(spark, sf001, uploads):
    got = uj.csv_scan(spark, sf001).toPandas()
    checked = 0
    for _, u in uploads.iterrows():
        if extension(u.file_name) != "csv" or not len(u.content):
            continue
        try:
            frame = pd.read_csv(io.BytesIO(bytes(u.content)), dtype=str, keep_default_na=True)
        except Exception:
            assert got[got.upload_id == u.upload_id].empty
            continue
        mine = got[got.upload_id == u.upload_id]
        assert list(frame.columns) == list(mine.sort_values("column_position").drop_duplicates("column_position").column_name)
        assert len(mine) == frame.size
        for (r, p), v in zip(mine[["row_number", "column_position"]].itertuples(index=False), mine.value):
            want = frame.iat[r - 1, p - 1]
            assert (v is None and pd.isna(want)) or v == want
        checked += 1
    assert checked > 5


def test_statuses(spark, sf001, uploads):
    st = {r["upload_id"]: r for r in uj.standardize_uploads(spark, sf001).collect()}
    assert len(st) == len(uploads)
    for _, u in uploads.iterrows():
        ext = extension(u.file_name)
        row = st[u.upload_id]
        if ext not in ("csv", "json", "xlsx"):
            assert row["status"] == "rejected"
        if row["status"] != "converted":
            assert row["columns"] == 0 and row["data_rows"] == 0


def test_inferred_types(spark):
    cells = spark.createDataFrame(
        [(1, r, p, n, v) for r, p, n, v in [
            (1, 1, "b", "True"), (2, 1, "b", "false"),
            (1, 2, "i", "1"), (2, 2, "i", "-2"),
            (1, 3, "d", "1"), (2, 3, "d", None),
            (1, 4, "s", "x"), (2, 4, "s", "1"),
            (1, 5, "bn", "true"), (2, 5, "bn", None),
            (1, 6, "e", None), (2, 6, "e", None)]],
        "upload_id long, row_number long, column_position int, column_name string, value string")
    from tableaudit.sources.uploads import infer_types
    cols = cells.select("upload_id", "column_position", "column_name").distinct()
    t = {r["column_name"]: r["inferred_type"] for r in infer_types(cells, cols).collect()}
    assert t == {"b": "boolean", "i": "bigint", "d": "double", "s": "string", "bn": "string", "e": "double"}


def test_validation_reasons_cover_every_request(spark, sf001):
    v = uj.validate_audit_requests(spark, sf001)
    reqs = spark.read.parquet(os.path.join(sf001, "audit_requests.parquet"))
    n = reqs.where(F.col("action") == "analyze").select("request_id").distinct().count()
    assert v.count() == n
    bad = v.where((F.col("status") == "passed") & (F.col("labelled_rows") < 10)).count()
    assert bad == 0


def test_clean_requests_remove_gaps(spark, sf001):
    rows = uj.clean_upload_requests(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["rows_after"] <= r["rows_before"]
        assert r["missing_after"] <= r["missing_before"]
    per_upload = {}
    for r in rows:
        per_upload.setdefault(r["upload_id"], set()).add((r["rows_after"], r["missing_after"]))
    assert all(len(v) == 1 for v in per_upload.values())


def test_hand_made_uploads(spark):
    # Made-up files: a header-only CSV, a CSV with an over-long row, a JSON split document,
    # a text file and a file without extension.
    files = [
        (1, "empty_rows.csv", b"a,b,label\n"),
        (2, "bad.csv", b"a,b\n1,2\n3,4,5\n"),
        (3, "split.JSON", b'{"columns": ["x", "y"], "index": [0, 1], "data": [[1, "p"], [2, null]]}'),
        (4, "notes.txt", b"hello"),
        (5, "noext", b"a\n1\n"),
    ]
    df = spark.createDataFrame(files, "upload_id long, file_name string, content binary")
    u = uj.Uploads(spark, "unused", uploads=df)
    st = {r["upload_id"]: (r["extension"], r["status"], r["columns"], r["data_rows"]) for r in u.status.collect()}
    assert st == {1: ("csv", "converted", 3, 0), 2: ("csv", "failed", 0, 0), 3: ("json", "converted", 2, 2),
                  4: ("txt", "rejected", 0, 0), 5: (None, "rejected", 0, 0)}
    types = {(r["upload_id"], r["column_name"]): r["inferred_type"] for r in u.types.collect()}
    assert types[(1, "a")] == "double" and types[(3, "x")] == "bigint" and types[(3, "y")] == "string"
    from tableaudit.operators import profile as prof_ops
    top = prof_ops.suggest_targets(uj._upload_profile(u)).where("ds = 1").orderBy("rank").collect()
    assert [r["column_name"] for r in top] == ["label", "a", "b"]
    assert top[0]["score"] == 40 + 20 - 50


def test_written_csv_folders_read_back_to_the_cells(spark, sf001, scratch):
    import glob
    u = uj.Uploads(spark, sf001)
    out = os.path.join(scratch, "std")
    uj.write_standard_csv(u.parsed, out)
    cells = u.cells.toPandas()
    folders = glob.glob(os.path.join(out, "upload_id=*"))
    converted = u.status.where("status = 'converted'").count()
    assert len(folders) == converted
    for folder in folders:
        uid = int(folder.rsplit("=", 1)[1])
        parts = sorted(glob.glob(os.path.join(folder, "part-*")))
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, na_values=[""])
        mine = cells[cells.upload_id == uid]
        assert len(frame) * len(frame.columns) == len(mine)
        for (r, p), v in zip(mine[["row_number", "column_position"]].itertuples(index=False), mine.value):
            want = frame.iat[r - 1, p - 1]
            assert (v is None and pd.isna(want)) or v == want


def _same(mine, theirs):
    if mine is None:
        return theirs is None or (isinstance(theirs, float) and pd.isna(theirs))
    import numpy as np
    if isinstance(theirs, (bool, np.bool_)):
        return mine == ("true" if theirs else "false")
    if isinstance(theirs, (int, float, np.integer, np.floating)):
        # pandas parses JSON floats with a fast, last-digit-imprecise routine.
        import math
        return math.isclose(float(mine), float(theirs), rel_tol=1e-12)
    return mine == theirs


def test_json_cells_match_pandas(spark, sf001, uploads):
    layouts = {r["upload_id"]: r["layout"] for r in
               uj.Uploads(spark, sf001).parsed.select("upload_id", "layout").collect()}
    scans = {"records": uj.json_records_scan, "lines": uj.json_records_scan,
             "split": uj.json_split_scan, "columns": uj.json_columns_scan}
    cells = {name: f(spark, sf001).toPandas() for name, f in
             [("records", uj.json_records_scan), ("split", uj.json_split_scan), ("columns", uj.json_columns_scan)]}
    checked = 0
    for _, u in uploads.iterrows():
        layout = layouts.get(u.upload_id)
        if extension(u.file_name) != "json" or layout is None:
            continue
        text = bytes(u.content).decode("utf-8")
        orient = {"records": "records", "lines": "records", "split": "split", "columns": "columns"}[layout]
        frame = pd.read_json(io.StringIO(text), orient=orient, lines=(layout == "lines"), dtype=False,
                             convert_dates=False)
        mine = cells["records" if layout in ("records", "lines") else layout]
        mine = mine[mine.upload_id == u.upload_id]
        assert [str(c) for c in frame.columns] == list(
            mine.sort_values("column_position").drop_duplicates("column_position").column_name)
        assert len(mine) == frame.size
        for (r, p), v in zip(mine[["row_number", "column_position"]].itertuples(index=False), mine.value):
            want = frame.iat[r - 1, p - 1]
            assert _same(v, want), (u.file_name, r, p, v, want)
        checked += 1
    assert checked >= 3
    assert scans
