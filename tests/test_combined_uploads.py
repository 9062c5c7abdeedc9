"""Uploads with the same columns become one dataset. The files here are made up for the tests."""

import csv
import glob
from collections import defaultdict

from tableaudit.plans.combined_uploads import combine_uploads, dataset_columns, with_dataset, write_datasets
from tableaudit.plans.upload_jobs import csv_scan, json_columns_scan, json_records_scan, json_split_scan, standardize_uploads, xlsx_scan
from tableaudit.sources.uploads import parse_uploads

FILES = [
    (4, "a.csv", b"x,y\n1,true\n2,\n"),
    (2, "b.JSON", b'[{"y": "a, b", "x": 3.5}]'),
    (3, "c.csv", b"X,y\n1,2\n"),
    (5, "d.csv", b"upload_id,upload_id\n7,8\n"),
    (6, "empty.csv", b""),
    (7, "head.csv", b"p,q\n"),
    (8, "e.txt", b"x,y\n1,2\n"),
]


def _members(spark):
    return with_dataset(parse_uploads(spark.createDataFrame(FILES, "upload_id long, file_name string, content binary")))


def test_datasets_span_formats_and_column_orders(spark):
    rows = sorted(tuple(r) for r in dataset_columns(_members(spark)).collect())
    assert rows == [
        (2, 1, "y", "string", 1, 2, 3), (2, 2, "x", "double", 0, 2, 3),
        (3, 1, "X", "bigint", 0, 1, 1), (3, 2, "y", "bigint", 0, 1, 1),
        (5, 1, "upload_id", "bigint", 0, 1, 1), (5, 2, "upload_id.1", "bigint", 0, 1, 1),
        (7, 1, "p", "double", 0, 1, 0), (7, 2, "q", "double", 0, 1, 0)]
    assert dataset_columns(_members(spark).limit(0)).count() == 0


def test_written_datasets_name_each_rows_upload(spark, scratch):
    write_datasets(_members(spark), f"{scratch}/out")
    read = {}
    for folder in glob.glob(f"{scratch}/out/dataset_id=*"):
        lines = "".join(open(part, newline="").read() for part in sorted(glob.glob(f"{folder}/part-*")))
        read[int(folder.rsplit("=", 1)[1])] = list(csv.reader(lines.splitlines()))
    assert read[2] == [["upload_id", "y", "x"], ["2", "a, b", "3.5"], ["4", "true", "1"], ["4", "", "2"]]
    assert read[5] == [["upload_id.2", "upload_id", "upload_id.1"], ["5", "7", "8"]]
    assert read[7] == [["upload_id", "p", "q"]] and sorted(read) == [2, 3, 5, 7]


def test_stored_uploads_match_the_scans(spark, sf001):
    names, gaps = defaultdict(dict), defaultdict(int)
    for scan in (csv_scan, json_records_scan, json_split_scan, json_columns_scan, xlsx_scan):
        for r in scan(spark, sf001).collect():
            names[r["upload_id"]][r["column_position"]] = r["column_name"]
            gaps[r["upload_id"], r["column_name"]] += r["value"] is None
    size = {r["upload_id"]: r["data_rows"] for r in standardize_uploads(spark, sf001).collect()}
    groups = defaultdict(list)
    for upload, columns in names.items():
        groups[frozenset(columns.values())].append(upload)
    want = {(min(g), p, c, sum(gaps[u, c] for u in g), sum(size[u] for u in g))
            for g in groups.values() for p, c in names[min(g)].items()}
    got = {(r["dataset_id"], r["position"], r["column_name"], r["missing_count"], r["rows"])
           for r in combine_uploads(spark, sf001).where("rows > 0").collect()}
    # A header-only file has no cells to scan, but may lead a dataset that has rows.
    led_by_empty = {g for g in {r[0] for r in got} if not size[g]}
    assert {r for r in got if r[0] not in led_by_empty} <= want
    assert len(got) == len(want)
