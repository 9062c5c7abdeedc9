"""A stored table written in each upload format decodes back to its own cells."""

import io
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tableaudit.sources.readers import read_upload
from tableaudit.streaming import uploads as upload_stream
from tableaudit.plans import upload_jobs


@pytest.fixture(scope="module")
def customers(data_root):
    df = pq.read_table(os.path.join(data_root, "sf0.001", "customer.parquet")).to_pandas()
    return df.head(40)


def _text(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return str(v)


@pytest.mark.parametrize("orient", ["records", "split", "columns", "lines"])
def test_json_layouts(customers, orient):
    if orient == "lines":
        text = customers.to_json(orient="records", lines=True)
    else:
        text = customers.to_json(orient=orient)
    ext, status, layout, names, rows, error = read_upload("t.json", text.encode())
    assert status == "converted", error
    assert names == list(customers.columns)
    want = [[_text(v) for v in r] for r in customers.astype(object).itertuples(index=False)]
    got = [[None if v is None else v for v in r] for r in rows]
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if b is None:
                assert a is None
            else:
                try:
                    assert float(a) == float(b)
                except ValueError:
                    assert a == b


def test_csv_from_pandas(customers):
    buf = io.StringIO()
    customers.to_csv(buf, index=False)
    _, status, _, names, rows, _ = read_upload("t.CSV", buf.getvalue().encode())
    assert status == "converted" and names == list(customers.columns) and len(rows) == len(customers)
    back = pd.read_csv(io.StringIO(buf.getvalue()), dtype=str)
    assert [list(r) for r in back.itertuples(index=False)] == rows


def test_streaming_conversion_matches_batch_across_a_restart(spark, odd, scratch):
    table = pq.read_table(os.path.join(odd, "uploads.parquet")).sort_by("uploaded_at")
    data = os.path.join(scratch, "data")
    target = os.path.join(data, "uploads.parquet")
    os.makedirs(target)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(target, "part-000.parquet"))
    first = upload_stream.streaming_upload_standardize(spark, data).count()
    assert first == half
    pq.write_table(table.slice(half), os.path.join(target, "part-001.parquet"))
    streamed = sorted(map(tuple, upload_stream.streaming_upload_standardize(spark, data).collect()))
    batch = sorted(map(tuple, upload_jobs.standardize_uploads(spark, odd).collect()))
    assert streamed == batch
