"""Headed CSV written by the sink reads back to the same rows."""

import os

from pyspark.sql import functions as F

from tableaudit.functions.columns import without_nan
from tableaudit.sources.csv_sink import csv_summary, header_line, read_csv, write_csv


def _multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_loan_table_round_trip(spark, odd, scratch):
    df = spark.read.parquet(os.path.join(odd, "loan_applications.parquet"))
    path = os.path.join(scratch, "loans_csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert _multiset(back) == _multiset(without_nan(df))
    s = csv_summary(df).first()
    assert s["data_rows"] == df.count()
    assert s["header"] == ",".join(df.columns)


def test_awkward_text_round_trips(spark, scratch):
    # Made-up values with commas, quotes, line breaks and padding.
    rows = [(1, 'a,b', ' lead'), (2, 'say "hi"', 'two\nlines'), (3, None, ''), (4, 'NA', 'trail ')]
    df = spark.createDataFrame(rows, "id int, t string, u string")
    path = os.path.join(scratch, "awkward")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert _multiset(back) == _multiset(df)
    assert csv_summary(df).first()["empty_fields"] == 1


def test_header_quotes_only_when_needed():
    assert header_line(["a", "b c", "d,e"]) == 'a,b c,"d,e"'
    assert F is not None
