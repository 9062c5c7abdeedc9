"""Rows of one large group stay spread over tasks, and tasks hold little at once."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tableaudit.operators import encoding, quantiles
from tableaudit.operators.drift import drift
from tableaudit.operators.sampling import cap_rows, split_rows
from tableaudit.sources import uploads


def _most_in_one_task(df):
    return df.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]


@pytest.fixture(scope="module")
def rows(spark):
    """8,000 rows in eight parts, nearly all of one class."""
    return spark.range(0, 8000, 1, 8).select("id", F.when(F.col("id") % 100 == 0, "b").otherwise("a").alias("label"))


def test_a_capped_sample_is_drawn_where_the_rows_are(rows):
    capped = cap_rows(rows, 1000, seed=1)
    assert capped.where("in_sample").count() == 1000
    assert _most_in_one_task(capped) <= 2000


@pytest.fixture()
def many_partitions(spark):
    """Far more shuffle partitions than classes, as on a cluster."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_split_by_class_leaves_a_large_class_spread(rows, many_partitions):
    split = split_rows(rows, F.col("label"), seed=1)
    assert {(r["label"], r["n"]) for r in split.where("is_test").groupBy("label").agg(F.count("*").alias("n")).collect()} == {("a", 1584), ("b", 16)}
    assert _most_in_one_task(split) <= 2000


def test_drift_sends_no_values_by_column(spark, rows):
    months = rows.select(F.concat(F.lit("m"), (F.col("id") % 3).cast("string")).alias("month"), F.col("id").cast("double").alias("x"), "label")
    plan = drift(months, "month", ["x"], ["label"])._jdf.queryExecution().optimizedPlan().toString()
    # Each kind of column is joined with its columns' totals, which every task holds.
    assert plan.count("rightHint=(strategy=broadcast)") == 2


def test_quantiles_send_no_values_by_column(rows, monkeypatch):
    picked, select = [], quantiles._select
    monkeypatch.setattr(quantiles, "_select", lambda *args: picked.append(select(*args)) or picked[-1])
    values = rows.select(F.lit("c").alias("column_name"), F.col("id").cast("double").alias("x"))
    found = quantiles.exact_quantiles(values, ["column_name"], [0.25, 0.5], few_groups=True)
    assert sorted(r["q"] for r in found.collect()) == [1999.75, 3999.5]
    # Values, and the counts inside the brackets, meet their column's targets where they are.
    assert picked[0]._jdf.queryExecution().optimizedPlan().toString().count("rightHint=(strategy=broadcast)") == 2


def _broadcasts(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("rightHint=(strategy=broadcast)")


def test_ranges_of_codes_follow_the_number_of_values(spark, monkeypatch):
    saved, save = [], encoding.durable
    monkeypatch.setattr(encoding, "durable", lambda df: saved.append(save(df)) or saved[-1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        values = spark.range(600_000).select(F.lit("c").alias("column_name"), F.format_string("%06d", "id").alias("text"), "id")
        coded = encoding.rank_codes(values, ["column_name"], "text", keep_order=False)
        assert coded.where("code != id").isEmpty() and "text" not in coded.columns
        assert saved[1].groupBy("_pid").count().agg(F.max("count")).first()[0] < 300_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_decoded_uploads_are_handed_on_in_small_lots(monkeypatch):
    monkeypatch.setattr(uploads, "CELLS_AT_ONCE", 10)
    files = pd.DataFrame({"upload_id": range(6), "file_name": ["t.csv"] * 6, "content": [b"a,b\n1,2\n3,4\n"] * 6})
    lots = list(uploads._parse_batches([files]))
    assert [len(lot) for lot in lots] == [2, 2, 2]
    assert pd.concat(lots)["upload_id"].tolist() == list(range(6))
