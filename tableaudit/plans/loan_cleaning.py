"""Cleaning jobs over the raw loan applications table, and the quality
summary before and after cleaning.

Cleaning ignores the label: every column, ``loan_status`` included, is
deduplicated, filled and clipped like the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.session import durable, new_output_dir
from ..operators import cleaning as cl
from ..sources.csv_sink import csv_summary, write_csv
from .findings import table_findings
from .loan_audit import LOAN_TARGET, LOANS
from .tables import TableAudit, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOANS)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the raw loan table (NaN read as missing)."""
    return cl.drop_duplicates(_raw(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill of each numeric column with gaps, after duplicates are dropped."""
    fills = cl.median_fills(cl.drop_duplicates(_raw(spark, data_dir)), DEFAULT)
    return spark.createDataFrame([(c, float(v), int(n)) for _, c, v, n in fills],
                                 "column_name string, fill_value double, filled bigint")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value filling each categorical column with gaps, after duplicates are dropped."""
    fills = cl.mode_fills(cl.drop_duplicates(_raw(spark, data_dir)))
    return spark.createDataFrame([(c, v, int(n)) for _, c, v, n in fills],
                                 "column_name string, fill_value string, filled bigint")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences per numeric column after filling, and how many values clipping changes."""
    result = cl.clean(_raw(spark, data_dir), DEFAULT)
    return spark.createDataFrame([(c, float(lo), float(hi), int(n)) for _, c, lo, hi, n in result.fences],
                                 "column_name string, lower double, upper double, clipped bigint")


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change the cleaning made, one entry per step and column."""
    return cl.clean(_raw(spark, data_dir), DEFAULT).change_log


def before_after_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing cells of the raw table against its cleaned version."""
    raw = _raw(spark, data_dir)
    return cl.before_after(raw, cl.clean(raw, DEFAULT).table)


def clean_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole loan table, write it as headed CSV with its change log and
    before/after statistics, and return the cleaned rows."""
    return _clean_and_write(_raw(spark, data_dir), "clean_loan_applications")


def clean_loan_applications_excluding_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the loan table for training: as `clean_loan_applications`, but the label stays as it
    was recorded, so no row is given a label it never had."""
    return _clean_and_write(_raw(spark, data_dir), "clean_loan_applications_excluding_label", (LOAN_TARGET,))


def _clean_and_write(raw: DataFrame, job: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    result = cl.clean(raw, DEFAULT, exclude)
    out = new_output_dir(raw.sparkSession, job)
    write_csv(result.table, f"{out}/table")
    result.change_log.coalesce(1).write.parquet(f"{out}/change_log")
    cl.before_after(raw, result.table).coalesce(1).write.parquet(f"{out}/before_after")
    return result.table


def clean_until_stable(spark: SparkSession, data_dir: str, max_passes: int = 10) -> DataFrame:
    """Clean repeatedly, each pass on the last output, until a pass changes nothing.

    Each pass's output is saved to the checkpoint folder (cutting lineage)
    and its change log written; the final table is written as CSV.
    """
    out = new_output_dir(spark, "clean_until_stable")
    table = _raw(spark, data_dir)
    passes, stable = 0, False
    while passes < max_passes:
        passes += 1
        result = cl.clean(table, DEFAULT)
        result.change_log.coalesce(1).write.parquet(f"{out}/change_log/pass={passes}")
        table = durable(result.table)
        if not result.changed:
            stable = True
            break
    write_csv(table, f"{out}/table")
    rows = table.count()
    return spark.createDataFrame([(passes, rows, stable)], "passes int, rows_final bigint, stable boolean")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole loan table as headed CSV; report header, data lines and empty fields."""
    raw = _raw(spark, data_dir)
    write_csv(raw, new_output_dir(spark, "csv_sink"))
    return csv_summary(raw)


# ------------------------------------------------------------------ quality summary

def table_quality(audit: TableAudit) -> DataFrame:
    """The five checks of a labelled table: ds, check_name, flagged, magnitude, issues_fired."""
    return table_findings(audit).summary


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality checks of the labelled loan table and how many fired."""
    audit = TableAudit(_raw(spark, data_dir), LOANS, LOAN_TARGET)
    return table_quality(audit).drop("ds")


def reanalyze_cleaned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five checks on the loan table before and after cleaning, side by side."""
    raw = _raw(spark, data_dir)
    before = table_quality(TableAudit(raw, LOANS, LOAN_TARGET))
    cleaned = cl.clean(raw, DEFAULT).table
    after = table_quality(TableAudit(cleaned, LOANS, LOAN_TARGET))
    b = before.select("check_name", F.col("flagged").alias("flagged_before"), F.col("magnitude").alias("magnitude_before"))
    a = after.select("check_name", F.col("flagged").alias("flagged_after"), F.col("magnitude").alias("magnitude_after"))
    return b.join(a, "check_name").select("check_name", "flagged_before", "magnitude_before",
                                          "flagged_after", "magnitude_after")
