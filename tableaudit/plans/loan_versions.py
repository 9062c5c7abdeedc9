"""How the loan applications changed between their first export and now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.session import durable, new_output_dir
from ..operators.versions import changed_rows, first_and_last
from .loan_audit import LOANS
from .tables import read_table


def compare_loan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications corrected since their first export, and in which columns.

    Both versions of the table are written, one row per application.
    """
    ends = durable(first_and_last(read_table(spark, data_dir, LOANS), "application_id", "received_at"))
    out = new_output_dir(spark, "compare_loan_versions")
    ends.select("first.*").write.parquet(f"{out}/first")
    ends.select("last.*").write.parquet(f"{out}/current")
    return changed_rows(ends, "application_id", "received_at")
