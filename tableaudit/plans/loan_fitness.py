"""Whether the loan table is fit to train on: drift between months, spellings of categories,
groups that models serve badly, and weights that even out the label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_number_type
from ..functions.session import durable, new_output_dir
from ..operators.drift import drift
from ..operators.group_search import weak_groups as search_weak_groups
from ..operators.spellings import category_columns, respell, spelling_changes
from ..operators.versions import latest_rows
from .loan_audit import CAREERS, LOAN_TARGET, LOANS
from .tables import read_table

GROUP_ATTRIBUTES = ["gender", "race", "marital_status", "home_ownership", "purpose", "term_months", "self_employed"]


def loan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's loan applications depart from those of all earlier months, per column.

    Ids, timestamps and texts of more than 50 values are not compared.
    """
    loans = read_table(spark, data_dir, LOANS)
    fields = [f for f in loans.schema.fields if f.name != "application_id"]
    numbers = [f.name for f in fields if is_number_type(f.dataType)]
    flags = [f.name for f in fields if isinstance(f.dataType, T.BooleanType)]
    monthly = loans.withColumn("month", F.date_format("submitted_at", "yyyy-MM"))
    return drift(monthly, "month", numbers, category_columns(loans) + flags)


def merge_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every category of the loan and career tables one spelling, write both tables, and
    return the texts that changed."""
    out, changes = new_output_dir(spark, "merge_category_spellings"), []
    for name in (LOANS, CAREERS):
        table = read_table(spark, data_dir, name)
        # At most 50 texts per column.
        found = spelling_changes(table, category_columns(table)).collect()
        by_column: dict[str, dict[str, str]] = {}
        for r in found:
            by_column.setdefault(r["column_name"], {})[r["spelling"]] = r["replacement"]
        respell(table, by_column).write.parquet(f"{out}/{name}")
        changes += [(name, *r) for r in found]
    return spark.createDataFrame(changes, "table_name string, column_name string, spelling string, replacement string, rows bigint")


def weak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of applicants, by up to three attributes, on whose test rows a loan model is clearly
    less accurate than on all others."""
    people = latest_rows(read_table(spark, data_dir, LOANS), "application_id", "received_at", ["application_id", *GROUP_ATTRIBUTES])
    tested = (read_table(spark, data_dir, "loan_scores").where((F.col("split") == "test") & F.col("actual").isNotNull())
              .select("application_id", "model_name", F.col("predicted").eqNullSafe(F.col("actual")).alias("right")))
    return search_weak_groups(tested.join(people, "application_id", "left"), "model_name", "right", GROUP_ATTRIBUTES)


def fair_training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A weight for each gender, race and label, with which the label no longer depends on the two.

    The labelled rows are written, each with its weight.
    """
    rows = read_table(spark, data_dir, LOANS).where(F.col(LOAN_TARGET).isNotNull())
    group = ["gender", "race"]
    counts = durable(rows.groupBy(*group, LOAN_TARGET).agg(F.count("*").alias("rows")))
    by_group = counts.groupBy(*group).agg(F.sum("rows").alias("_group"))
    by_label = counts.groupBy(LOAN_TARGET).agg(F.sum("rows").alias("_label"))
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    weights = (_join_equal(counts, by_group, group).join(by_label, LOAN_TARGET)
               .select(*group, LOAN_TARGET, "rows", ((F.col("_group") * F.col("_label")) / (F.lit(total) * F.col("rows"))).alias("weight")))
    out = new_output_dir(spark, "fair_training_weights")
    _join_equal(rows, weights.drop("rows"), [*group, LOAN_TARGET]).write.parquet(f"{out}/weighted_rows")
    return weights


def _join_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys in which null is a value of its own."""
    named = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(named, same).drop(*[f"_r_{k}" for k in keys])
