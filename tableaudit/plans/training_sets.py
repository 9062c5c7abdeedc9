"""Training data from the raw loan table: current, labelled rows, split, repaired and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.session import durable, new_output_dir
from ..operators import quality as q
from ..operators.fitted_cleaning import learn_repairs, repair
from ..operators.label_errors import suspect_labels as find_suspect_labels
from ..operators.sampling import split_rows
from ..operators.spellings import category_columns
from ..operators.versions import latest_rows
from .loan_audit import LOAN_TARGET, LOANS, _correlations
from .tables import TableAudit, read_table

KEY = "application_id"


def current_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest row of every application, if it has a label."""
    return latest_rows(read_table(spark, data_dir, LOANS), KEY, "received_at").where(F.col(LOAN_TARGET).isNotNull())


def training_set(rows: DataFrame, key: str, target: str, keep: str | None = None) -> DataFrame:
    """Split one row per ``key`` into train and test (``split``, after the key) and repair both by
    what the train rows teach.

    Features that give the label away in the train rows, and those without a value there, are null
    in every row. With ``keep``, both sets without such features, and the learned fills and fences,
    are written under a results folder of that name.
    """
    # Splitting reads the rows several times; saved first, they are put together once.
    rows = durable(rows)
    marked = durable(split_rows(rows, F.col(target), DEFAULT.seed, DEFAULT.test_share_denominator, hash_cols=[key]))
    features = [c for c in rows.columns if c not in (key, target)]
    train = marked.where(~F.col("is_test")).select(*features, target)
    leaking = [r["column_name"] for r in q.leakage(_correlations(TableAudit(train, "train", target))).collect()]
    repairs = learn_repairs(train, features, leaking)
    split = F.when(F.col("is_test"), "test").otherwise("train").alias("split")
    fixed = repair(marked, repairs, features).select(key, split, *[c for c in rows.columns if c != key])
    if keep:
        out = new_output_dir(rows.sparkSession, keep)
        fixed.drop(*repairs.emptied).write.partitionBy("split").parquet(f"{out}/rows")
        repairs.as_table(rows.sparkSession).coalesce(1).write.parquet(f"{out}/repairs")
    return fixed


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan table as training and test sets, with nothing learned from test rows."""
    return training_set(current_labelled_loans(spark, data_dir), KEY, LOAN_TARGET, keep="build_training_set")


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications whose label a model that never saw them would not have given."""
    rows = durable(current_labelled_loans(spark, data_dir))
    return find_suspect_labels(rows, KEY, LOAN_TARGET, [c for c in category_columns(rows) if c != LOAN_TARGET])
