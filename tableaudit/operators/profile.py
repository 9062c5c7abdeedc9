"""Column profiles and what is read off them: target suggestions, sensitive
attributes and high-cardinality features.

Every function takes the cells of one or many datasets and groups by
``(ds, column)``; nothing is computed per column on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, AuditConfig
from ..functions.session import durable
from .cells import CELL_KEYS


def profile(cells: DataFrame) -> DataFrame:
    """Per column: rows, missing cells and exact distinct present values.

    One aggregate with a single distinct aggregate: Spark plans it as a
    partial count per (column, value) and a final count per column, so no
    column's values ever gather in one buffer.
    """
    return cells.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("val").isNull()).alias("missing"),
        F.count_distinct("val").alias("distinct_count"),
    )


def few_value_profile(cells: DataFrame, most: int = 20) -> DataFrame:
    """Like :func:`profile`, for callers that only tell apart counts of up to ``most`` distinct values.

    A fixed-size sketch per column finds those with few values, and only their values are
    counted, so no id column is ever shuffled. The counts of other columns are estimates above
    ``most``: the sketch never takes ``most`` values for half as many again.
    """
    keys = ["ds", "position"]
    rough = durable(cells.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("rows"), F.count_if(F.col("val").isNull()).alias("missing"),
        F.approx_count_distinct("val", 0.05).alias("_about")))
    few = rough.where(F.col("_about") <= most * 1.5).select(*keys)
    exact = cells.join(few, keys, "left_semi").groupBy(*keys).agg(F.count_distinct("val").alias("_exact"))
    return rough.join(exact, keys, "left").select(
        *CELL_KEYS, "rows", "missing", F.coalesce("_exact", "_about").alias("distinct_count"))


def approx_profile(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`profile` with a HyperLogLog++ distinct estimate (fixed-size state)."""
    return cells.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("val").isNull()).alias("missing"),
        F.approx_count_distinct("val", rsd).alias("approx_distinct"),
    )


def is_numeric(kind: Column) -> Column:
    return kind.isin("numerical", "boolean")


def _contains_any(name: Column, words: tuple[str, ...]) -> Column:
    lowered = F.lower(name)
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w)
    return cond


def target_scores(prof: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Score each column as a likely target; higher is more likely.

    +40 for a target-like name, +20 for the last column, +25 for a numeric
    column with 2-10 values, +20 for a non-numeric one with 2-20 values,
    -30 above 30% missing, -50 for at most one value. Adds each of these terms
    (``name_points`` and so on), their sum ``score``, and ``column_type``.
    """
    d = F.col("distinct_count")
    numeric = is_numeric(F.col("kind"))
    share = F.coalesce(F.try_divide(F.col("missing"), F.col("rows")), F.lit(0.0))
    points = {
        "name_points": F.when(_contains_any(F.col("column_name"), config.target_keywords), 40),
        "last_points": F.when(F.col("position") == F.max("position").over(Window.partitionBy("ds")), 20),
        "values_points": F.when(numeric & (d >= 2) & (d <= 10), 25).when(~numeric & (d >= 2) & (d <= 20), 20),
        "missing_points": F.when(share > 0.3, -30),
        "constant_points": F.when(d <= 1, -50),
    }
    scored = prof.select("*", *[p.otherwise(0).cast("int").alias(name) for name, p in points.items()])
    return (scored.withColumn("score", sum(F.col(name) for name in points).cast("int"))
            .withColumn("column_type", F.when(numeric, "numerical").otherwise("categorical")))


def target_score_terms(prof: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Each term of the target score per column, and their sum: ds, position, column_name,
    name_points, last_points, values_points, missing_points, constant_points, score."""
    return target_scores(prof, config).select(
        "ds", "position", "column_name", "name_points", "last_points", "values_points", "missing_points", "constant_points", "score")


def suggest_targets(prof: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Top columns per dataset by score, ties by position: ds, rank, column_name, score, column_type."""
    scored = target_scores(prof, config)
    w = Window.partitionBy("ds").orderBy(F.desc("score"), F.asc("position"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= config.suggestions)
            .select("ds", "rank", "column_name", "score", "column_type"))


def sensitive_attributes(prof: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Features whose lower-cased name contains a sensitive word; eligible when few values."""
    return (prof.where(_contains_any(F.col("column_name"), config.sensitive_keywords))
            .select("ds", "position", "column_name", "distinct_count",
                    (F.col("distinct_count") <= config.max_groups).alias("eligible")))


def high_cardinality(prof: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Categorical features and whether the model leaves them out (too many values)."""
    return (prof.where(F.col("kind") == "categorical")
            .select("ds", "position", "column_name", "distinct_count",
                    (F.col("distinct_count") > config.high_cardinality).alias("dropped")))
