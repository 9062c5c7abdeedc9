"""Repair a wide table without knowing its label.

Steps, each measured on the output of the one before:

1. drop rows equal in every column (NaN taken as null);
2. fill numeric gaps with the exact median (the column becomes double);
3. fill categorical gaps with the most frequent value, smallest on ties;
4. clip numeric columns to the IQR fences, skipping a column whose IQR is 0.

Statistics are aggregates over the table's cells. Only one small row per
column reaches the driver, where it becomes a literal in the single
``select`` that applies the step; so a column that no step touches keeps its
type and the plan stays one projection per step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, AuditConfig
from ..functions.columns import (
    BOOLEAN, CATEGORICAL, NUMERICAL, check_names, col, missing, present, round_half_up, static_role, without_nan,
)
from ..functions.session import durable
from .cells import table_cells, table_values
from .quantiles import exact_quantiles, quartile_fences

CHANGE_LOG_SCHEMA = ("step_order int, step string, position int, column_name string, affected bigint, "
                     "fill_number double, fill_text string, lower double, upper double")


@dataclass
class CleanResult:
    table: DataFrame
    change_log: DataFrame
    rows_removed: int
    medians: list[tuple]      # (position, column, fill, filled)
    modes: list[tuple]        # (position, column, fill, filled)
    fences: list[tuple]       # (position, column, lower, upper, clipped)

    @property
    def changed(self) -> bool:
        return bool(self.rows_removed or self.medians or self.modes or self.fences)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NaN and null are one missing value.

    Spark aggregates on all columns with a map-side partial step, so a group
    of copies shrinks to one row per task before it is shuffled.
    """
    return without_nan(df).dropDuplicates()


def gap_counts(df: DataFrame) -> dict[str, int]:
    """Missing cells per column (null, or NaN in a double column), in one pass."""
    row = df.agg(*[F.count_if(missing(col(f.name), f.dataType)).alias(f"g{i}")
                   for i, f in enumerate(df.schema.fields)]).first()
    return {f.name: int(row[f"g{i}"]) for i, f in enumerate(df.schema.fields)}


def median_fills(df: DataFrame, config: AuditConfig = DEFAULT, gaps: dict[str, int] | None = None,
                 exclude: tuple[str, ...] = ()) -> list[tuple]:
    """(position, column, median, filled) for numeric columns with a gap and a present value."""
    gaps = gap_counts(df) if gaps is None else gaps
    wanted = [f.name for f in df.schema.fields
              if static_role(f.dataType) == NUMERICAL and gaps[f.name] > 0 and f.name not in exclude]
    if not wanted:
        return []
    keys = ["ds", "position", "column_name"]
    med = exact_quantiles(table_values(df, "t", wanted), keys, [0.5], config.quantile_accuracy, few_groups=True)
    rows = med.select("position", "column_name", "q").collect()
    return sorted((r[0], r[1], r[2], gaps[r[1]]) for r in rows)


def apply_median_fills(df: DataFrame, fills: list[tuple]) -> DataFrame:
    by_name = {c: v for _, c, v, _ in fills}
    out = []
    for f in df.schema.fields:
        if f.name in by_name:
            out.append(F.coalesce(present(col(f.name), f.dataType).cast("double"),
                                  F.lit(float(by_name[f.name]))).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def mode_fills(df: DataFrame, gaps: dict[str, int] | None = None, exclude: tuple[str, ...] = ()) -> list[tuple]:
    """(position, column, mode text, filled) for categorical columns with a gap and a value.

    Text, timestamp and other non-numeric columns count as categorical, and
    so does a boolean column with a gap.
    """
    gaps = gap_counts(df) if gaps is None else gaps
    roles = {}
    for f in df.schema.fields:
        role = static_role(f.dataType)
        if gaps[f.name] > 0 and (role == CATEGORICAL or role == BOOLEAN) and f.name not in exclude:
            roles[f.name] = CATEGORICAL
    if not roles:
        return []
    cells = table_cells(df, "t", roles)
    keys = ["ds", "position", "column_name"]
    counts = cells.where(F.col("val").isNotNull()).groupBy(*keys, "val").agg(F.count("*").alias("cnt"))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("val").alias("v"))).alias("m"))
    rows = best.select("position", "column_name", F.col("m.v")).collect()
    return sorted((r[0], r[1], r[2], gaps[r[1]]) for r in rows)


def apply_mode_fills(df: DataFrame, fills: list[tuple]) -> DataFrame:
    by_name = {c: v for _, c, v, _ in fills}
    out = []
    for f in df.schema.fields:
        if f.name in by_name:
            out.append(F.coalesce(col(f.name), F.lit(by_name[f.name]).cast(f.dataType)).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def outlier_fences(df: DataFrame, config: AuditConfig = DEFAULT, exclude: tuple[str, ...] = ()) -> list[tuple]:
    """(position, column, lower, upper, clipped) for numeric columns that clipping changes."""
    numeric = [f.name for f in df.schema.fields if static_role(f.dataType) == NUMERICAL and f.name not in exclude]
    if not numeric:
        return []
    keys = ["ds", "position", "column_name"]
    values = table_values(df, "t", numeric)
    q = exact_quantiles(values, keys, [0.25, 0.75], config.quantile_accuracy, few_groups=True)
    fences = quartile_fences(q, keys, config.iqr_multiplier).where(F.col("iqr") != 0)
    bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in fences.collect()}
    if not bounds:
        return []
    clipped = df.agg(*[F.count_if((present(col(c), df.schema[c].dataType) < F.lit(lo))
                                  | (present(col(c), df.schema[c].dataType) > F.lit(hi))).alias(f"k{i}")
                       for i, (c, (lo, hi)) in enumerate(bounds.items())]).first()
    positions = {f.name: i for i, f in enumerate(df.schema.fields, start=1)}
    out = [(positions[c], c, lo, hi, int(clipped[f"k{i}"])) for i, (c, (lo, hi)) in enumerate(bounds.items())]
    return sorted(r for r in out if r[4] > 0)


def apply_fences(df: DataFrame, fences: list[tuple]) -> DataFrame:
    by_name = {c: (lo, hi) for _, c, lo, hi, _ in fences}
    out = []
    for f in df.schema.fields:
        if f.name in by_name:
            lo, hi = by_name[f.name]
            c = col(f.name).cast("double")
            out.append(F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def clean(df: DataFrame, config: AuditConfig = DEFAULT, exclude: tuple[str, ...] = ()) -> CleanResult:
    """Run the four repair steps and record what each changed.

    Columns named in ``exclude`` (for example the label) are never filled or
    clipped; they still take part in finding duplicate rows.
    """
    check_names(df)
    spark = df.sparkSession
    before = df.count()
    deduped = durable(drop_duplicates(df))
    removed = before - deduped.count()
    gaps = gap_counts(deduped)
    medians = median_fills(deduped, config, gaps, exclude)
    filled = apply_median_fills(deduped, medians)
    # Median fills touch numeric columns only, so the text gaps counted above still hold.
    modes = mode_fills(filled, gaps, exclude)
    filled = durable(apply_mode_fills(filled, modes))
    fences = outlier_fences(filled, config, exclude)
    table = apply_fences(filled, fences)
    log = change_log(spark, removed, medians, modes, fences)
    return CleanResult(table, log, removed, medians, modes, fences)


def change_log(spark: SparkSession, removed: int, medians, modes, fences) -> DataFrame:
    """One entry per step and column that changed something, or one already-clean entry."""
    rows = []
    if removed:
        rows.append((1, "drop_duplicates", None, None, int(removed), None, None, None, None))
    for pos, name, value, n in medians:
        rows.append((2, "impute_median", pos, name, int(n), float(value), None, None, None))
    for pos, name, value, n in modes:
        rows.append((3, "impute_mode", pos, name, int(n), None, value, None, None))
    for pos, name, lo, hi, n in fences:
        rows.append((4, "cap_outliers", pos, name, int(n), None, None, float(lo), float(hi)))
    if not rows:
        rows.append((0, "already_clean", None, None, 0, None, None, None, None))
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


def missing_cells(df: DataFrame) -> DataFrame:
    """One row: rows, missing cells (null, or NaN in a double column), columns."""
    miss = sum((missing(col(f.name), f.dataType).cast("long") for f in df.schema.fields), F.lit(0).cast("long"))
    return df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(miss), F.lit(0)).alias("missing")).withColumn(
        "columns", F.lit(len(df.columns)))


def before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and missing cells before and after cleaning, with percents and reductions."""
    both = (missing_cells(before).withColumn("side", F.lit("b"))
            .unionByName(missing_cells(after).withColumn("side", F.lit("a"))))
    picks = []
    for side in ("b", "a"):
        for c in ("rows", "missing", "columns"):
            picks.append(F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}"))
    one = both.agg(*picks)

    def pct(m, r, c):
        return round_half_up(F.lit(100.0) * F.col(m) / F.greatest(F.lit(1), F.col(r) * F.col(c)), 2)

    return one.select(
        F.col("rows_b").alias("rows_before"), F.col("missing_b").alias("missing_before"),
        pct("missing_b", "rows_b", "columns_b").alias("missing_percent_before"),
        F.col("rows_a").alias("rows_after"), F.col("missing_a").alias("missing_after"),
        pct("missing_a", "rows_a", "columns_a").alias("missing_percent_after"),
        (F.col("rows_b") - F.col("rows_a")).alias("rows_removed"),
        (F.col("missing_b") - F.col("missing_a")).alias("missing_reduced"),
    )
