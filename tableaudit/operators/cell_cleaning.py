"""The four cleaning steps over long-form cells, for many tables at once.

Uploaded tables all have different columns, so they cannot share one wide
DataFrame; here every step is a grouped aggregate keyed by ``(ds, column)``
and an update of the cells, and one job cleans every table:

1. rows equal in every cell keep their first copy (lowest ``row_id``);
2. numerical gaps get the exact median of the column;
3. categorical gaps get the most frequent value, smallest text on ties;
4. numerical values are clipped to the IQR fences unless the IQR is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, AuditConfig
from ..functions.columns import number_text
from ..functions.session import durable
from .quality import numeric_values, row_signatures
from .quantiles import exact_quantiles, quartile_fences

KEYS = ["ds", "position", "column_name"]


@dataclass
class CellCleaning:
    cells: DataFrame        # cleaned cells, same columns as the input
    log: DataFrame          # ds, step_order, step, position, column_name, affected, fill_number, fill_text, lower, upper


def distinct_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of the first copy (lowest row_id) of every distinct row per dataset, and
    per dataset the rows before and after (ds, before, after)."""
    sig = durable(row_signatures(cells))
    keep = sig.groupBy("ds", "sig").agg(F.min("row_id").alias("row_id")).select("ds", "row_id")
    counts = sig.groupBy("ds").agg(F.count("*").alias("before"), F.count_distinct("sig").alias("after"))
    return cells.join(keep, ["ds", "row_id"], "left_semi"), counts


def clean_cells(cells: DataFrame, config: AuditConfig = DEFAULT, few_groups: bool = False) -> CellCleaning:
    """Run the four steps; cells need ds, row_id, position, column_name, kind, num, val.

    ``few_groups`` tells that the numerical (ds, column) groups are at most
    ``config.local_groups`` (see ``exact_quantiles``).
    """
    kept, counts = distinct_rows(cells)
    # Every later step reads the kept rows; saving them runs the row comparison once.
    kept = durable(kept)
    removed = counts.select("ds", (F.col("before") - F.col("after")).alias("affected"))

    is_num = F.col("kind") == "numerical"
    is_cat = F.col("kind") == "categorical"
    med = exact_quantiles(numeric_values(kept), KEYS, [0.5], config.quantile_accuracy, few_groups).select(
        *KEYS, F.col("q").alias("median"))
    counts = kept.where(is_cat & F.col("val").isNotNull()).groupBy(*KEYS, "val").agg(F.count("*").alias("cnt"))
    mode = counts.groupBy(*KEYS).agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("val").alias("v")))["v"].alias("mode"))
    gaps = kept.groupBy(*KEYS, "kind").agg(F.count_if(F.col("val").isNull()).alias("gaps"))

    filled = (kept.join(med, KEYS, "left").join(mode, KEYS, "left")
              .withColumn("num", F.when(is_num, F.coalesce(F.col("num"), F.col("median"))).otherwise(F.col("num")))
              .withColumn("val", F.when(is_num, F.coalesce("val", number_text(F.col("num"))))
                          .when(is_cat, F.coalesce(F.col("val"), F.col("mode"))).otherwise(F.col("val")))
              .drop("median", "mode"))
    filled = durable(filled)

    q = exact_quantiles(numeric_values(filled), KEYS, [0.25, 0.75], config.quantile_accuracy, few_groups)
    fences = quartile_fences(q, KEYS, config.iqr_multiplier).where(F.col("iqr") != 0).select(*KEYS, "lower", "upper")
    low = F.col("num") < F.col("lower")
    high = F.col("num") > F.col("upper")
    clipped_flag = is_num & F.coalesce(low | high, F.lit(False))
    with_fences = filled.join(fences, KEYS, "left").withColumn("_clipped", clipped_flag)
    clip_counts = with_fences.groupBy(*KEYS, "lower", "upper").agg(F.count_if("_clipped").alias("affected"))
    out = (with_fences
           .withColumn("num", F.when(F.col("_clipped") & low, F.col("lower"))
                       .when(F.col("_clipped") & high, F.col("upper")).otherwise(F.col("num")))
           .withColumn("val", F.when(F.col("_clipped"), number_text(F.col("num"))).otherwise(F.col("val"))))
    if "value" in out.columns:
        # The cell text as written out: repaired cells show their new value.
        out = out.withColumn("value", F.when(F.col("_clipped"), F.col("val")).otherwise(
            F.coalesce(F.col("value"), F.col("val"))))
    out = out.drop("lower", "upper", "_clipped")

    num_fill = (gaps.where((F.col("kind") == "numerical") & (F.col("gaps") > 0)).join(med, KEYS)
                .select("ds", F.lit(2).alias("step_order"), F.lit("impute_median").alias("step"), "position",
                        "column_name", F.col("gaps").alias("affected"), F.col("median").alias("fill_number"),
                        F.lit(None).cast("string").alias("fill_text")))
    cat_fill = (gaps.where((F.col("kind") == "categorical") & (F.col("gaps") > 0)).join(mode, KEYS)
                .select("ds", F.lit(3).alias("step_order"), F.lit("impute_mode").alias("step"), "position",
                        "column_name", F.col("gaps").alias("affected"), F.lit(None).cast("double").alias("fill_number"),
                        F.col("mode").alias("fill_text")))
    dup = removed.where(F.col("affected") > 0).select(
        "ds", F.lit(1).alias("step_order"), F.lit("drop_duplicates").alias("step"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("column_name"),
        "affected", F.lit(None).cast("double").alias("fill_number"), F.lit(None).cast("string").alias("fill_text"))
    caps = clip_counts.where(F.col("affected") > 0).select(
        "ds", F.lit(4).alias("step_order"), F.lit("cap_outliers").alias("step"), "position", "column_name",
        "affected", F.lit(None).cast("double").alias("fill_number"), F.lit(None).cast("string").alias("fill_text"),
        "lower", "upper")
    none = F.lit(None).cast("double")
    log = (dup.withColumn("lower", none).withColumn("upper", none)
           .unionByName(num_fill.withColumn("lower", none).withColumn("upper", none))
           .unionByName(cat_fill.withColumn("lower", none).withColumn("upper", none))
           .unionByName(caps))
    return CellCleaning(out, log)
