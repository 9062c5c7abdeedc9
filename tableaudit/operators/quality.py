"""The five data-quality checks (missing values, duplicate rows, class
imbalance, outliers, target leakage) and the target summaries they rest on.

Inputs are cells (see :mod:`.cells`) keyed by ``ds``, plus, where a check
needs whole rows or the target, a table of row signatures or labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, AuditConfig
from ..functions.columns import col, round_half_up, without_nan
from .encoding import category_text, rank_codes
from .quantiles import exact_quantiles, quartile_fences


# ---------------------------------------------------------------- missing

def missing_by_column(prof: DataFrame) -> DataFrame:
    """Columns with a missing cell: ds, position, column_name, missing_count, missing_percent."""
    return (prof.where(F.col("missing") > 0)
            .select("ds", "position", "column_name",
                    F.col("missing").alias("missing_count"),
                    round_half_up(F.lit(100.0) * F.col("missing") / F.col("rows"), 2).alias("missing_percent")))


def completeness(prof: DataFrame) -> DataFrame:
    """Per dataset: rows, cells, missing cells, completeness as a whole percent."""
    agg = prof.groupBy("ds").agg(
        F.max("rows").alias("rows"),
        F.count("*").alias("columns"),
        F.sum("missing").alias("missing_cells"),
    )
    cells = F.col("rows") * F.col("columns")
    pct = round_half_up(F.try_divide(F.lit(100.0) * (cells - F.col("missing_cells")), cells), 0)
    return agg.select(
        "ds", "rows", cells.alias("cells"), F.col("missing_cells").cast("long").alias("missing_cells"),
        pct.cast("long").alias("completeness_percent"),
        (F.col("missing_cells") > 0).alias("has_missing"),
    )


# ---------------------------------------------------------------- duplicates

def table_duplicates(df: DataFrame, ds) -> DataFrame:
    """Rows equal to an earlier row in every column (null and NaN equal), for one wide table.

    One aggregation on all columns: partial counts per distinct row on the
    map side, then one shuffle of the distinct rows.
    """
    clean = without_nan(df)
    groups = clean.groupBy(*[col(c) for c in clean.columns]).count()
    agg = groups.agg(F.sum("count").alias("n"), F.count("*").alias("distinct_rows"))
    return _duplicate_summary(agg.withColumn("ds", F.lit(ds)))


def row_signatures(cells: DataFrame) -> DataFrame:
    """One row per (ds, row_id) with its cells as a sorted array: the row's identity."""
    return cells.groupBy("ds", "row_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "val"))).alias("sig"))


def cell_duplicates(cells: DataFrame) -> DataFrame:
    """Duplicate rows per dataset from cells carrying ``row_id``."""
    sig = row_signatures(cells)
    groups = sig.groupBy("ds", "sig").count()
    agg = groups.groupBy("ds").agg(F.sum("count").alias("n"), F.count("*").alias("distinct_rows"))
    return _duplicate_summary(agg)


def _duplicate_summary(agg: DataFrame) -> DataFrame:
    dup = (F.col("n") - F.col("distinct_rows")).cast("long")
    return agg.select(
        "ds",
        dup.alias("duplicate_count"),
        round_half_up(F.try_divide(F.lit(100.0) * dup, F.col("n")), 2).alias("duplicate_percent"),
        (dup > 0).alias("has_duplicates"),
    )


# ---------------------------------------------------------------- classes

def class_counts(labels: DataFrame) -> DataFrame:
    """``labels`` holds ds and a non-null text ``label``: ds, label, row_count, n."""
    return with_totals(labels.groupBy("ds", "label").agg(F.count("*").alias("row_count")))


def with_totals(counts: DataFrame) -> DataFrame:
    """Counted classes (ds, label, row_count) with ``n``, the rows of all classes."""
    # Totals by aggregate: a window would hold all classes of a table in one task.
    return counts.join(counts.groupBy("ds").agg(F.sum("row_count").alias("n")), "ds")


def class_distribution(counts: DataFrame) -> DataFrame:
    """Classes largest first, ties by label: ds, rank, class_label, row_count, percent."""
    ranked = rank_codes(counts.withColumn("_order", F.struct(-F.col("row_count"), "label")), ["ds"], "_order")
    return ranked.select(
        "ds", (F.col("code") + 1).cast("int").alias("rank"),
        F.col("label").alias("class_label"), "row_count",
        round_half_up(F.lit(100.0) * F.col("row_count") / F.col("n"), 2).alias("percent"),
    )


def class_imbalance(counts: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Class count k, minority class and share; imbalanced when share < factor / k (k >= 2)."""
    agg = counts.groupBy("ds").agg(
        F.count("*").alias("k"),
        F.max("n").alias("n"),
        F.min(F.struct("row_count", "label")).alias("minority"),
    )
    share = F.col("minority.row_count") / F.col("n")
    k = F.col("k")
    return agg.select(
        "ds", k.cast("int").alias("class_count"),
        F.col("minority.label").alias("minority_class"),
        round_half_up(share, 3).alias("minority_share"),
        ((k >= 2) & (share < F.lit(config.imbalance_factor) / k)).alias("is_imbalanced"),
    )


def target_statistics(values: DataFrame) -> DataFrame:
    """Regression target summary from ds and non-null double ``x``."""
    agg = values.groupBy("ds").agg(
        F.count("*").alias("labelled_rows"),
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    std = F.when(F.col("labelled_rows") > 1, F.col("std"))
    return agg.select("ds", "labelled_rows",
                      round_half_up(F.col("mean"), 2).alias("mean"),
                      round_half_up(std, 2).alias("std"),
                      round_half_up(F.col("min"), 2).alias("min"),
                      round_half_up(F.col("max"), 2).alias("max"))


# ---------------------------------------------------------------- outliers

def numeric_values(cells: DataFrame) -> DataFrame:
    """Present values of numerical cells as (ds, position, column_name, x).

    A table already in that form (see ``TableAudit.numeric_values``) passes through.
    """
    if "x" in cells.columns and "kind" not in cells.columns:
        return cells.select("ds", "position", "column_name", "x")
    return (cells.where((F.col("kind") == "numerical") & F.col("num").isNotNull())
            .select("ds", "position", "column_name", F.col("num").alias("x")))


def iqr_bounds(cells: DataFrame, config: AuditConfig = DEFAULT, few_groups: bool = False) -> DataFrame:
    """Exact quartiles and fences per numerical column with a present value."""
    keys = ["ds", "position", "column_name"]
    q = exact_quantiles(numeric_values(cells), keys, [0.25, 0.75], config.quantile_accuracy, few_groups)
    return quartile_fences(q, keys, config.iqr_multiplier)


def count_outside(cells: DataFrame, fences: DataFrame, few_groups: bool = False) -> DataFrame:
    """Values strictly outside the fences per column: ds, position, column_name, outlier_count.

    With ``few_groups`` (the columns of one table) the fences go to every task, not the values to a
    task per column.
    """
    keys = ["ds", "position", "column_name"]
    fences = fences.select(*keys, "lower", "upper")
    vals = numeric_values(cells).join(F.broadcast(fences) if few_groups else fences, keys)
    out = (F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))
    return vals.groupBy(*keys).agg(F.count_if(out).alias("outlier_count"))


def outliers(cells: DataFrame, rows: DataFrame, config: AuditConfig = DEFAULT,
             fences: DataFrame | None = None, few_groups: bool = False) -> DataFrame:
    """Numerical columns with values outside the IQR fences; percent of all ``rows.n``."""
    fences = iqr_bounds(cells, config, few_groups) if fences is None else fences
    return outlier_shares(count_outside(cells, fences, few_groups), rows)


def outlier_shares(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Columns with an outlier_count above 0, and its percent of all ``rows.n``."""
    return (counts.join(rows, "ds").where(F.col("outlier_count") > 0)
            .select("ds", "position", "column_name", "outlier_count",
                    round_half_up(F.lit(100.0) * F.col("outlier_count") / F.col("n"), 2).alias("outlier_percent")))


# ---------------------------------------------------------------- leakage

def medians(cells: DataFrame, config: AuditConfig = DEFAULT, few_groups: bool = False) -> DataFrame:
    """Exact median of present values per numerical column: ds, position, column_name, median."""
    keys = ["ds", "position", "column_name"]
    q = exact_quantiles(numeric_values(cells), keys, [0.5], config.quantile_accuracy, few_groups)
    return q.select(*keys, F.col("q").alias("median"))


def target_moments(targets: DataFrame) -> DataFrame:
    """Mean and population variance of the row target ``y`` per dataset."""
    return targets.groupBy("ds").agg(F.avg("y").alias("ybar"), F.var_pop("y").alias("yvar"))


def correlations(cells: DataFrame, ystats: DataFrame, med: DataFrame | None = None,
                 config: AuditConfig = DEFAULT, few_groups: bool = False) -> DataFrame:
    """Pearson r of every encoded feature with the row's target ``y``.

    Numerical features use median-filled values; booleans 0/1; categorical
    features their label code, missing as 'nan'. Categorical columns are
    first reduced to one row per distinct text (count and sum of the
    centred target), so rows are never joined back to the code dictionary.
    A constant feature or target gives null r. ``ystats`` comes from
    :func:`target_moments`.
    """
    keys = ["ds", "position", "column_name"]
    c = cells.join(ystats, "ds").withColumn("yc", F.col("y") - F.col("ybar"))

    med = medians(cells, config, few_groups) if med is None else med
    num = (c.where(F.col("kind").isin("numerical", "boolean"))
           .join(med, keys, "left")
           .withColumn("x", F.coalesce(F.col("num"), F.col("median"))))
    num_r = num.groupBy(*keys).agg(
        F.try_divide(F.covar_pop("x", "yc"), F.stddev_pop("x") * F.stddev_pop("yc")).alias("r"))

    return num_r.unionByName(categorical_correlations(cells, ystats))


def categorical_correlations(cells: DataFrame, ystats: DataFrame) -> DataFrame:
    """Pearson r of each categorical column's label code with the centred target.

    Rows are first reduced to one per (column, text) with its count and the
    sum of the centred target, so the code dictionary is never joined back
    to the rows; r follows from sums over the coded distinct texts.
    """
    keys = ["ds", "position", "column_name"]
    c = cells.join(ystats, "ds").withColumn("yc", F.col("y") - F.col("ybar"))
    cat = category_text(c.where(F.col("kind") == "categorical"))
    per_text = cat.groupBy(*keys, "text").agg(
        F.count("*").alias("cnt"), F.sum("yc").alias("sy"), F.max("yvar").alias("yvar"))
    coded = rank_codes(per_text, keys, "text", keep_order=False)
    x = F.col("code").cast("double")
    sums = coded.groupBy(*keys).agg(
        F.sum("cnt").alias("n"), F.sum(x * F.col("cnt")).alias("sx"),
        F.sum(x * x * F.col("cnt")).alias("sxx"), F.sum(x * F.col("sy")).alias("sxy"),
        F.sum("sy").alias("sy"), F.max("yvar").alias("yvar"))
    n = F.col("n")
    mx = F.col("sx") / n
    cov = F.col("sxy") / n - mx * (F.col("sy") / n)
    var_x = F.col("sxx") / n - mx * mx
    denom = F.sqrt(F.when(var_x > 0, var_x)) * F.sqrt(F.when(F.col("yvar") > 0, F.col("yvar")))
    return sums.select(*keys, F.try_divide(cov, denom).alias("r"))


def table_correlations(df: DataFrame, ds, y: str, columns: list[tuple[int, str, str]],
                       fills: dict[str, float], fences: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Pearson r of numerical (median-filled) and 0/1 boolean columns of a wide table with
    its target column ``y``, all in one aggregate pass: ds, position, column_name, r.

    ``columns`` lists (position, name, kind); ``fills`` holds each numerical column's median
    (a column without one has no present value and is left out). With ``fences`` (lower, upper)
    the same pass also counts each numerical column's values outside them, as outlier_count.
    """
    from ..functions.columns import col as qcol, present
    fields = {f.name: f.dataType for f in df.schema.fields}
    used, aggs = [], []
    for pos, name, kind in columns:
        if kind == "numerical":
            if fills.get(name) is None:
                continue
            x = F.coalesce(present(qcol(name), fields[name]).cast("double"), F.lit(float(fills[name])))
        else:
            x = qcol(name).cast("double")
        i = len(used)
        used.append((pos, name))
        aggs.append(F.try_divide(F.covar_pop(x, F.col(y)), F.stddev_pop(x) * F.stddev_pop(F.col(y))).alias(f"r{i}"))
        if fences is not None:
            lower, upper = fences.get(name, (None, None))
            value = present(qcol(name), fields[name]).cast("double")
            outside = F.lit(False) if lower is None else (value < F.lit(lower)) | (value > F.lit(upper))
            aggs.append(F.count_if(outside).alias(f"o{i}"))
    counted = "" if fences is None else ", outlier_count bigint"
    if not used:
        return df.sparkSession.createDataFrame([], "ds string, position int, column_name string, r double" + counted)
    one = df.agg(*aggs)
    parts = [F.struct(F.lit(pos).alias("position"), F.lit(name).alias("column_name"), F.col(f"r{i}").alias("r"),
                      *([] if fences is None else [F.col(f"o{i}").alias("outlier_count")]))
             for i, (pos, name) in enumerate(used)]
    ds_col = ds if not isinstance(ds, str) else F.lit(ds)
    return one.select(ds_col.alias("ds"), F.inline(F.array(*parts)))


def leakage(corr: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """Features with |r| above the threshold: ds, position, column_name, r (4 dp)."""
    return (corr.where(F.col("r").isNotNull() & (F.abs("r") > config.leakage_threshold))
            .select("ds", "position", "column_name", round_half_up(F.col("r"), 4).alias("r")))
