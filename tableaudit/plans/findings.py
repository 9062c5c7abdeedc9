"""What the five checks find in one labelled table, each fact taken from the table once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..functions.columns import CATEGORICAL, NUMERICAL, col
from ..functions.session import held
from ..operators import quality as q
from ..operators.quantiles import exact_quantiles
from ..operators.report import quality_summary as summarize
from .loan_audit import category_correlations
from .tables import TableAudit


@dataclass
class Findings:
    """Results of the checks, keyed by ds. All are small tables of at most a row per column, held
    by the session, so reading them again costs no pass over the data."""

    missing: DataFrame
    completeness: DataFrame
    duplicates: DataFrame
    imbalance: DataFrame | None       # None for a numeric target of many values
    outliers: DataFrame
    leakage: DataFrame
    summary: DataFrame


def many_values(audit: TableAudit) -> bool:
    """Whether the target has too many values to be taken as classes."""
    limit = audit.config.max_classes_numeric_target
    return audit.df.select(col(audit.target)).distinct().limit(limit + 1).count() > limit


def table_findings(audit: TableAudit) -> Findings:
    """Run the five checks in seven passes over the table, whatever its width: missing cells,
    classes, repeated rows, two for exact quartiles, numbers, and texts."""
    audit.measure()
    missing = audit.missing_profile()
    complete = q.completeness(missing)
    duplicates = held(q.table_duplicates(audit.df, audit.ds))
    imbalance = None
    if not (audit.target_is_numeric and many_values(audit)):
        imbalance = held(q.class_imbalance(q.with_totals(audit.label_counts), audit.config))

    keys = ["ds", "position", "column_name"]
    medians, fences = {}, {}
    if audit.features(NUMERICAL):
        found = exact_quantiles(audit.numeric_values(), keys, [0.25, 0.5, 0.75], audit.config.quantile_accuracy, few_groups=True)
        by_column: dict[str, dict[float, float]] = {}
        for r in found.collect():
            by_column.setdefault(r["column_name"], {})[r["prob"]] = r["q"]
        medians = {c: v[0.5] for c, v in by_column.items()}
        reach = {c: audit.config.iqr_multiplier * (v[0.75] - v[0.25]) for c, v in by_column.items()}
        fences = {c: (v[0.25] - reach[c], v[0.75] + reach[c]) for c, v in by_column.items()}
    columns = [(audit.position(c), c, audit.roles[c]) for c in audit.features() if audit.roles[c] != CATEGORICAL]
    numbers = held(q.table_correlations(audit.with_target_code(), audit.ds, "_y", columns, medians, fences))
    outliers = q.outlier_shares(numbers.drop("r"), audit.rows)
    leakage = held(q.leakage(numbers.drop("outlier_count").unionByName(category_correlations(audit)), audit.config))
    summary = summarize(audit.rows, complete, duplicates, imbalance, outliers, leakage)
    return Findings(missing, complete, duplicates, imbalance, outliers, leakage, summary)
