"""Audit and repair tabular training data with Apache Spark.

Three front doors, each taking any Spark DataFrame:

* :func:`suggest_targets` - the columns most likely to be the prediction target;
* :func:`analyze` - quality checks, a baseline tree, fairness and advice for a target;
* :func:`clean` - the repaired table with its change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .config import DEFAULT, AuditConfig


def suggest_targets(df: DataFrame, config: AuditConfig = DEFAULT) -> DataFrame:
    """rank, column_name, score, column_type of the likeliest target columns."""
    from .operators.profile import few_value_profile, suggest_targets as top
    from .plans.tables import TableAudit
    return top(few_value_profile(TableAudit(df, "table").cells()), config).drop("ds")


def analyze(df: DataFrame, target: str, config: AuditConfig = DEFAULT):
    """The full audit report of ``df`` with ``target`` as label (see ``AuditReport``)."""
    from .plans.report import analyze as run
    return run(df, target, "table", config)


def clean(df: DataFrame, config: AuditConfig = DEFAULT, exclude: tuple[str, ...] = ()):
    """Deduplicate, fill and clip ``df`` (columns in ``exclude`` are left as they are);
    returns the table, change log and what changed."""
    from .operators.cleaning import clean as run
    return run(df, config, exclude)


__all__ = ["AuditConfig", "DEFAULT", "analyze", "clean", "suggest_targets"]
