"""Thresholds and word lists that steer every audit step.

All of them live in one frozen object so a caller can change a rule without
touching the code that applies it.
"""

from __future__ import annotations

from dataclasses import dataclass


# Cell texts that a file reader turns into a missing value (exact, case-sensitive).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Substrings of a lower-cased column name that hint at a prediction target.
TARGET_KEYWORDS = ("target", "label", "class", "output", "result", "outcome", "predict", "y")

# Substrings of a lower-cased column name that mark a sensitive attribute.
SENSITIVE_KEYWORDS = ("gender", "sex", "age", "race", "ethnicity", "religion")

# File extensions (lower case) that the upload readers accept.
READABLE_EXTENSIONS = ("csv", "json", "xlsx")


@dataclass(frozen=True)
class AuditConfig:
    leakage_threshold: float = 0.8
    overfitting_threshold: float = 0.15
    fairness_threshold: float = 0.1
    min_labelled_rows: int = 10
    max_classes_numeric_target: int = 10
    imbalance_factor: float = 0.5
    iqr_multiplier: float = 1.5
    high_cardinality: int = 50
    test_share_denominator: int = 5
    seed: int = 42
    training_cap: int | None = 20000
    classifier_depth: int = 7
    regressor_depth: int = 8
    max_bins: int = 64
    max_groups: int = 10
    min_group_rows: int = 5
    histogram_bins: int = 20
    histogram_features: int = 5
    scatter_points: int = 200
    matrix_classes: int = 15
    listed_classes: int = 20
    suggestions: int = 3
    # Rank error of the quantile sketch used to bracket exact quantiles.
    quantile_accuracy: int = 10000
    # Most (dataset, column) groups whose small per-group tables may pass through the driver.
    local_groups: int = 20000
    target_keywords: tuple[str, ...] = TARGET_KEYWORDS
    sensitive_keywords: tuple[str, ...] = SENSITIVE_KEYWORDS


DEFAULT = AuditConfig()
