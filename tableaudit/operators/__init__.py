"""Audit steps as DataFrame functions: cells, profiles, quality checks, quantiles, codes,
splits, the baseline model, metrics, fairness, cleaning and reports."""
