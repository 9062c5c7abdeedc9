"""Learn how to fill and clip a table from some of its rows, and apply that to any rows.

Unlike :mod:`.cleaning`, which repairs one table by its own statistics, nothing here is learned
from the rows that are repaired, so test rows and later data stay unseen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, AuditConfig
from ..functions.columns import col, is_number_type, present
from .cells import table_values
from .cleaning import mode_fills
from .quantiles import exact_quantiles, quartile_fences

_KEYS = ["ds", "position", "column_name"]


@dataclass
class Repairs:
    """What was learned: a fill per column, fences per numeric column, and columns to leave empty."""

    numbers: dict[str, float]
    texts: dict[str, str]
    fences: dict[str, tuple[float, float]]
    emptied: list[str]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """column_name, fill_number, fill_text, lower, upper, emptied: one row per column named."""
        names = sorted({*self.numbers, *self.texts, *self.emptied})
        return spark.createDataFrame(
            [(c, self.numbers.get(c), self.texts.get(c), *self.fences.get(c, (None, None)), c in self.emptied) for c in names],
            "column_name string, fill_number double, fill_text string, lower double, upper double, emptied boolean")


def learn_repairs(rows: DataFrame, features: list[str], emptied: list[str] = (), config: AuditConfig = DEFAULT) -> Repairs:
    """Medians, most frequent texts and outlier fences of ``rows``.

    Fences hold for the filled columns; a column whose quartiles are equal has none. Features
    without any value join ``emptied``. Booleans and timestamps are left as they are.
    """
    fields = {f.name: f.dataType for f in rows.schema.fields}
    used = [c for c in features if c not in emptied]
    number_columns = [c for c in used if is_number_type(fields[c])]
    text_columns = [c for c in used if isinstance(fields[c], T.StringType)]
    numbers, fences = {}, {}
    if number_columns:
        medians = exact_quantiles(table_values(rows, "t", number_columns), _KEYS, [0.5], config.quantile_accuracy, few_groups=True)
        numbers = {r["column_name"]: float(r["q"]) for r in medians.collect()}
    if numbers:
        filled = rows.select(*[F.coalesce(present(col(c), fields[c]).cast("double"), F.lit(v)).alias(c) for c, v in numbers.items()])
        quartiles = exact_quantiles(table_values(filled, "t", list(numbers)), _KEYS, [0.25, 0.75], config.quantile_accuracy, few_groups=True)
        fences = {r["column_name"]: (r["lower"], r["upper"])
                  for r in quartile_fences(quartiles, _KEYS, config.iqr_multiplier).where(F.col("iqr") != 0).collect()}
    # Each text column is taken as having a gap: rows to repair later may have one.
    only_texts = rows.select(*[col(c) for c in text_columns])
    texts = {c: value for _, c, value, _ in mode_fills(only_texts, dict.fromkeys(text_columns, 1))}
    valueless = [c for c in number_columns + text_columns if c not in numbers and c not in texts]
    return Repairs(numbers, texts, fences, [*emptied, *valueless])


def repair(df: DataFrame, repairs: Repairs, features: list[str]) -> DataFrame:
    """Apply what was learned to the features of ``df``; numeric features become double."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name in features:
            number = is_number_type(f.dataType)
            if f.name in repairs.emptied:
                c = F.lit(None).cast("double" if number else f.dataType)
            elif number:
                c = F.coalesce(present(c, f.dataType).cast("double"), F.lit(repairs.numbers[f.name]))
                if f.name in repairs.fences:
                    lower, upper = repairs.fences[f.name]
                    c = F.least(F.greatest(c, F.lit(lower)), F.lit(upper))
            elif f.name in repairs.texts:
                c = F.coalesce(c, F.lit(repairs.texts[f.name]))
        out.append(c.alias(f.name))
    return df.select(*out)
