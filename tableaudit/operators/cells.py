"""Long form of a table: one row per cell.

Per-column statistics (missing counts, distinct values, quantiles, codes,
correlation, histograms) are all "group by dataset and column" aggregates over
this form. The same functions then serve one wide table and many uploaded
tables at once, each upload being its own dataset key ``ds``.

Columns of a cells table:

``ds``           dataset key (table name, upload id, request id ...)
``position``     1-based column position
``column_name``  column name
``kind``         numerical, categorical or boolean
``num``          value as double for numerical and boolean cells, else null
``val``          canonical text of a present value, null when missing

Extra columns (such as a row id or the row's target) ride along unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import (
    BOOLEAN, CATEGORICAL, NUMERICAL, col, exact_number_text, is_float_type, number_text, present, text_of,
)

CELL_KEYS = ["ds", "position", "column_name", "kind"]


def _cell_struct(position: int, name: str, kind: str, dt: T.DataType) -> Column:
    c = present(col(name), dt)
    if kind == NUMERICAL:
        num = c.cast("double")
        val = number_text(num) if is_float_type(dt) else exact_number_text(c, num)
    elif kind == BOOLEAN:
        num = c.cast("double")
        val = text_of(c, dt)
    else:
        num = F.lit(None).cast("double")
        val = text_of(c, dt)
    return F.struct(
        F.lit(position).alias("position"),
        F.lit(name).alias("column_name"),
        F.lit(kind).alias("kind"),
        num.alias("num"),
        val.alias("val"),
    )


def table_cells(df: DataFrame, ds, roles: dict[str, str], keep: list[Column] | None = None) -> DataFrame:
    """Unpivot a wide table into cells, one generator pass with no shuffle.

    ``roles`` names the columns to unpivot and their kind; positions follow
    the table's own column order. ``keep`` are per-row expressions carried
    beside every cell (for example the row's target).
    """
    structs = []
    for i, f in enumerate(df.schema.fields, start=1):
        if f.name in roles:
            structs.append(_cell_struct(i, f.name, roles[f.name], f.dataType))
    ds_col = ds if isinstance(ds, Column) else F.lit(ds)
    return df.select(ds_col.alias("ds"), *(keep or []), F.inline(F.array(*structs)))


def table_values(df: DataFrame, ds, columns: list[str]) -> DataFrame:
    """Present values of numerical ``columns`` as (ds, position, column_name, x), unpivoted
    without building any cell text."""
    parts = []
    for i, f in enumerate(df.schema.fields, start=1):
        if f.name in columns:
            parts.append(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                                  present(col(f.name), f.dataType).cast("double").alias("x")))
    ds_col = ds if isinstance(ds, Column) else F.lit(ds)
    out = df.select(ds_col.alias("ds"), F.inline(F.array(*parts)))
    return out.where(F.col("x").isNotNull())


def kinds_of(roles: dict[str, str], kind: str) -> list[str]:
    return [n for n, r in roles.items() if r == kind]


__all__ = ["CELL_KEYS", "table_cells", "table_values", "kinds_of", "NUMERICAL", "CATEGORICAL", "BOOLEAN"]
