"""Compare the first and the current version of a table that keeps corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, present


def first_and_last(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: how many distinct versions it has, and its whole first and last row.

    Rows equal in key and version are copies. Only the rows at both ends of a key are kept on
    the way, so a key with very many versions takes no more memory than any other.
    """
    row = F.struct(*[col(c) for c in df.columns])
    ends = df.groupBy(col(key)).agg(F.min_by(row, col(version)).alias("first"), F.max_by(row, col(version)).alias("last"))
    counts = df.groupBy(col(key)).agg(F.count_distinct(col(version)).alias("versions"))
    return ends.join(counts, key)


def changed_rows(ends: DataFrame, key: str, version: str) -> DataFrame:
    """Keys whose first and last row differ, with the names of the differing columns in table order.

    Null and NaN are one missing value; ``version`` itself is not compared.
    """
    fields = [f for f in ends.schema["first"].dataType.fields if f.name not in (key, version)]
    names = [F.when(~present(F.col("first")[f.name], f.dataType).eqNullSafe(present(F.col("last")[f.name], f.dataType)),
                    F.lit(f.name)) for f in fields]
    return (ends.withColumn("changed_columns", F.array_compact(F.array(*names)))
            .where(F.size("changed_columns") > 0)
            .select(key, "versions", F.col("first")[version].alias("first_received"),
                    F.col("last")[version].alias("last_received"), "changed_columns"))


def latest_rows(df: DataFrame, key: str, version: str, columns: list[str] | None = None) -> DataFrame:
    """The row of each key with the greatest version, or only ``columns`` of it.

    Rows equal in key and version are copies. Like :func:`first_and_last`, it keeps one row per
    key and task on the way.
    """
    row = F.struct(*[col(c) for c in columns or df.columns])
    return df.groupBy(col(key).alias("_key")).agg(F.max_by(row, F.struct(col(version))).alias("_row")).select("_row.*")
