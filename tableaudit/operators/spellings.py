"""One spelling per category: texts that differ only in case or outer white space are one value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import CATEGORICAL, col
from .cells import table_cells
from .profile import few_value_profile


def category_columns(df: DataFrame, most: int = 50) -> list[str]:
    """Text columns with at most ``most`` distinct values, in table order.

    A column of many values is told apart by a sketch, so its values are never shuffled.
    """
    texts = {f.name: CATEGORICAL for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    if not texts:
        return []
    few = few_value_profile(table_cells(df, "t", texts), most).where(F.col("distinct_count") <= most)
    found = {r["column_name"] for r in few.select("column_name").collect()}
    return [c for c in texts if c in found]


def trimmed(text: Column) -> Column:
    """The text without spaces, tabs and line breaks at both ends."""
    return F.regexp_replace(text, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")


def spelling_changes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Texts to replace: column_name, spelling, replacement, rows.

    A category's texts become its most frequent trimmed text, the smallest in code-point order
    on ties. ``columns`` have few values, so the counted texts are a small table.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, spelling string, replacement string, rows bigint")
    counts = (table_cells(df, "t", {c: CATEGORICAL for c in columns}).where(F.col("val").isNotNull())
              .groupBy("column_name", F.col("val").alias("spelling")).agg(F.count("*").alias("rows"))
              .withColumn("_text", trimmed(F.col("spelling"))).withColumn("_category", F.lower("_text")))
    by_text = counts.withColumn("_seen", F.sum("rows").over(Window.partitionBy("column_name", "_text")))
    best = F.min(F.struct(-F.col("_seen"), "_text")).over(Window.partitionBy("column_name", "_category"))
    return (by_text.withColumn("replacement", best["_text"]).where(F.col("spelling") != F.col("replacement"))
            .select("column_name", "spelling", "replacement", "rows"))


def respell(df: DataFrame, changes: dict[str, dict[str, str]]) -> DataFrame:
    """The table with the texts of each column replaced as ``changes`` says: {column: {old: new}}."""
    def replaced(name: str) -> Column:
        if name not in changes:
            return col(name)
        pairs = F.create_map(*[F.lit(text) for pair in changes[name].items() for text in pair])
        return F.coalesce(F.try_element_at(pairs, col(name)), col(name)).alias(name)
    return df.select(*[replaced(c) for c in df.columns])
