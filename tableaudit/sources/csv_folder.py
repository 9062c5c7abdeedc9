"""Read a user's own CSV export: a folder of headed files that together are one table.

Files are read in parallel, one task per file or more files per task. Types are judged over all
of them, so it doesn't matter how rows are spread: a column that holds text in one file is text
in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MISSING_TOKENS
from ..functions.columns import quote
from .readers import Unreadable, header_names
from .uploads import inferred_type, type_evidence

# Fields may hold line breaks inside quotes, so a file is not cut into pieces.
OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "maxColumns": "100000", "maxCharsPerColumn": "-1"}


def read_cell_texts(spark: SparkSession, path: str) -> DataFrame:
    """The table's cells as text, missing tokens as null, under the names of the header.

    All files have the same header. Blank and repeated names are told apart as in single files,
    short rows are padded with gaps, blank lines skipped. A file with a field beyond the header's
    width fails the read, since its cells may belong to other columns.
    """
    first = spark.read.options(**OPTIONS).option("header", "false").csv(path).first()
    if first is None:
        raise Unreadable("no file of the folder has a header")
    head = [(name or "").removeprefix("\ufeff") for name in first]
    places = [f"c{i}" for i in range(len(head))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*places, "beyond"]])
    cells = spark.read.options(**OPTIONS).option("header", "true").schema(schema).csv(path)
    fits = F.when(F.col("beyond").isNotNull(), F.raise_error(F.lit("a row has more fields than the header"))).otherwise(True)
    return cells.where(fits).select(*[
        F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(name) for c, name in zip(places, header_names(head))])


def column_types(texts: DataFrame) -> dict[str, str]:
    """Inferred type of every column (boolean, bigint, double or string), in one pass over all files."""
    found = texts.agg(*[inferred_type(type_evidence(F.col(quote(name)))) for name in texts.columns]).first()
    return dict(zip(texts.columns, found))


def typed(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast cell texts to their inferred types; integers are decimals, as they may exceed 64 bits."""
    casts = {"boolean": lambda c: F.lower(c) == "true", "bigint": lambda c: F.trim(c).try_cast("decimal(38,0)"),
             "double": lambda c: F.trim(c).try_cast("double"), "string": lambda c: c}
    return texts.select(*[casts[types[name]](F.col(quote(name))).alias(name) for name in texts.columns])
