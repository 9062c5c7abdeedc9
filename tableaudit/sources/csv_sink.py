"""Write a table as headed CSV that reads back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import without_nan

# Writer options: header, comma separator, RFC 4180 quoting with doubled
# quotes, missing as an empty field, spaces kept, full timestamp precision.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Reader options that undo the writer above.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def header_line(columns: list[str]) -> str:
    """The header as the writer prints it."""
    def q(name: str) -> str:
        if any(ch in name for ch in ',"\r\n') or name == "":
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(q(c) for c in columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under ``path`` (NaN written as an empty field)."""
    without_nan(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


# Stand-in that the reader gives a quoted empty field ("") so it is not taken
# as missing; it is turned back into the empty string right after reading.
_QUOTED_EMPTY = "\u0001"


def read_csv(spark, path: str, schema=None) -> DataFrame:
    """Read what :func:`write_csv` wrote: an empty field is missing, ``""`` is the empty string."""
    from pyspark.sql import types as T
    reader = spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", _QUOTED_EMPTY)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _QUOTED_EMPTY, F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def csv_summary(df: DataFrame) -> DataFrame:
    """Header line, data rows and empty fields of the CSV that :func:`write_csv` makes."""
    clean = without_nan(df)
    empty = sum((F.col(f"`{c}`").isNull().cast("long") for c in clean.columns), F.lit(0).cast("long"))
    return clean.agg(F.count("*").alias("data_rows"), F.coalesce(F.sum(empty), F.lit(0)).alias("empty_fields")).select(
        F.lit(header_line(df.columns)).alias("header"), "data_rows", "empty_fields")
