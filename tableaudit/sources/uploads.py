"""Uploaded files as Spark tables.

``parse_uploads`` decodes every file once, on executors, into its header and
rows of cell texts (one output row per file). Everything after that is Spark
over long-form cells keyed by ``upload_id``: type inference, profiles, quality
checks and cleaning run for all uploads in one job each.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_number_text
from . import readers
from .readers import read_upload

# The decoder runs in Python workers, which need not have this package
# installed: ship the two modules' code with the task instead of by name.
cloudpickle.register_pickle_by_value(readers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_SCHEMA = ("upload_id bigint, file_name string, extension string, status string, layout string, "
                 "column_names array<string>, rows array<array<string>>, error string")

#: Decoded cells that a task holds before it hands them on; a larger file is handed on alone.
CELLS_AT_ONCE = 200_000

# Inferred-type patterns, applied to present cell texts.
BOOLEAN_PATTERN = r"^(?i)(true|false)$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_PATTERN = r"^\s*[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?\s*$|^\s*(?i)[+-]?(inf|infinity)\s*$"


def _parse_batches(batches):
    names = ("upload_id", "file_name", "extension", "status", "layout", "column_names", "rows", "error")
    for pdf in batches:
        done, cells = [], 0
        for uid, name, content in zip(pdf["upload_id"], pdf["file_name"], pdf["content"]):
            ext, status, layout, columns, rows, error = read_upload(name, bytes(content) if content is not None else b"")
            done.append((uid, name, ext, status, layout, columns, rows, error))
            cells += len(columns or ()) * (len(rows or ()) + 1)
            # Handed on in small lots: the cells of a whole batch of files need not fit in memory.
            if cells >= CELLS_AT_ONCE:
                yield pd.DataFrame(done, columns=names)
                done, cells = [], 0
        if done:
            yield pd.DataFrame(done, columns=names)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload: extension, status (converted / failed / rejected), layout,
    column names and rows of cell texts."""
    files = uploads.select("upload_id", "file_name", "content")
    spread = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < spread:
        # Few input splits (small tables) would decode every file in one task.
        files = files.repartition(spread, "upload_id")
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def upload_status(parsed: DataFrame) -> DataFrame:
    """upload_id, extension, status, columns and data rows of the converted table (0 otherwise)."""
    ok = F.col("status") == "converted"
    return parsed.select(
        "upload_id", "extension", "status",
        F.when(ok, F.size("column_names")).otherwise(0).cast("int").alias("columns"),
        F.when(ok, F.size("rows")).otherwise(0).cast("long").alias("data_rows"),
    )


def upload_columns(parsed: DataFrame) -> DataFrame:
    """upload_id, column_position (from 1), column_name of every converted upload."""
    conv = parsed.where(F.col("status") == "converted")
    return conv.select("upload_id", F.posexplode("column_names").alias("p", "column_name")).select(
        "upload_id", (F.col("p") + 1).cast("int").alias("column_position"), "column_name")


def upload_cells(parsed: DataFrame) -> DataFrame:
    """upload_id, row_number, column_position, column_name, value for every data cell."""
    conv = parsed.where(F.col("status") == "converted")
    rows = conv.select("upload_id", "column_names", F.posexplode("rows").alias("r", "cells"))
    cells = rows.select("upload_id", (F.col("r") + 1).cast("long").alias("row_number"), "column_names",
                        F.posexplode("cells").alias("p", "value"))
    return cells.select("upload_id", "row_number", (F.col("p") + 1).cast("int").alias("column_position"),
                        F.element_at("column_names", F.col("p") + 1).alias("column_name"), "value")


def infer_types(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """upload_id, column_position, column_name, inferred_type (boolean, bigint, double, string).

    Over a column's present values: boolean if no gaps and all are true/false
    in any case; bigint if no gaps and all are integers; double if all are
    numbers (gaps allowed) or there is no value at all; otherwise string.
    """
    counts = [c.alias(name) for name, c in type_evidence(F.col("value")).items()]
    agg = cells.groupBy("upload_id", "column_position").agg(*counts)
    t = columns.join(agg, ["upload_id", "column_position"], "left")
    kind = inferred_type({name: F.coalesce(F.col(name), F.lit(0)) for name in type_evidence(F.col("value"))})
    return t.select("upload_id", "column_position", "column_name", kind.alias("inferred_type"))


def type_evidence(v: Column) -> dict[str, Column]:
    """Aggregates over a column's cell texts that settle its type."""
    present = v.isNotNull()
    return {"gaps": F.count_if(~present), "present": F.count_if(present),
            "not_bool": F.count_if(present & ~v.rlike(BOOLEAN_PATTERN)),
            "not_int": F.count_if(present & ~v.rlike(INTEGER_PATTERN)),
            "not_num": F.count_if(present & ~v.rlike(NUMBER_PATTERN))}


def inferred_type(counts: dict[str, Column]) -> Column:
    """Type name from the counts of :func:`type_evidence` (see :func:`infer_types` for the rules)."""
    return (F.when(counts["present"] == 0, "double")
            .when((counts["gaps"] == 0) & (counts["not_bool"] == 0), "boolean")
            .when((counts["gaps"] == 0) & (counts["not_int"] == 0), "bigint")
            .when(counts["not_num"] == 0, "double")
            .otherwise("string"))


def typed_cells(cells: DataFrame, types: DataFrame, ds: str = "upload_id") -> DataFrame:
    """Cells in the audit's long form: upload_id, ds, row_id, position, column_name, kind, num, val
    and the raw ``value``.

    bigint and double columns are numerical, gap-free booleans boolean,
    everything else categorical. Numbers compare by value (1 equals 1.0) and
    integers beyond 2^53 digit by digit, booleans by their lower-cased text.
    """
    t = cells.join(types.select("upload_id", "column_position", "inferred_type"), ["upload_id", "column_position"])
    it = F.col("inferred_type")
    kind = F.when(it.isin("bigint", "double"), "numerical").when(it == "boolean", "boolean").otherwise("categorical")
    num = (F.when(it.isin("bigint", "double"), F.trim(F.col("value")).try_cast("double"))
           .when(it == "boolean", (F.lower(F.col("value")) == "true").cast("double")))
    digits = F.when(F.col("value").rlike(INTEGER_PATTERN), F.coalesce(
        F.trim(F.col("value")).try_cast("decimal(38,0)").cast("string"), F.trim(F.col("value"))))
    val = (F.when(it.isin("bigint", "double"), exact_number_text(digits, num))
           .when(it == "boolean", F.lower(F.col("value")))
           .otherwise(F.col("value")))
    return t.select("upload_id", F.col(ds).alias("ds"), F.col("row_number").alias("row_id"),
                    F.col("column_position").alias("position"), "column_name",
                    kind.alias("kind"), num.alias("num"), val.alias("val"), "value")


def csv_line(values) -> F.Column:
    """One CSV line from an array of texts: missing empty, fields with a comma,
    quote or line break quoted with doubled quotes. A lone missing cell is written
    as "" because readers skip blank lines."""
    def quoted(x):
        needs = x.rlike('[,"\r\n]')
        return (F.when(x.isNull(), F.lit(""))
                .when(needs, F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')))
                .otherwise(x))
    line = F.array_join(F.transform(values, quoted), ",", "")
    return F.when((F.size(values) == 1) & (line == ""), F.lit('""')).otherwise(line)
