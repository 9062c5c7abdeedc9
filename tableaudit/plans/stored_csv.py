"""Clean a user's own CSV export, stored as a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, AuditConfig
from ..functions.session import durable
from ..operators.cleaning import clean, gap_counts
from ..sources.csv_folder import column_types, read_cell_texts, typed
from ..sources.csv_sink import write_csv


def clean_csv_folder(spark: SparkSession, folder: str, out: str, config: AuditConfig = DEFAULT) -> DataFrame:
    """Clean the table in the CSV files of ``folder`` and write it under ``out``: the headed CSV in
    ``table`` and its change log in ``change_log``.

    Returns one row per column: position, column_name, inferred_type, missing_before (gaps as
    read), filled and clipped cells, and the table's rows_before and rows_after.
    """
    # Parsing and type inference read the texts twice, and a file is slow to parse.
    texts = durable(read_cell_texts(spark, folder))
    types = column_types(texts)
    table = typed(texts, types)
    gaps, rows = gap_counts(table), table.count()
    result = clean(table, config)
    write_csv(result.table, f"{out}/table")
    result.change_log.coalesce(1).write.parquet(f"{out}/change_log")
    filled = {name: n for _, name, _, n in [*result.medians, *result.modes]}
    clipped = {name: n for _, name, _, _, n in result.fences}
    return spark.createDataFrame(
        [(i, name, types[name], gaps[name], filled.get(name, 0), clipped.get(name, 0), rows, rows - result.rows_removed)
         for i, name in enumerate(table.columns, start=1)],
        "position int, column_name string, inferred_type string, missing_before bigint, filled bigint, clipped bigint, "
        "rows_before bigint, rows_after bigint")
