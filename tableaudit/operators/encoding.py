"""Label encoding: each distinct text of a column gets its 0-based rank in
code-point order.

A window ordered within one column would put an id-like column in one task.
Instead the distinct values are range-partitioned on (group, text) and sorted
inside each partition; each row takes its partition id and position there,
and the result is saved to the checkpoint folder. A row's rank is then its
offset inside its partition plus the number of rows of the same group in
earlier partitions, read from a small table of per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import durable

NAN_TEXT = "nan"


def rank_codes(distinct: DataFrame, keys: list[str], order_col: str, code_col: str = "code",
               rows_per_partition: int = 250_000, keep_order: bool = True) -> DataFrame:
    """Add ``code``: the 0-based rank of ``order_col`` within each ``keys`` group.

    ``distinct`` must hold each (keys, order_col) once. It is saved first (range
    partitioning samples its input, which would otherwise compute it twice), and
    its row count sets the number of range partitions, so no ranking task holds
    more than about ``rows_per_partition`` values. Callers that need the codes but not the
    values leave out ``order_col`` with ``keep_order``, so long texts are not saved again.
    """
    spark = distinct.sparkSession
    distinct = durable(distinct)
    n = distinct.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // rows_per_partition), 1)
    ranged = (distinct.repartitionByRange(parts, *keys, order_col)
              .sortWithinPartitions(*keys, order_col))
    if not keep_order:
        ranged = ranged.drop(order_col)
    # Ids are taken in the stage that range-partitions and sorts, then saved, so
    # they never depend on how a later read splits the data.
    with_id = durable(ranged.withColumn("_pid", F.spark_partition_id())
                      .withColumn("_mid", F.monotonically_increasing_id()))
    spans = with_id.groupBy(*keys, "_pid").agg(F.min("_mid").alias("_start"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = with_id.join(offsets.drop("_cnt"), keys + ["_pid"])
    code = (F.col("_mid") - F.col("_start") + F.col("_off")).cast("long")
    return out.withColumn(code_col, code).drop("_pid", "_mid", "_start", "_off")


def category_text(cells: DataFrame) -> DataFrame:
    """Categorical cells with missing taken as the text 'nan' (merging with a literal 'nan')."""
    return cells.withColumn("text", F.coalesce(F.col("val"), F.lit(NAN_TEXT)))


def label_dictionary(cells: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Code dictionary of categorical cells: ds, position, column_name, text, code."""
    keys = ["ds", "position", "column_name"] + (extra_keys or [])
    cat = category_text(cells.where(F.col("kind") == "categorical"))
    distinct = cat.select(*keys, "text").distinct()
    return rank_codes(distinct, keys, "text")
