"""How far each period of a table departs from all earlier ones, column by column.

Numbers are compared by the largest gap between the two sides' cumulative shares, texts and
booleans by half the sum of the differences between their shares. Both need, for every distinct
value, how often it occurs in each period. Periods are few (months), values may be many: values
are cut into ranges that one task can sort, and each range starts from the counts of those before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import CATEGORICAL, col, missing, round_half_up
from ..functions.session import durable
from .cells import table_cells, table_values

_NO_ROWS = "column_name string, distances array<double>"


def _period_counts(df: DataFrame, period: str, columns: list[str]) -> tuple[list[str], dict[str, list[int]], list[int]]:
    """Periods in order, present cells of each column per period, and rows per period.

    One pass; its result has a row per period.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = df.groupBy(col(period).alias("p")).agg(
        F.count("*").alias("rows"), *[F.count_if(~missing(col(c), fields[c])).alias(f"n{i}") for i, c in enumerate(columns)])
    found = sorted(rows.collect(), key=lambda r: r["p"])
    return ([r["p"] for r in found], {c: [r[f"n{i}"] for r in found] for i, c in enumerate(columns)},
            [r["rows"] for r in found])


def _sides(periods: int, count: Column) -> dict[str, Column]:
    """``count`` by side, for each period p: c0, c1... in the period, e0, e1... in all earlier ones."""
    return ({f"c{i}": F.when(F.col("p") == i, count).otherwise(0) for i in range(periods)}
            | {f"e{i}": F.when(F.col("p") < i, count).otherwise(0) for i in range(periods)})


def _gap(i: int) -> Column:
    """Difference between a value's share in period i and in all earlier ones. ``n`` and ``before``
    hold the column's present cells on both sides of each period."""
    return F.abs(F.try_divide(F.col(f"c{i}"), F.get("n", F.lit(i))) - F.try_divide(F.col(f"e{i}"), F.get("before", F.lit(i))))


def _number_distances(values: DataFrame, totals: DataFrame, periods: int, range_values: int) -> DataFrame:
    """column_name and the largest gap between cumulative shares for each period.

    ``values`` has column_name, x and the period's number p.
    """
    counted = durable(values.groupBy("column_name", "x", "p").agg(F.count("*").alias("c")))
    parts = max(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-counted.count() // range_values))
    # Saved with its range, which a later read could not tell.
    ranged = durable(counted.repartitionByRange(parts, "column_name", "x").withColumn("part", F.spark_partition_id()))
    sides = _sides(periods, F.col("c"))
    sizes = ranged.groupBy("column_name", "part").agg(*[F.sum(c).alias(name) for name, c in sides.items()])
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("column_name", "part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"start_{name}") for name in sides])
    # Rows of all periods that share a value are peers: each sees the counts up to and with that value.
    upto = Window.partitionBy("column_name", "part").orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Sorted before the sums' columns are added, which are many times wider than the rows.
    ordered = ranged.repartition("column_name", "part").sortWithinPartitions("column_name", "part", "x")
    running = ordered.select("column_name", "part", *[F.sum(c).over(upto).alias(name) for name, c in sides.items()])
    return (running.join(starts, ["column_name", "part"]).join(totals, "column_name")
            .select("column_name", "n", "before", *[(F.col(name) + F.col(f"start_{name}")).alias(name) for name in sides])
            .groupBy("column_name").agg(F.array(*[F.max(_gap(i)) for i in range(periods)]).alias("distances")))


def _category_distances(values: DataFrame, totals: DataFrame, periods: int) -> DataFrame:
    """column_name and half the summed differences between shares for each period.

    ``values`` has column_name, val and the period's number p.
    """
    counted = values.groupBy("column_name", "val", "p").agg(F.count("*").alias("c"))
    by_value = counted.groupBy("column_name", "val").agg(*[F.sum(c).alias(name) for name, c in _sides(periods, F.col("c")).items()])
    return (by_value.join(totals, "column_name").groupBy("column_name")
            .agg(F.array(*[F.sum(_gap(i)) / 2 for i in range(periods)]).alias("distances")))


def drift(df: DataFrame, period: str, numbers: list[str], categories: list[str], range_values: int = 250_000) -> DataFrame:
    """Each period of ``df`` against all earlier ones: period, column_name, rows, earlier_rows,
    missing_share, earlier_missing_share, distance (0 to 1, null if a side has no present value).

    The first period is compared with nothing and has no row. Rows without a period are left out.
    """
    spark, columns = df.sparkSession, numbers + categories
    df = df.where(col(period).isNotNull())
    names, present, rows = _period_counts(df, period, columns)
    before = lambda counts: [sum(counts[:i]) for i in range(len(counts))]
    # One row per column, broadcast: sent by column, all values of a column would reach one task.
    totals = F.broadcast(spark.createDataFrame([(c, present[c], before(present[c])) for c in columns],
                                               "column_name string, n array<bigint>, before array<bigint>"))
    number = F.array_position(F.array(*[F.lit(n) for n in names]), col(period)).cast("int") - 1 if names else F.lit(0)
    numbered = df.withColumn("_p", number)
    distances = spark.createDataFrame([], _NO_ROWS)
    if numbers and names:
        values = table_values(numbered, F.col("_p"), numbers).select("column_name", (F.col("x") + F.lit(0.0)).alias("x"), F.col("ds").alias("p"))
        distances = distances.unionByName(_number_distances(values, totals, len(names), range_values))
    if categories and names:
        values = table_cells(numbered, F.col("_p"), {c: CATEGORICAL for c in categories}).where(F.col("val").isNotNull())
        distances = distances.unionByName(_category_distances(values.select("column_name", "val", F.col("ds").alias("p")), totals, len(names)))
    sides = spark.createDataFrame(
        [(names[i], c, i, rows[i], sum(rows[:i]), (rows[i] - present[c][i]) / rows[i],
          (sum(rows[:i]) - sum(present[c][:i])) / sum(rows[:i])) for c in columns for i in range(1, len(names))],
        f"{period} string, column_name string, i int, rows bigint, earlier_rows bigint, missing_share double, earlier_missing_share double")
    return (sides.join(distances, "column_name", "left")
            .select(period, "column_name", "rows", "earlier_rows", "missing_share", "earlier_missing_share",
                    round_half_up(F.get("distances", F.col("i")), 4).alias("distance")))
