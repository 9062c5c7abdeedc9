"""Seeded train/test splits and training caps with exact sizes.

Membership depends only on the seed and each row's own values (a 64-bit hash
of the row), never on partitioning, file order or reruns.

Exact quotas without a window over all rows of a class: rows are counted per
(class, hash bucket), where the bucket is the top 16 bits of the hash; running
totals over that small table find, per class, the bucket where the quota runs
out. Rows in earlier buckets are taken, rows in later ones are not, and only
the rows of that one boundary bucket are ranked by their full hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..functions.session import durable

BUCKET_SHIFT = 48


def row_hash(df: DataFrame, seed: int, salt: str = "", hash_cols: list[str] | None = None) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's columns (all of them unless named)."""
    cols = [col(c) for c in (hash_cols or df.columns)]
    return (F.xxhash64(F.lit(f"{seed}{salt}"), *cols),
            F.xxhash64(F.lit(f"{seed}{salt}:tie"), *cols))


def take_exact(df: DataFrame, groups: list[str], quotas: DataFrame, h1: Column, h2: Column,
               flag: str = "taken") -> DataFrame:
    """Flag exactly ``quota`` rows of each group: those with the smallest (h1, h2).

    ``quotas`` holds the group columns and ``quota``. Rows of groups absent
    from ``quotas`` are never taken.
    """
    keys = groups or ["_all"]
    rows = df.withColumn("_h1", h1).withColumn("_h2", h2).withColumn("_b", F.shiftright(F.col("_h1"), BUCKET_SHIFT))
    if not groups:
        rows = rows.withColumn("_all", F.lit(0))
        quotas = quotas.withColumn("_all", F.lit(0))
    counts = rows.groupBy(*keys, "_b").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.join(quotas.select(*keys, "quota"), keys)
           .withColumn("_cum", F.sum("_c").over(w))
           .withColumn("_before", F.col("_cum") - F.col("_c")))
    boundary = (cum.where((F.col("_before") < F.col("quota")) & (F.col("quota") <= F.col("_cum")))
                .select(*keys, F.col("_b").alias("_edge"), (F.col("quota") - F.col("_before")).alias("_need")))
    # Rows stay where they are: sent by group, those of a large group would all reach one task.
    if groups:
        # One row per group at most. Once saved, its size is known and Spark broadcasts it if small.
        marked = rows.join(durable(boundary), keys, "left")
    else:
        edge_row = boundary.first()
        if edge_row is None:
            return df.withColumn(flag, F.lit(False))
        marked = rows.withColumn("_edge", F.lit(edge_row["_edge"])).withColumn("_need", F.lit(edge_row["_need"]))
    inside = F.col("_b") == F.col("_edge")
    edge = (marked.where(inside)
            .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("_h1", "_h2")))
            .withColumn(flag, F.col("_r") <= F.col("_need")).drop("_r"))
    rest = marked.where(~F.coalesce(inside, F.lit(False))).withColumn(
        flag, F.coalesce(F.col("_b") < F.col("_edge"), F.lit(False)))
    out = edge.unionByName(rest).drop("_h1", "_h2", "_b", "_edge", "_need")
    return out.drop("_all") if not groups else out


def test_size(n: Column, denominator: int) -> Column:
    """ceil(n / denominator) in integers."""
    return ((n + F.lit(denominator - 1)) / F.lit(denominator)).cast("long")


def stratified_quotas(class_counts: DataFrame, denominator: int = 5, keys: list[str] | None = None) -> DataFrame:
    """Largest-remainder test quotas per class: keys, label, m, quota, stratified.

    ``class_counts`` holds ``label`` and ``m``; it has one row per class, so
    the running order below spans classes, not rows. With fewer than two
    classes or a class of one row the split is unstratified, and ``quota``
    then holds the total test size on every row. ``keys`` tell tables apart
    that are split each on its own.
    """
    keys = keys or []
    totals = Window.partitionBy(*keys)
    c = (class_counts.withColumn("n", F.sum("m").over(totals))
         .withColumn("k", F.count("*").over(totals))
         .withColumn("smallest", F.min("m").over(totals)))
    t = test_size(F.col("n"), denominator)
    c = (c.withColumn("t", t)
         .withColumn("base", F.expr("(m * t) div n"))
         .withColumn("rem", (F.col("m") * F.col("t")) % F.col("n")))
    order = totals.orderBy(F.desc("rem"), F.asc("label"))
    c = c.withColumn("extra_rank", F.row_number().over(order)).withColumn(
        "left", F.col("t") - F.sum("base").over(totals))
    stratified = (F.col("k") >= 2) & (F.col("smallest") >= 2)
    quota = F.when(stratified, F.col("base") + (F.col("extra_rank") <= F.col("left")).cast("long")).otherwise(F.col("t"))
    return c.select(*keys, "label", "m", quota.alias("quota"), stratified.alias("stratified"))


def split_rows(df: DataFrame, label: Column | None, seed: int, denominator: int = 5,
               hash_cols: list[str] | None = None) -> DataFrame:
    """Mark each row ``is_test``: a seeded split with exactly ceil(n / denominator) test rows,
    stratified by ``label`` when every class has at least two rows and there are two classes."""
    h1, h2 = row_hash(df, seed, hash_cols=hash_cols)
    if label is None:
        counts = df.agg(F.count("*").alias("m")).withColumn("label", F.lit(""))
        q = stratified_quotas(counts, denominator)
        return take_exact(df, [], q.select("quota"), h1, h2, "is_test")
    with_label = df.withColumn("_stratum", label)
    counts = with_label.groupBy(F.col("_stratum").alias("label")).agg(F.count("*").alias("m"))
    q = stratified_quotas(counts, denominator)
    first = q.select("stratified").first()
    if first is not None and first["stratified"]:
        quotas = q.select(F.col("label").alias("_stratum"), "quota")
        out = take_exact(with_label, ["_stratum"], quotas, h1, h2, "is_test")
    else:
        out = take_exact(with_label, [], q.select("quota").limit(1), h1, h2, "is_test")
    return out.drop("_stratum")


def split_tables(rows: DataFrame, seed: int, denominator: int = 5) -> DataFrame:
    """Mark ``is_test`` for the rows of many tables ``ds`` at once: ceil(n / denominator) of each,
    stratified by ``label`` where that is possible and the label is not null.

    ``rows`` has ds, row_id and label.
    """
    label = F.coalesce("label", F.lit(""))
    counts = rows.groupBy("ds", label.alias("label")).agg(F.count("*").alias("m"))
    quotas = stratified_quotas(counts, denominator, ["ds"]).withColumn("_stratum", F.when(F.col("stratified"), F.col("label")).otherwise(""))
    kinds = quotas.groupBy("ds").agg(F.max("stratified").alias("_by_label"))
    marked = rows.join(kinds, "ds").withColumn("_stratum", F.when(F.col("_by_label"), label).otherwise("")).drop("_by_label")
    h1, h2 = (F.xxhash64(F.lit(f"{seed}{salt}"), "ds", "row_id") for salt in ("", ":tie"))
    return take_exact(marked, ["ds", "_stratum"], quotas.select("ds", "_stratum", "quota").distinct(), h1, h2, "is_test").drop("_stratum")


def cap_rows(df: DataFrame, cap: int | None, seed: int, hash_cols: list[str] | None = None) -> DataFrame:
    """Mark ``in_sample``: all rows when at most ``cap``, else exactly ``cap`` drawn by a
    second seeded hash, independent of the split's."""
    if cap is None:
        return df.withColumn("in_sample", F.lit(True))
    h1, h2 = row_hash(df, seed, salt=":cap", hash_cols=hash_cols)
    quota = df.agg(F.least(F.count("*"), F.lit(cap)).alias("quota"))
    return take_exact(df, [], quota, h1, h2, "in_sample")
