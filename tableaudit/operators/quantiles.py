"""Exact and approximate quantiles per group, without holding a group in one task.

Spark's exact ``percentile`` keeps a map of every distinct value of a group in
one buffer, which an id-like column at scale cannot afford. Instead:

1. a mergeable sketch (``percentile_approx``) brackets each wanted rank within
   a margin several times its rank error;
2. one aggregate counts the values below and above the bracket (map-side, one
   row per task) and groups the few values inside it by value;
3. a running count over that small table picks the exact order statistics.

A bracket that misses its rank (never expected) falls back to a whole-group
bracket, so the answer is always exact. Quantiles interpolate linearly
between order statistics at position ``p * (m - 1)``, as NumPy does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import durable

_INF = float("inf")


def _targets(values: DataFrame, keys: list[str], probs: list[float], accuracy: int, margin: float) -> DataFrame:
    lo = [max(p - margin, 0.0) for p in probs]
    hi = [min(p + margin, 1.0) for p in probs]
    sketch = values.groupBy(*keys).agg(
        F.count("*").alias("m"),
        F.percentile_approx("x", F.array(*[F.lit(v) for v in lo + hi]), accuracy).alias("qa"),
    )
    k = len(probs)
    parts = []
    for i, p in enumerate(probs):
        a = F.col("qa")[i] if lo[i] > 0.0 else F.lit(-_INF)
        b = F.col("qa")[k + i] if hi[i] < 1.0 else F.lit(_INF)
        parts.append(F.struct(F.lit(i).alias("pi"), F.lit(float(p)).alias("prob"),
                              a.cast("double").alias("a"), b.cast("double").alias("b")))
    t = sketch.select(*keys, "m", F.inline(F.array(*parts)))
    pos = F.col("prob") * (F.col("m") - 1)
    return t.withColumn("pos", pos).withColumn("r0", F.floor(pos)).withColumn("r1", F.ceil(pos))


def _sent(targets: DataFrame, few_groups: bool) -> DataFrame:
    """The targets for a join with values. Few ones go to every task: sent by group instead, all
    values of a column would reach one task."""
    return F.broadcast(targets) if few_groups else targets


def _select(values: DataFrame, targets: DataFrame, keys: list[str], few_groups: bool = False) -> DataFrame:
    """One pass: values below, inside and above each bracket are counted in one
    aggregate (inside ones per distinct value), then one running count finds
    the order statistics at ranks r0 and r1."""
    joined = values.join(_sent(targets.select(*keys, "pi", "a", "b"), few_groups), keys)
    zone = F.when(F.col("x") < F.col("a"), 0).when(F.col("x") > F.col("b"), 2).otherwise(1)
    grouped = (joined.select(*keys, "pi", zone.alias("zone"), F.when(zone == 1, F.col("x")).alias("xi"))
               .groupBy(*keys, "pi", "zone", "xi").agg(F.count("*").alias("c")))
    w = (Window.partitionBy(*keys, "pi").orderBy("zone", "xi")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = grouped.withColumn("cum", F.sum("c").over(w)).join(_sent(targets, few_groups), keys + ["pi"])
    first = F.struct("zone", "xi")
    picked = ranked.groupBy(*keys, "pi").agg(
        F.min(F.when(F.col("cum") > F.col("r0"), first)).alias("s0"),
        F.min(F.when(F.col("cum") > F.col("r1"), first)).alias("s1"),
    )
    out = targets.join(picked, keys + ["pi"], "left")
    ok = (F.col("s0.zone") == 1) & (F.col("s1.zone") == 1)
    return out.select(*targets.columns, F.col("s0.xi").alias("v0"), F.col("s1.xi").alias("v1"),
                      F.coalesce(ok, F.lit(False)).alias("ok"))


def _narrow(values: DataFrame, targets: DataFrame, keys: list[str], accuracy: int, slices: int,
            few_groups: bool = False) -> DataFrame:
    """Narrow wide brackets with one more pass over the values inside them.

    The inside values get a grid of sketch quantiles (``slices`` equal steps);
    the wanted ranks, taken relative to the inside values, fall in known grid
    slices, and the new bracket spans those slices and one more on each side
    (padded by several times the grid sketch's rank error).
    """
    cols = targets.columns
    # The grid sketch errs by at most slices / grid_accuracy slices; the pad covers four times that.
    grid_accuracy = max(accuracy, 10 * slices)
    pad = math.ceil(4 * slices / grid_accuracy) + 1
    joined = values.join(_sent(targets.select(*keys, "pi", "a", "b"), few_groups), keys)
    inside = (F.col("x") >= F.col("a")) & (F.col("x") <= F.col("b"))
    grid = F.array(*[F.lit(i / slices) for i in range(slices + 1)])
    stats = joined.groupBy(*keys, "pi").agg(
        F.count_if(F.col("x") < F.col("a")).alias("_below"),
        F.count_if(inside).alias("_inside"),
        F.percentile_approx(F.when(inside, F.col("x")), grid, grid_accuracy).alias("_cuts"))
    t = targets.join(stats, keys + ["pi"], "left")
    span = F.greatest(F.col("_inside") - 1, F.lit(1)).cast("double")
    lo = F.floor((F.col("r0") - F.col("_below")) / span * slices) - pad
    hi = F.ceil((F.col("r1") - F.col("_below")) / span * slices) + pad
    usable = F.col("_cuts").isNotNull() & (F.col("_inside") > 1)
    new_a = F.when(usable & (lo > 0), F.element_at("_cuts", (lo + 1).cast("int"))).otherwise(F.col("a"))
    new_b = F.when(usable & (hi < slices), F.element_at("_cuts", (hi + 1).cast("int"))).otherwise(F.col("b"))
    return t.withColumn("a", new_a.cast("double")).withColumn("b", new_b.cast("double")).select(*cols)


def _lerp(v0, v1, t):
    # NumPy's linear interpolation, including its form for t >= 0.5.
    d = v1 - v0
    return F.when(t >= 0.5, v1 - d * (F.lit(1.0) - t)).otherwise(v0 + d * t)


def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float], accuracy: int = 10000,
                    few_groups: bool = False, bracket_rows: int = 5_000_000) -> DataFrame:
    """Exact linear-interpolated quantiles of ``x`` per group of ``keys``.

    ``values`` holds the group keys and a non-null double column ``x``.
    Returns ``keys + [prob, m, q]``, one row per group and probability.

    ``few_groups`` says the groups are bounded by the schema (the columns of
    one table): the small per-group tables then travel through the driver as
    local relations. Otherwise, when groups grow with the data (for example
    one per uploaded file and column), they are saved to the checkpoint folder.

    A group so large that its bracket would hold more than about
    ``bracket_rows`` values has its bracket narrowed by one more pass first.
    """
    values = values.select(*keys, "x")
    spark = values.sparkSession
    margin = 4.0 / accuracy
    targets = _targets(values, keys, probs, accuracy, margin)
    wide = F.col("m") * F.lit(2 * margin) > F.lit(bracket_rows)
    if few_groups:
        local = targets.collect()
        targets = spark.createDataFrame(local, targets.schema)
        # The groups are already on the driver: test their sizes here rather than in a job.
        if any(r["m"] * 2 * margin > bracket_rows for r in local):
            targets = spark.createDataFrame(
                _narrow(values, targets.where(wide), keys, accuracy, 1000, few_groups).unionByName(targets.where(~wide))
                .collect(), targets.schema)
        res = _select(values, targets, keys, few_groups)
        rows = res.collect()
        missed = any(not r["ok"] for r in rows)
        res = spark.createDataFrame(rows, res.schema)
    else:
        # One row per group and probability, computed once and reused by the selection.
        targets = durable(targets)
        if not targets.where(wide).isEmpty():
            targets = durable(_narrow(values, targets.where(wide), keys, accuracy, 1000)
                              .unionByName(targets.where(~wide)))
        res = durable(_select(values, targets, keys))
        missed = not res.where(~F.col("ok")).isEmpty()
    if missed:
        bad = res.where(~F.col("ok")).select(*keys, "pi", "prob", "m", "pos", "r0", "r1")
        wide = bad.withColumn("a", F.lit(-_INF)).withColumn("b", F.lit(_INF))
        redo = _select(values.join(_sent(bad.select(*keys).distinct(), few_groups), keys, "left_semi"), wide, keys, few_groups)
        res = res.where(F.col("ok")).unionByName(redo.select(res.columns))
    t = F.col("pos") - F.col("r0")
    return res.select(*keys, "prob", "m", _lerp(F.col("v0"), F.col("v1"), t).alias("q"))


def approx_quantiles(values: DataFrame, keys: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Sketch quantiles: present values whose rank is within m/accuracy of the target."""
    agg = values.groupBy(*keys).agg(
        F.count("*").alias("m"),
        F.percentile_approx("x", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("qa"),
    )
    parts = [F.struct(F.lit(float(p)).alias("prob"), F.col("qa")[i].cast("double").alias("q"))
             for i, p in enumerate(probs)]
    return agg.select(*keys, "m", F.inline(F.array(*parts))).select(*keys, "prob", "m", "q")


def quartile_fences(quantiles: DataFrame, keys: list[str], multiplier: float = 1.5) -> DataFrame:
    """Turn q at 0.25 and 0.75 into q1, q3, iqr and the outlier fences."""
    wide = quantiles.groupBy(*keys).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.75, F.col("q"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        *keys, "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(multiplier) * iqr).alias("lower"),
        (F.col("q3") + F.lit(multiplier) * iqr).alias("upper"),
    )
