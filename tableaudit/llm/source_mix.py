"""Mix sources to target weights, hitting each source's budget of words as exactly as can be.

A budget above a source's size takes every document once or more. For what remains, documents
are counted by their exact length; knapsack dynamic programming over these counts finds how
many of each length fill the remaining budget, and that many are drawn by a seeded hash. Only
counts are gathered, never documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tableaudit.functions.session import durable
from tableaudit.operators.encoding import rank_codes
from tableaudit.operators.sampling import take_exact

#: Words of chosen documents that dynamic programming may choose anew, and the largest budget it fills.
#: What is left after even shares only exceeds it where no document fits.
PUT_BACK_WORDS, PROGRAM_WORDS = 2_000, 1_000_000


def word_count(text: str | Column) -> Column:
    """Number of words, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """(source, weight): `weights` dealt in turn to the sources in code-point order, null last."""
    sources = docs.select(F.lit(0).alias("all"), F.struct(F.col(source_col).isNull().alias("absent"), F.col(source_col).alias("source")).alias("s"))
    return rank_codes(sources.distinct(), ["all"], "s").select(
        "s.source", F.array(*[F.lit(float(w)) for w in weights])[(F.col("code") % len(weights)).cast("int")].alias("weight"))


def _level(sources: DataFrame, budget: float, most: float) -> float:
    """Words per unit of weight at which all targets together meet the budget.

    Sources whose share exceeds `most` times their size stop there, and the others share the
    excess by weight, until no further source stops.
    """
    level, stopped = 0.0, -1
    full = F.col("total") * most
    while True:
        at = full <= F.col("weight") * level
        row = sources.agg(F.count_if(at).alias("n"), F.sum(F.when(at, F.col("total"))).alias("full"),
                          F.sum(F.when(~at, F.col("weight"))).alias("free")).first()
        if row["n"] == stopped or not row["free"]:
            return level if row["free"] else float("inf")
        level, stopped = (budget - most * (row["full"] or 0)) / row["free"], row["n"]


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to `budget`
    from below.

    From the longest down, every length gives its even share of what is left, so that the choice
    looks like the source, as far as the shorter ones can make up for it. A bounded knapsack over
    the documents not taken then fills the rest exactly; to give it choice, the shortest of those
    taken are put back first.
    """
    order = np.argsort(-lengths)
    sizes, free = lengths[order].tolist(), counts[order].tolist()
    take, left = [0] * len(sizes), budget
    shorter = sum(size * n for size, n in zip(sizes, free))
    for i, (size, n) in enumerate(zip(sizes, free)):
        even = round(n * left / shorter)
        shorter -= size * n
        most, least = min(n, left // size), -((shorter - left) // size)
        take[i] = max(min(even, most), min(least, most))
        left -= take[i] * size
    back = PUT_BACK_WORDS
    for i in reversed(range(len(sizes))):
        some = min(take[i], back // sizes[i])
        take[i], back, left = take[i] - some, back - some * sizes[i], left + some * sizes[i]
    # reached[s] is the bundle that first made the sum s; earlier bundles make up the rest of it.
    left = min(left, PROGRAM_WORDS)
    reached, bundles = np.full(left + 1, -1, dtype=np.int32), []
    reached[0] = 0
    for i, size in enumerate(sizes):
        n, some = min(free[i] - take[i], left // size), 1
        while n > 0 and reached[left] < 0:
            some = min(some, n)
            words = some * size
            bundles.append((i, some, words))
            new = (reached[words:] < 0) & (reached[:left + 1 - words] >= 0)
            reached[words:][new] = len(bundles)
            n, some = n - some, some * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, some, words = bundles[reached[at] - 1]
        take[i] += some
        at -= words
    found = np.zeros(len(sizes), dtype=np.int64)
    found[order] = take
    return found


def _quotas(group: pd.DataFrame) -> pd.DataFrame:
    take = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), int(group["rest"].iloc[0]))
    return group.assign(quota=take)[["place", "size", "quota"]].query("quota > 0")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_repeats: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Say how often a mix of `share` times the corpus takes each document.

    `weights` has a row (source, weight) for every source, null included; weights are above 0.
    A source's target is its weighted share of all words, but at most `most_repeats` times its
    own; the others share the excess. Returns one row per document: id, `source`, `size` (its
    words), `source_size`, `target` (of its source), `repeats` and `taken` (repeats * size).
    Documents without words are never taken. The same table and seed give the same mix;
    rows that are equal in id, source and text may swap places.
    """
    # Texts are read once; everything after works on these slim rows.
    sized = durable(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("hash")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("total"))
    match = lambda a, b: a["source"].eqNullSafe(b["source"])
    sources = durable(totals.join(weights, match(totals, weights)).select(
        totals["source"], "total", "weight", F.monotonically_increasing_id().alias("place")))
    words = sources.agg(F.sum("total")).first()[0] or 0
    level = _level(sources, words * share, most_repeats)
    most = F.col("total") * float(most_repeats)
    target = F.when(most <= F.col("weight") * level, most).otherwise(F.col("weight") * level) if np.isfinite(level) else most
    whole = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total"))).otherwise(0)
    plan = durable(sources.withColumn("target", target).withColumn("whole", whole)
                   .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("total")).cast("long")))
    known = plan.select(F.col("source").alias("s"), "place", "total", "target", "whole", "rest")
    rows = durable(sized.join(known, sized["source"].eqNullSafe(known["s"])).drop("s"))
    counts = rows.filter("size > 0 and rest > 0").groupBy("place", "size", "rest").agg(F.count("*").alias("n"))
    # A group is one source's lengths, so it never exceeds the words of its longest document.
    quotas = durable(counts.groupBy("place").applyInPandas(_quotas, "place long, size long, quota long"))
    drawn = take_exact(rows, ["place", "size"], quotas, F.xxhash64(F.lit(seed), "id", "hash"), F.xxhash64("hash", "id", F.lit(seed)))
    repeats = (F.col("whole") + F.col("taken").cast("long")).alias("repeats")
    return (drawn.select("*", repeats).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", F.col("total").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.col("repeats")).otherwise(0).alias("repeats"), (F.col("repeats") * F.col("size")).alias("taken")))
