"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tableaudit.functions.session import durable


def find(parent: dict, x):
    """Root of x in a union-find forest kept in a dict, halving paths on the way."""
    while (up := parent.setdefault(x, x)) != x:
        parent[x] = parent.setdefault(up, up)
        x = parent[x]
    return x


def union(parent: dict, a, b) -> None:
    """Join the trees of a and b; the smaller root stays root."""
    a, b = find(parent, a), find(parent, b)
    if a != b:
        parent[max(a, b)] = min(a, b)


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of links by a star per group of linked nodes."""
    for batch in batches:
        parent: dict = {}
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            union(parent, a, b)
        rows = [(x, find(parent, x)) for x in list(parent)]
        yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["a", "b"], dtype="int64")


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: join every node's neighbours to its smallest neighbour.

    `larger_only` moves the neighbours above the node, otherwise those below it.
    """
    both = links.union(links.select("b", "a")) if larger_only else links
    smallest = (both.groupBy("a").agg(F.min("b").alias("m"))
                .select("a", F.least("a", "m").alias("m")))
    moved = both.filter("b > a") if larger_only else both
    hung = moved.join(smallest, "a").select(F.col("b").alias("x"), "m")
    own = smallest.select(F.col("a").alias("x"), "m")
    return (hung.union(own).filter("x <> m").distinct()
            .select(F.col("x").alias("a"), F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has two integer columns, a node and another linked to it. Returns
    (node, component) for every node with a link to another one; nulls and self
    links are ignored. Union-find contracts the links of each batch first; then
    star steps alternate until nothing changes, which takes a number of steps that
    grows with the logarithm of the longest chain. Nothing is gathered in one place.
    """
    a, b = links.columns
    links = (links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
             .filter("a <> b").mapInPandas(_contract, "a long, b long"))
    links, seen = durable(links), None
    while True:
        stars = durable(_to_smallest(_to_smallest(links, True), False))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        links, seen = stars, now
