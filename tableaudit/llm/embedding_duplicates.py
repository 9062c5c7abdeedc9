"""Near-duplicate embeddings: a forest of random-projection trees, compared leaf by leaf."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tableaudit.functions.session import durable
from tableaudit.llm.components import connected_components, find, union

TREES = 10
#: Vectors that the split planes are fitted on. Every vector is indexed.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 1_000
#: Larger leaves are compared in pairs of blocks of about so many vectors, each pair in a task.
BLOCK_ROWS = 4_000
#: Share of a node's vectors, next to its threshold, that go to both sides.
SPILL = 0.1
#: A split may part this share of a node's linked vectors; other trees keep those together.
MOST_PARTED = 0.05
#: A node stays whole if no such split exists and this share of all its pairs is linked.
DENSE = 0.01


def _unit(values: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows at length one, padded with zeros to `width`, and which rows can link at all."""
    out, good = np.zeros((len(values), width)), np.zeros(len(values), dtype=bool)
    for i, v in enumerate(values):
        v = None if v is None or not len(v) else np.array(v, dtype=np.float64)
        if v is not None and np.isfinite(v).all() and (top := np.abs(v).max()) > 0:
            v = v / top  # keeps squares of very small and very large components in range
            out[i, :len(v)], good[i] = v / np.sqrt(v @ v), True
    return out, good


def _split(sample: np.ndarray, rng: np.random.Generator, spill: float, similarity: float) -> tuple | None:
    """A plane (direction, low, high) that parts few linked vectors of a node, or None if each
    would cut through a group of near vectors that makes up much of the node."""
    some = sample[rng.permutation(len(sample))[:256]]
    a, b = np.nonzero(np.triu(some @ some.T >= similarity, 1))
    best, least = None, np.inf
    for middle in (0.5, 0.5, 0.5, 0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9):
        direction = rng.standard_normal(sample.shape[1])
        low, high = np.quantile(sample @ direction, [middle - spill / 2, middle + spill / 2])
        at = some @ direction
        parted = np.mean((np.minimum(at[a], at[b]) <= low) & (np.maximum(at[a], at[b]) > high)) if len(a) else 0.0
        if parted < least:
            best, least = (direction, low, high), parted
        if least <= MOST_PARTED:
            return best
    return None if len(a) >= DENSE * len(some) * (len(some) - 1) / 2 else best


def fit_forest(sample: np.ndarray, depth: int, trees: int = TREES, spill: float = SPILL, seed: int = 5,
               similarity: float = 0.95) -> list:
    """Split planes of each tree, by node: {node: (direction, low, high)}, None for a leaf.

    A node splits its sample at a quantile of a random projection, the median if that parts few
    linked vectors; sampled vectors between `low` and `high` go on to both sides. A node full of
    near vectors stays whole. A node that the sample no longer reaches splits at the median of
    all sampled vectors, so depth may outgrow the sample.
    """
    rng, forest = np.random.default_rng(seed), []
    cuts = [0.5 - spill / 2, 0.5 + spill / 2]
    for _ in range(trees):
        planes, rows = {}, {1: np.arange(len(sample))}
        directions = rng.standard_normal((depth, sample.shape[1]))
        spare = [tuple(np.quantile(sample @ d, cuts)) if len(sample) else (0.0, 0.0) for d in directions]
        for level in range(depth):
            below = {}
            for node, own in rows.items():
                if len(own) < 20:
                    continue
                planes[node] = _split(sample[own], rng, spill, similarity)
                if planes[node]:
                    direction, low, high = planes[node]
                    at = sample[own] @ direction
                    below[2 * node], below[2 * node + 1] = own[at <= high], own[at > low]
            rows = below
        forest.append((planes, directions, spare))
    return forest


def _leaves(vectors: np.ndarray, forest: list, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf of every tree that each vector falls in."""
    found = []
    for tree, (planes, directions, spare) in enumerate(forest):
        rows = {1: np.arange(len(vectors))}
        for level in range(depth):
            below = {}
            for node, own in rows.items():
                plane = planes.get(node, (directions[level], *spare[level]))
                if plane is None:
                    found.append((own, np.full(len(own), (tree << 40) | node)))
                    continue
                direction, low, high = plane
                at = vectors[own] @ direction
                for child, part in ((2 * node, own[at <= high]), (2 * node + 1, own[at > low])):
                    if len(part):
                        below[child] = part
            rows = below
        found += [(own, np.full(len(own), (tree << 40) | node)) for node, own in rows.items()]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _place(forest: list, depth: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, good = _unit(batch["v"].tolist(), width)
            ids, n = batch["id"].to_numpy()[good], batch["n"].to_numpy()[good]
            if not len(ids):
                continue
            row, leaf = _leaves(vectors[good], forest, depth)
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            lists = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
            yield pd.DataFrame({"id": ids, "n": n, "v": list(vectors[good]), "leaves": lists})
    return run


def _span(parent: dict, links: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the rows `a` and columns `b` of a link matrix in a union-find forest."""
    while True:
        roots = [np.array([find(parent, x) for x in side]) for side in (a.tolist(), b.tolist())]
        links = links & (roots[0][:, None] != roots[1])
        rows = np.flatnonzero(links.any(axis=1))
        if not len(rows):
            return
        for x, y in zip(a[rows].tolist(), b[links[rows].argmax(axis=1)].tolist()):
            union(parent, x, y)


def _shared(a: list, b: list) -> np.ndarray:
    """Which rows of `a` have a leaf in common with which of `b`."""
    flat = [np.concatenate(side) for side in (a, b)]
    names = np.intersect1d(*flat)
    has = []
    for side, leaves in zip((a, b), flat):
        row = np.repeat(np.arange(len(side)), [len(x) for x in side])
        known = np.isin(leaves, names)
        has.append(np.zeros((len(side), len(names)), dtype=np.float32))
        has[-1][row[known], np.searchsorted(names, leaves[known])] = 1
    return has[0] @ has[1].T > 0


def _compare(similarity: float, step: int = 1_000):
    """Links between two blocks of a leaf, or within one: how many each vector has, and a forest
    that spans them.

    A link that an earlier leaf also holds is left to that leaf, so sums over leaves are right.
    """
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        ids, n, here = pair["id"].to_numpy(), pair["n"].to_numpy(), pair["leaf"].iloc[0]
        vectors, earlier = np.array(pair["v"].tolist()), [x[x < here] for x in pair["leaves"]]
        one = pair["i"].iloc[0] == pair["j"].iloc[0]
        mine = (pair["own"] == pair["i"]).to_numpy()
        left, right = np.flatnonzero(mine), np.flatnonzero(mine if one else ~mine)
        linked, parent = np.zeros(len(ids), dtype=np.int64), {}
        for i in range(0, len(left), step):
            for j in range(i if one else 0, len(right), step):
                a, b = left[i:i + step], right[j:j + step]
                links = vectors[a] @ vectors[b].T >= similarity
                if one and i == j:
                    links = np.triu(links, 1)
                rows, columns = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
                if not len(rows):
                    continue
                a, b, links = a[rows], b[columns], links[np.ix_(rows, columns)]
                links &= ~_shared([earlier[x] for x in a], [earlier[x] for x in b])
                linked[a] += links @ n[b]
                linked[b] += n[a] @ links
                _span(parent, links, a, b)
        roots = ids.copy()
        for x in list(parent):
            roots[x] = ids[find(parent, x)]
        return pd.DataFrame({"id": ids, "links": linked, "root": roots})[linked > 0]
    return run


def _in_blocks(placed: DataFrame) -> DataFrame:
    """One row per vector, leaf and pair of the leaf's blocks (i, j) that the vector's own is in.

    Only leaves with more than BLOCK_ROWS vectors have several blocks, so few need to be listed.
    """
    large = (placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().filter(F.col("count") > BLOCK_ROWS)
             .select("leaf", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    return (placed.select("id", "n", "v", "leaves", F.explode("leaves").alias("leaf")).join(F.broadcast(large), "leaf", "left")
            .withColumn("own", F.pmod(F.xxhash64("v"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "other"))


def near_duplicate_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                              similarity: float = 0.95) -> DataFrame:
    """Link vectors whose cosine reaches `similarity` and group them.

    Equal vectors are merged first, so copies add to counts without being compared. Each tree
    sends every vector to a leaf of about LEAF_ROWS vectors (to several near a split), or of a
    whole group of near vectors, however large. Vectors are compared exactly, in double
    precision, with those in their leaves.

    Returns one row per input row: (id, n_links, component_id, kept). Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. A row without an id
    has no component and is kept. Vectors of different lengths compare as if padded with zeros.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = (F.col("id").isNotNull() & F.col("v").isNotNull()
              & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("v", lambda x: x != 0))
    # Equal vectors have equal keys; -0.0 is written as 0.0.
    exact = F.transform("v", lambda x: x + F.lit(0.0))
    keyed = rows.filter(usable).withColumn("v", exact).withColumn("k", F.xxhash64("v")).withColumn("k2", F.hash("v"))
    classes = durable(keyed.groupBy("k", "k2").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("v").alias("v")))
    total, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    picked = classes.filter(F.pmod("k", F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("v").limit(2 * SAMPLE_ROWS)
    sample = _unit([r[0] for r in picked.collect()], width)[0]
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF_ROWS))))
    placed = durable(classes.select("id", "n", "v").mapInPandas(
        _place(fit_forest(sample, depth, similarity=similarity), depth, width), "id long, n long, v array<double>, leaves array<long>"))
    found = durable(_in_blocks(placed).groupBy("leaf", "i", "j").applyInPandas(
        _compare(similarity), "id long, links long, root long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    same = (keyed.join(classes.select("k", "k2", F.col("id").alias("class_id"), "n"), ["k", "k2"])
            .select("id", "class_id", "n"))
    groups = connected_components(found.select("id", "root").union(same.select("id", "class_id")))
    per_class = same.join(counts.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")).groupBy("id").agg(F.max("n_links").alias("n_links"))
    return (rows.select("id").join(per_class, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
