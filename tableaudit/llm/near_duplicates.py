"""Near-duplicate documents: SuperMinHash signatures, banding, full-set checks, union-find groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tableaudit.functions.session import durable
from tableaudit.llm.components import connected_components, find, union
from tableaudit.llm.text_arrays import blocks, mix, shingle_sets

#: 20 bands of 4 registers miss a pair at similarity 0.80 once in 38,000, at 0.85 once in 2 million.
BANDS, BAND_ROWS = 20, 4
#: Sets that one task compares with each other; larger clusters take several tasks.
BLOCK_SETS = 1_000
_EMPTY = np.uint64(2**64 - 1)


def super_minhash(items: np.ndarray, counts: np.ndarray, registers: int) -> np.ndarray:
    """SuperMinHash registers of many sets at once, one row per set.

    In step j every item offers the value (j, random) to the register at rank j of its own
    random permutation, and a register keeps the smallest offer. An item thus reaches every
    register exactly once, which makes the share of equal registers vary less than with
    independent hashes. A set stops as soon as all its registers are filled: later steps
    only offer larger values.
    """
    out = np.full(len(counts) * registers, _EMPTY, dtype=np.uint64)
    table = out.reshape(len(counts), registers)
    owner = np.repeat(np.arange(len(counts)), counts)
    ranks = None
    for j in range(registers):
        open_sets = (table == _EMPTY).any(axis=1)
        keep = np.flatnonzero(open_sets[owner])
        if not len(keep):
            break
        if len(keep) < len(owner):
            items, owner = items[keep], owner[keep]
            ranks = ranks[keep] if ranks is not None else None
            first = first[keep] if j else None
        draw = mix(items + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = j + ((draw >> np.uint64(40)) % np.uint64(registers - j)).astype(np.int64)
        if j == 0:
            first = chosen = pick
        else:
            row = np.arange(len(owner))
            if ranks is None:
                ranks = np.tile(np.arange(registers, dtype=np.uint8 if registers < 257 else np.uint32), (len(owner), 1))
                ranks[row, first] = 0
                ranks[row, 0] = first
            chosen = ranks[row, pick].astype(np.int64)
            ranks[row, pick] = ranks[row, j]
        offer = np.uint64(j << 40) | (draw & np.uint64(2**40 - 1))
        np.minimum.at(out, owner * registers + chosen, offer)
    return table


def _sign(id_col: str, text_col: str, width: int, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in blocks(batch[text_col].tolist()):
                items, counts = shingle_sets(texts, width)
                keys = np.zeros((len(texts), bands), dtype=np.uint64)
                registers = super_minhash(items, counts, bands * rows).reshape(len(texts), bands, rows)
                for k in range(rows):
                    keys = mix(keys * np.uint64(31) + registers[:, :, k])
                sums = np.zeros((2, len(texts)), dtype=np.uint64)
                full = np.flatnonzero(counts)
                if len(full):
                    at = (np.cumsum(counts) - counts)[full]
                    sums[0, full] = np.add.reduceat(mix(items), at)
                    sums[1, full] = np.add.reduceat(mix(items ^ np.uint64(0xA5A5)), at)
                yield pd.DataFrame({
                    "id": batch[id_col].iloc[start:start + len(texts)].astype("Int64").values,
                    "n_shingles": counts, "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                    "bands": list(keys.view(np.int64))})
    return run


def _bit_array(ids: DataFrame, n: int) -> np.ndarray:
    """The ids' hashes as an array of at most 32 MB of bits, 16 bits or more for each id while they
    fit: an id whose bit is not set is not among them."""
    bits = 1 << min(max(16 * n, 1 << 16).bit_length(), 28)
    at = _bit(bits)
    words = (ids.select(F.shiftright(at, 6).alias("word"), F.expr("1L").alias("one"), at.bitwiseAND(F.lit(63)).cast("int").alias("place"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, place)")).alias("set")).toArrow())
    out = np.zeros(bits >> 6, dtype=np.uint64)
    out[words.column("word").to_numpy()] = words.column("set").to_numpy().view(np.uint64)
    return out


def _bit(bits: int):
    return F.xxhash64("id").bitwiseAND(F.lit(bits - 1))


def _sets(text_col: str, width: int, held):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bit = batch["bit"].to_numpy().astype(np.uint64)
            batch = batch[(held.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)]
            for start, texts in blocks(batch[text_col].tolist()):
                items, counts = shingle_sets(texts, width)
                yield pd.DataFrame({"id": batch["id"].iloc[start:start + len(texts)].values,
                                    "items": np.split(items.view(np.int64), np.cumsum(counts)[:-1])})
    return run


def linked_sets(sets: list[np.ndarray], percent: int, columns: int = 4_096) -> dict:
    """Union-find forest over the sets that share `percent` % of their items, found exactly.

    Only items in at least two sets matter for what sets have in common; those are counted by
    matrix products over a few thousand items at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(seen > 1) - 1
    shared = seen[item] > 1
    owner, item = owner[shared], number[item[shared]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(item[-1]) + 1 if len(item) else 0, columns):
        part = slice(*np.searchsorted(item, [start, start + columns]))
        has = np.zeros((len(sets), columns), dtype=np.float32)
        has[owner[part], item[part] - start] = 1
        common += has @ has.T
    parent: dict = {}
    for i, row in enumerate(common.astype(np.int64)):
        for j in np.flatnonzero(100 * row[i + 1:] >= percent * (sizes[i] + sizes[i + 1:] - row[i + 1:])):
            union(parent, i, int(i + 1 + j))
    return parent


def _link(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        parent = linked_sets(group["items"].tolist(), percent)
        rows = [(ids[i], ids[find(parent, i)]) for i in list(parent)]
        return pd.DataFrame(rows, columns=["a", "b"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have at least `percent` % in common.

    Words are runs without ASCII white space, with A-Z lower-cased. Documents with equal sets
    form one class at once, so copies are never compared. Classes that agree in a band are
    candidates; each cluster of candidates is compared on full sets, in pairs of blocks of
    BLOCK_SETS, and only the links that hold a group together leave a task.

    Returns one row per input row: (id, n_shingles, component_id, kept), where component_id is
    the smallest id reachable through links and kept marks that document. Null and wordless
    texts have no shingles and link with nothing. Rows that repeat an id count as one document.
    A row without an id has no component and is kept.
    """
    signed = durable(docs.select(id_col, text_col).mapInPandas(
        _sign(id_col, text_col, shingle_words, BANDS, BAND_ROWS),
        "id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    linkable = signed.filter("n_shingles > 0 and id is not null")
    classes = durable(linkable.groupBy("set_a", "set_b").agg(F.min("id").alias("class_id")))
    keyed = (linkable.join(classes.withColumnRenamed("class_id", "id"), ["set_a", "set_b", "id"], "left_semi")
             .select(F.col("id").alias("b"), F.posexplode("bands").alias("band", "key"))
             .select(F.xxhash64("band", "key").alias("bucket"), "b"))
    first = keyed.groupBy("bucket").agg(F.min("b").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    clusters = durable(connected_components(keyed.join(first, "bucket").filter("a <> b").select("a", "b").distinct()))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias(text_col))
    places = clusters.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks")
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    # Most documents resemble no other; the bits tell where they stand, so that no text is shuffled.
    held = _bit_array(places, clusters.count())
    bit = _bit(64 * len(held))
    held = docs.sparkSession.sparkContext.broadcast(held)
    # Saved, as the next step would keep a second Python process busy in each of these tasks.
    links = durable(texts.filter("id is not null").withColumn("bit", bit)
             .mapInPandas(_sets(text_col, shingle_words, held), "id long, items array<long>")
             .join(places, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
             .applyInPandas(_link(percent), "a long, b long"))
    same = (linkable.join(classes, ["set_a", "set_b"]).filter("id <> class_id")
            .select(F.col("id").alias("a"), F.col("class_id").alias("b")))
    groups = connected_components(links.union(same))
    return (signed.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
