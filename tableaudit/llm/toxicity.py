"""Toxicity: a small convolutional text classifier over hashed words.

It learns from every labelled document. Spark counts the words, and tasks train on their own part of
the documents in rounds: each starts from the same weights, and what they changed is averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tableaudit.functions.session import durable
from tableaudit.llm.text_arrays import blocks, mix, word_beginnings, word_hashes

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
#: Words are told apart by this many bits of their hash.
HASH_BITS = 22
#: Training documents that must hold a word before it gets a vector of its own.
MIN_DOCS = 10
#: Times that every document is learned from.
ROUNDS = 4
#: Documents that a task learns from on its own, and those that it takes in one step.
PART_DOCS = 4_096
BATCH = 64
#: Rows of weights behind those of the words: bias and strength of every filter, and the filters.
_DENSE = 2 * len(WIDTHS) * FILTERS // DIMENSIONS + 1 + sum(WIDTHS) * FILTERS


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word, its first eight and first six bytes, and the words per text.

    The beginnings let a word that training never showed score like others of its stem.
    """
    words, counts = word_hashes(texts, letters=True)
    start = word_beginnings(texts)
    parts = [words, mix(start + np.uint64(1)), mix((start & np.uint64(2**48 - 1)) ^ np.uint64(2**60))]
    return np.stack([p >> np.uint64(64 - HASH_BITS) for p in parts], axis=1).astype(np.int32), counts


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each label that hold a bucket (kinds 0 and 1), and words of each language in it."""
    totals: dict[str, np.ndarray] = {}

    def add(kind: str, buckets: np.ndarray) -> None:
        np.add.at(totals.setdefault(kind, np.zeros(1 << HASH_BITS, dtype=np.int32)), buckets, 1)

    def rows() -> Iterator[pd.DataFrame]:
        for kind, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"kind": kind, "bucket": at, "n": total[at]})
        totals.clear()

    for batch in batches:
        for start, texts in blocks(batch["text"].tolist()):
            part = batch.iloc[start:start + len(texts)]
            labels, langs = part["label"].to_numpy(), part["lang"].fillna("").to_numpy(dtype=object)
            words, counts = word_buckets(texts)
            owner = np.repeat(np.arange(len(texts)), counts)
            held = np.unique((owner[:, None] << HASH_BITS) | words)
            for label in (0, 1):
                add(str(label), (held & ((1 << HASH_BITS) - 1))[labels[held >> HASH_BITS] == label])
            for lang in set(langs) - {""}:
                add(f"lang {lang}", words[langs[owner] == lang, 0])
            if len(totals) > 12:
                yield from rows()
    yield from rows()


def _vocabulary(docs: DataFrame, sizes: tuple[int, int], names: list[str]) -> dict:
    """Row of each bucket that MIN_DOCS documents hold (0: other), how strongly a row goes with label
    1, in standard errors of the log odds, and what its words tell about the language."""
    kinds = ["0", "1", *[f"lang {n}" for n in names]]
    found = (docs.mapInPandas(_count, "kind string, bucket int, n long").groupBy("bucket")
             .agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{i}") for i, k in enumerate(kinds)])
             .where(F.col("n0") + F.col("n1") >= MIN_DOCS).orderBy("bucket").toArrow())
    known, seen = found["bucket"].to_numpy(), np.stack([found[f"n{i}"].to_numpy() for i in range(len(kinds))])
    rows = np.zeros(1 << HASH_BITS, dtype=np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    a, b, n0, n1 = seen[1] + 0.5, seen[0] + 0.5, sizes[0] + 1.0, sizes[1] + 1.0
    odds = np.log(a / np.maximum(n1 - a, 0.5)) - np.log(b / np.maximum(n0 - b, 0.5))
    words = np.vstack([np.ones(len(names)), seen[2:].T])
    return {"rows": rows, "strength": np.concatenate([[0.0], odds / np.sqrt(1 / a + 1 / b)]),
            "votes": np.log((words + 0.1) / (words.sum(axis=0) + 1)).astype(np.float32)}


def _embed(embedding: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """A word's vector: the sum over its own row and those of its beginnings."""
    return embedding[ids[:, 0]] + embedding[ids[:, 1]] + embedding[ids[:, 2]]


def _windows(values: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Sum of each word's own response and those of the words after it, within its text."""
    out, left = values[0], np.arange(len(values[0]), 0, -1)
    if len(values) > 1:
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(out))
        out = out.copy()
        for k, value in enumerate(values[1:], 1):
            ok = np.flatnonzero(left > k)
            out[ok] += value[ok + k]
    return out


def logits(model: dict, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Raw score of each text: convolutions over its word rows, largest response per filter."""
    full = np.flatnonzero(counts)
    at = (np.cumsum(counts) - counts)[full]
    pooled = np.zeros((len(counts), len(WIDTHS) * FILTERS), dtype=np.float32)
    vectors = _embed(model["embedding"], ids)
    for i, width in enumerate(WIDTHS):
        part = slice(i * FILTERS, (i + 1) * FILTERS)
        if len(full):
            response = _windows([vectors @ w for w in model["filters"][i]], counts)
            pooled[full, part] = np.maximum(np.maximum.reduceat(response, at) + model["bias"][part], 0)
    return pooled @ model["out"] + model["out_bias"]


def _weights(dense: np.ndarray) -> dict:
    """The weights of the filters as views of one flat array."""
    n = len(WIDTHS) * FILTERS
    out = {"bias": dense[:n], "out": dense[n:2 * n], "out_bias": dense[2 * n:2 * n + 1], "filters": []}
    at = 2 * n + DIMENSIONS
    for width in WIDTHS:
        size = width * DIMENSIONS * FILTERS
        out["filters"].append(dense[at:at + size].reshape(width, DIMENSIONS, FILTERS))
        at += size
    return out


def _start(strength: np.ndarray, seed: int = 3) -> np.ndarray:
    """First weights: a row per word, then those of the filters.

    The first dimension of a word starts at its own association with the label, which lets the
    filters find a few telling words among thousands; all weights are then trained.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.05, (len(strength) + _DENSE, DIMENSIONS)).astype(np.float32)
    table[:len(strength), 0] += np.clip(strength / 8, -1, 1)
    dense = _weights(table[len(strength):].reshape(-1))
    dense["bias"][:], dense["out_bias"][:] = 0, -1
    dense["out"][:] = rng.uniform(0.1, 0.3, len(dense["out"]))
    for width, filters in zip(WIDTHS, dense["filters"]):
        filters *= 2
        filters[:, 0] += 0.8 / width
    return table


def _gradient(table: np.ndarray, ids: np.ndarray, counts: np.ndarray, labels: np.ndarray,
              weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradient of the weighted log loss of some texts: word rows, theirs, and that of the filters."""
    embedding, own = table[:-_DENSE], _weights(table[-_DENSE:].reshape(-1))
    full = np.flatnonzero(counts)
    end = np.cumsum(counts)[full]
    owner = np.repeat(np.arange(len(full)), counts[full])
    vectors, largest, places = _embed(embedding, ids), [], []
    for filters in own["filters"]:
        response = _windows([vectors @ w for w in filters], counts)
        most = np.maximum.reduceat(response, end - counts[full])
        word, column = np.nonzero(response == most[owner])
        place = np.zeros(most.shape, dtype=np.int64)
        place[owner[word], column] = word
        largest.append(most)
        places.append(place)
    pooled = np.maximum(np.hstack(largest) + own["bias"], 0)
    logit = pooled @ own["out"] + own["out_bias"]
    error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[full]) * weights[full] / len(counts)).astype(np.float32)
    dense = np.zeros(_DENSE * DIMENSIONS, dtype=np.float32)
    grads = _weights(dense)
    down = error[:, None] * own["out"] * (pooled > 0)
    grads["out"][:], grads["out_bias"][:], grads["bias"][:] = error @ pooled, error.sum(), down.sum(axis=0)
    touched, moves = [], []
    for i, filters in enumerate(own["filters"]):
        for k, w in enumerate(filters):
            word = places[i] + k
            change = down[:, i * FILTERS:(i + 1) * FILTERS] * (word < end[:, None])
            word = np.minimum(word, end[:, None] - 1)
            grads["filters"][i][k] += np.einsum("bfd,bf->df", vectors[word], change)
            touched.append(ids[word].reshape(-1, ids.shape[1]))
            moves.append((w.T * change[:, :, None]).reshape(-1, DIMENSIONS))
    place, where = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
    change = np.zeros((len(place), DIMENSIONS), dtype=np.float32)
    np.add.at(change, where, np.repeat(np.concatenate(moves), ids.shape[1], axis=0))
    return place, change, dense


def _learn(held, balance: np.ndarray):
    """Train on a task's own documents; gives what changed, by row of the weights."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, before = held.value["rows"], held.value["table"]
        table, squares = before.copy(), np.zeros_like(before)
        dense, mean, square, step = table[-_DENSE:].reshape(-1), 0.0, 0.0, 0
        for batch in batches:
            labels = batch["label"].to_numpy()
            for start, texts in blocks(batch["text"].tolist(), rows=BATCH):
                words, counts = word_buckets(texts)
                if not len(words):
                    continue
                y = labels[start:start + len(texts)]
                place, change, grad = _gradient(table, rows[words], counts, y, balance[y])
                step += 1
                squares[place] = 0.99 * squares[place] + 0.01 * change**2
                table[place] -= 0.01 * change / (np.sqrt(squares[place]) + 1e-4)
                mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
                dense -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        moved = np.flatnonzero((table != before).any(axis=1))
        change = table[moved] - before[moved]
        yield pd.DataFrame({"row": moved, **{f"c{k}": change[:, k] for k in range(DIMENSIONS)}})
    return run


def calibrate(scores: np.ndarray, labels: np.ndarray, groups: np.ndarray, counts: np.ndarray, n_groups: int) -> np.ndarray:
    """Threshold of each language: the best F1 over its own documents, with all others at a tenth
    of the weight so that a language with few labelled documents stays near the common one.

    `counts` tells how many documents share a score, label and language.
    """
    out = np.zeros(n_groups)
    if not labels.any():
        return out
    grid, at = np.unique(scores, return_inverse=True)
    middle = np.append(grid[0] - 1, (grid[1:] + grid[:-1]) / 2)
    for g in range(n_groups):
        weight = counts * np.where(groups == g, 1.0, 0.1)
        above = lambda w: np.bincount(at, w, len(grid))[::-1].cumsum()[::-1]
        f1 = 2 * above(weight * labels) / (above(weight) + (weight * labels).sum())
        best = middle[f1 >= f1.max() - 1e-9]
        out[g] = best[len(best) // 2]
    return out


def _languages(model: dict, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which language each text's words are from, as an index; told from the text alone."""
    votes = np.zeros((len(counts), model["votes"].shape[1]), dtype=np.float64)
    full = np.flatnonzero(counts)
    if len(full):
        votes[full] = np.add.reduceat(model["votes"][rows[:, 0]], (np.cumsum(counts) - counts)[full])
    return votes.argmax(axis=1)


def _scores(held):
    """Raw score and language of every text, beside its label."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = held.value
        for batch in batches:
            for start, texts in blocks(batch["text"].tolist()):
                words, counts = word_buckets(texts)
                ids = model["rows"][words]
                yield pd.DataFrame({"score": np.round(logits(model, ids, counts).astype(np.float64), 3),
                                    "lang": _languages(model, ids, counts), "label": batch["label"].to_numpy()[start:start + len(texts)]})
    return run


def fit(labelled: DataFrame | pd.DataFrame) -> dict:
    """Learn from all labelled texts (text, label 0 or 1, lang); a fifth of them sets the thresholds."""
    if isinstance(labelled, pd.DataFrame):
        labelled = SparkSession.active().createDataFrame(labelled)
    docs = durable(labelled.select("text", F.col("label").cast("int").alias("label"), F.col("lang").cast("string").alias("lang"),
                                   (F.pmod(F.xxhash64("text"), F.lit(5)) == 4).alias("aside")))
    context, known = docs.sparkSession.sparkContext, docs.where("not aside").drop("aside")
    groups = known.groupBy("label", "lang").count().collect()
    sizes = tuple(sum(r["count"] for r in groups if r["label"] == label) for label in (0, 1))
    names = sorted({r["lang"] for r in groups if r["lang"]}) or ["any"]
    model = _vocabulary(known, sizes, names)
    table = _start(model.pop("strength"))
    if all(sizes):
        # Both labels weigh the same, however rare one is.
        balance = sum(sizes) / (2 * np.array(sizes, dtype=np.float64))
        parts = known.coalesce(max(1, round(sum(sizes) / PART_DOCS)))
        columns = [f"c{k}" for k in range(DIMENSIONS)]
        for _ in range(ROUNDS):
            held = context.broadcast({"rows": model["rows"], "table": table})
            moved = (parts.mapInPandas(_learn(held, balance), "row int, " + ", ".join(f"{c} float" for c in columns))
                     .groupBy("row").agg(*[F.avg(c).alias(c) for c in columns]).toArrow())
            table = table.copy()
            table[moved["row"].to_numpy()] += np.stack([moved[c].to_numpy() for c in columns], axis=1).astype(np.float32)
            held.unpersist()
    model |= {"embedding": table[:-_DENSE], **_weights(table[-_DENSE:].reshape(-1))}
    held = context.broadcast(model)
    found = (docs.where("aside").select("text", "label").mapInPandas(_scores(held), "score double, lang int, label int")
             .groupBy("score", "lang", "label").count().toArrow())
    score, lang, label, count = (found[c].to_numpy() for c in ("score", "lang", "label", "count"))
    model["thresholds"] = calibrate(score, label, lang, count, len(names))
    held.unpersist()
    return model


def toxicity_scorer(spark: SparkSession, model: dict) -> Callable[[str | Column], Column]:
    """A function of a text column that scores every whole text; 0.5 is its language's threshold.

    Null and empty texts score like a text in which no filter responds.
    """
    held = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = held.value
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in blocks(batch.tolist()):
                words, counts = word_buckets(texts)
                ids = model["rows"][words]
                over = logits(model, ids, counts) - model["thresholds"][_languages(model, ids, counts)]
                scores.append(1 / (1 + np.exp(-np.clip(over, -30, 30).astype(np.float64))))
            yield pd.Series(np.concatenate(scores))
    return score
