"""Text quality by nearest neighbours among labelled documents in a latent-semantic space."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession, functions as F

from tableaudit.llm.text_arrays import blocks, word_hashes

#: Labelled documents that every text is compared with.
REFERENCE_DOCS = 4_000
DIMENSIONS = 64
NEIGHBOURS = 15
_FEATURES = 4096
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def character_classes() -> np.ndarray:
    """Class of every code point: letter cases, digits, spaces, line ends, each ASCII mark, others."""
    kinds = {"Lu": 1, "Lt": 1, "Ll": 2, "Lo": 3, "Lm": 3, "Nd": 4, "Zs": 5}
    table = np.array([kinds.get(k := unicodedata.category(chr(i)), 6 if k[0] == "M" else 7 if k[0] in "PS" else 8)
                      for i in range(0x110000)], dtype=np.uint8)
    table[10] = 9
    for k, mark in enumerate(_PUNCTUATION):
        table[ord(mark)] = 10 + k
    return table


def layout_counts(texts: list[str], classes: np.ndarray) -> np.ndarray:
    """Term counts of each text: triples of neighbouring character-class runs, and repeated words."""
    size = 10 + len(_PUNCTUATION)
    points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in points])
    kind = classes[np.concatenate(points)].astype(np.int64)
    run = np.ones(len(kind), dtype=bool)
    run[1:] = (kind[1:] != kind[:-1]) | (owner[1:] != owner[:-1])
    kind, owner = kind[run], owner[run]
    before, after = np.zeros_like(kind), np.zeros_like(kind)
    before[1:] = kind[:-1] * (owner[1:] == owner[:-1])
    after[:-1] = kind[1:] * (owner[1:] == owner[:-1])
    term = ((before * size + kind) * size + after) % (_FEATURES - 3)
    out = np.bincount(owner * _FEATURES + term, minlength=len(texts) * _FEATURES).reshape(len(texts), _FEATURES).astype(np.float32)
    words, counts = word_hashes(texts)
    if len(words) > 1:
        owner = np.repeat(np.arange(len(texts)), counts)
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        share = np.bincount(owner[1:][again], minlength=len(texts)) / np.maximum(counts, 1)
        out[:, -1] = 20 * (share > 0.05) + 100 * share
    return out


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weighted terms at length one, computed in the place of the counts."""
    np.log1p(counts, out=counts)
    counts *= idf
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    return counts


def _basis(terms: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors, by a random start and four rounds of power iteration."""
    base = terms.T @ np.random.default_rng(seed).standard_normal((len(terms), min(size + 16, *terms.shape)), dtype=np.float32)
    for _ in range(4):
        base = terms.T @ (terms @ np.linalg.qr(base)[0])
    base = np.linalg.qr(base)[0]
    return (base @ np.linalg.svd(terms @ base, full_matrices=False)[2].T)[:, :size].astype(np.float32)


def _directions(vectors: np.ndarray, texts: list[str]) -> np.ndarray:
    """Vectors at length one, and an axis of their own for empty texts, which have no terms."""
    empty = np.array([not t for t in texts], dtype=np.float32)[:, None]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.hstack([vectors * (1 - empty), empty])


def fit(sample: pd.DataFrame) -> dict:
    """Latent-semantic space of labelled texts (text, label), and their places in it."""
    classes = character_classes()
    terms = np.zeros((max(len(sample), 1), _FEATURES), dtype=np.float32)
    for start, texts in blocks(sample["text"].tolist(), rows=200):
        terms[start:start + len(texts)] = layout_counts(texts, classes)
    idf = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + np.float32(0.1)
    terms = _weighted(terms, idf)
    basis = _basis(terms, DIMENSIONS)
    texts, labels = (sample["text"].tolist(), sample["label"].to_numpy(dtype=np.float32)) if len(sample) else ([""], np.ones(1, np.float32))
    return {"classes": classes, "idf": idf, "basis": basis, "vectors": _directions(terms @ basis, texts), "labels": labels}


def vote(model: dict, texts: list[str], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Label of the nearest labelled texts, weighted by similarity: cosines with all of them."""
    places = _directions(_weighted(layout_counts(texts, model["classes"]), model["idf"]) @ model["basis"], texts)
    cosine = places @ model["vectors"].T
    k = min(neighbours, cosine.shape[1])
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 16 + 1e-9
    votes = (weight * model["labels"][near]).sum(axis=1) / weight.sum(axis=1)
    # A text that resembles no labelled one, such as the first empty text, is as good as they are on average.
    return np.where(np.take_along_axis(cosine, near, axis=1).max(axis=1) > 0, votes, model["labels"].mean())


def quality_scorer(spark: SparkSession, model: dict) -> Callable[[str | Column], Column]:
    """A function of a text column that scores every whole text from 0 (poor) to 1 (good).

    Null and empty texts are judged by labelled empty texts, or like the average text if there are none.
    """
    held = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores = [vote(held.value, texts) for _, texts in blocks(batch.tolist())]
            yield pd.Series(np.clip(np.concatenate(scores or [np.zeros(0)]), 0, 1))
    return score
