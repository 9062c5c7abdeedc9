"""Language of texts and of the passages within them: scripts, then Viterbi over word scores."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tableaudit.llm.text_arrays import blocks

#: Documents per language that the letter statistics are learned from.
TRAINING_DOCS = 2_000
BUCKETS = 1 << 16
#: What a change of language between two words costs, in nats.
SWITCH = 15.0
#: What a word costs in a language that does not use its script.
FOREIGN = 30.0


def letter_scripts() -> tuple[np.ndarray, list[str]]:
    """Script number of every code point (0: no letter), and the scripts' names.

    The first word of a letter's Unicode name is its script.
    """
    names: dict[str, int] = {"": 0}
    table = np.zeros(0x110000, dtype=np.uint8)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            word = unicodedata.name(c, "OTHER").split(" ")[0].split("-")[0]
            table[i] = names.setdefault(word, min(len(names), 255))
    return table, list(names)


def _words(texts: list[str], scripts: np.ndarray) -> dict:
    """Letter runs of all texts: per letter its hashed triple, per word its start, end, text and script."""
    points = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass") if len(t.lower()) == len(t)
                            else t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    sizes = np.array([len(p) + 1 for p in points])
    flat = np.zeros(sizes.sum() + 1, dtype=np.uint32)
    ends = np.cumsum(sizes)
    for p, end in zip(points, ends):
        flat[end - len(p):end] = p  # one gap before each text
    script = scripts[flat]
    flat = np.where(script > 0, flat, 0)
    letters = np.flatnonzero(flat)
    triple = (flat[letters - 1] * np.uint32(0x9E3779B1) + flat[letters] * np.uint32(0x85EBCA6B)
              + flat[letters + 1] * np.uint32(0xC2B2AE35))
    triple = (triple ^ (triple >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(flat[letters - 1] == 0)
    last = np.flatnonzero(flat[letters + 1] == 0)
    starts = letters[first]
    owner = np.searchsorted(ends, starts, side="right")
    before = ends - sizes + 1
    return {"triple": (triple >> np.uint32(16)).astype(np.int64), "first": first, "owner": owner,
            "start": starts - before[owner], "length": last - first + 1, "script": script[starts]}


def _count(scripts: np.ndarray):
    """Letter triples and scripts of each language's texts, as counts per hash bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(BUCKETS + 256, dtype=np.int64))
                for _, texts in blocks(part["text"].tolist()):
                    words = _words(texts, scripts)
                    total[:BUCKETS] += np.bincount(words["triple"], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words["script"], weights=words["length"], minlength=256).astype(np.int64)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})
    return run


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict:
    """Learn languages from documents with a known one, about TRAINING_DOCS of each, chosen by id."""
    known = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.col(lang_col).cast("string").alias("lang")).filter("lang is not null")
    sizes = known.groupBy("lang").count()
    part = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000))
    picked = known.join(F.broadcast(sizes), "lang").filter(part * F.col("count") < TRAINING_DOCS * 1_000_000)
    scripts, _ = letter_scripts()
    found = (picked.select("text", "lang").mapInPandas(_count(scripts), "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    names = sorted(found["lang"].unique()) or ["und"]
    counts = np.zeros((BUCKETS + 256, len(names)))
    counts[found["bucket"], [names.index(x) for x in found["lang"]]] = found["n"]
    triples, used = counts[:BUCKETS] + 0.3, counts[BUCKETS:]
    return {"names": names, "scripts": scripts, "scores": np.log(triples / triples.sum(axis=0)).astype(np.float32),
            "uses": used > 0.01 * np.maximum(used.sum(axis=0), 1)}


def _viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """Best language of each word, when changing language between words costs `switch`."""
    value, back, same = scores[0].astype(np.float64), [], np.arange(scores.shape[1])
    for row in scores[1:]:
        best = int(value.argmax())
        moved = value[best] - switch
        stay = value >= moved
        back.append(np.where(stay, same, best))
        value = np.where(stay, value, moved) + row
    path = [int(value.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return np.array(path[::-1])


def label_words(model: dict, texts: list[str]) -> tuple[dict, np.ndarray, np.ndarray]:
    """Words of each text, their language as an index, and their score in every language."""
    words = _words(texts, model["scripts"])
    if not len(words["first"]):
        return words, np.zeros(0, dtype=np.int64), np.zeros((0, len(model["names"])))
    scores = np.add.reduceat(model["scores"][words["triple"]], words["first"]).astype(np.float64)
    uses = model["uses"][words["script"]]
    scores -= FOREIGN * (~uses & uses.any(axis=1, keepdims=True))
    owner = words["owner"]
    edges = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(np.append(edges, len(owner)))
    best = np.add.reduceat(scores, edges).argmax(axis=1)
    labels = np.repeat(best, counts)
    # One language throughout is the best path unless some passage gains more than a switch costs.
    gain = scores - scores[np.arange(len(labels)), labels][:, None]
    gain[np.arange(len(labels)), labels] = -np.inf
    gain = gain.max(axis=1) if scores.shape[1] > 1 else np.full(len(labels), -1.0)
    walls = np.insert(gain, edges, -1e7)
    total = np.cumsum(walls)
    rise = total - np.minimum.accumulate(total)
    at = np.arange(len(gain)) + np.repeat(np.arange(1, len(edges) + 1), counts)
    mixed = np.maximum.reduceat(rise[at], edges) > SWITCH
    for start, n in zip(edges[mixed], counts[mixed]):
        labels[start:start + n] = _viterbi(scores[start:start + n], SWITCH)
    return words, labels, scores


def _summaries(model: dict, texts: list[str]) -> pd.DataFrame:
    """Main language, score and passages of each text."""
    names = np.array([*model["names"], "und"], dtype=object)
    words, labels, scores = label_words(model, texts)
    owner, n = words["owner"], len(texts)
    letters, fitting = np.zeros((n, len(names))), np.zeros(n)
    np.add.at(letters, (owner, labels), words["length"])
    total = np.maximum(letters.sum(axis=1), 1)
    best = np.where(letters.any(axis=1), letters.argmax(axis=1), len(names) - 1)
    if len(owner):
        own = labels == best[owner]
        np.add.at(fitting, owner[own], (words["length"] * model["uses"][words["script"], labels])[own])
        sums = np.zeros((n, scores.shape[1]))
        np.add.at(sums, owner[own], scores[own])
        ahead = sums - sums[np.arange(n), np.minimum(best, scores.shape[1] - 1)][:, None]
        fitting /= np.maximum(np.exp(np.minimum(ahead, 50)).sum(axis=1), 1)
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(new[1:], len(owner))[:len(new)] - 1
    spans: list[list] = [[] for _ in texts]
    for text, start, end, k in zip(owner[new].tolist(), words["start"][new].tolist(),
                                   (words["start"] + words["length"])[last].tolist(), labels[new].tolist()):
        spans[text].append({"start": start, "length": end - start, "lang": names[k]})
    return pd.DataFrame({"lang": names[best], "score": np.clip(fitting / total, 0, 1), "spans": spans})


def language_labeller(spark: SparkSession, model: dict) -> Callable[[str | Column], Column]:
    """A function of a text column that gives (lang, score, spans) of every whole text.

    Letters outside a language's scripts rule it out where another language has them. `spans`
    lists the passages by start and length in characters. `lang` holds the most letters; its
    score is the share of letters that are its own, times how sure its words are. Texts that
    are null or have no letter are `und` with score 0 and no spans.
    """
    held = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,length:int,lang:string>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_summaries(held.value, texts) for _, texts in blocks(batch.tolist())]
            yield pd.concat(found, ignore_index=True) if found else _summaries(held.value, [])
    return label
