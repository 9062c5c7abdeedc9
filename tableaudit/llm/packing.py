"""Token sequences of fixed length: first-fit decreasing in randomised groups of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tableaudit.llm.word_bpe import WordEncoder, split_words, text_blocks

GROUP_DOCS = 2_048


def _cut(tokenizer_json: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            for block in text_blocks(batch):
                words, edges = split_words(block.column("text"))
                words = words.dictionary_encode()
                ids, sizes = encoder.encode(words.dictionary).take(words.indices.to_numpy())
                ends = np.concatenate([[0], np.cumsum(sizes)])[edges]
                tokens = np.diff(ends) + 1
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                # Pieces follow each other in `ids`, so their first places are all it takes to cut.
                pieces = -(-tokens // length)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                first = (np.cumsum(tokens) - tokens)[doc] + start
                cuts = (np.append(first, len(ids)) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id").take(pa.array(doc)), pa.array(start),
                     pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]),
                     pa.array(tokens[doc])], names=["id", "start", "ids", "doc_tokens"])
    return run


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = 2048, end_id: int = 1) -> DataFrame:
    """Whole texts as pieces of at most `length` tokens: (id, start, length, ids, doc_tokens).

    Each text is followed by `end_id`, so an empty or null text has one token. `ids` holds
    unsigned 32-bit little-endian integers. The tokenizer must be one that drops white space.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (texts.mapInArrow(_cut(tokenizer_json, length, end_id), "id long, start long, ids binary, doc_tokens long")
            .select(F.col("id").alias(id_col), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                    "ids", "doc_tokens"))


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest items first, each into the first bin with room.

    A tournament tree holds the room left in each bin; every inner node has the larger of its
    two children's, so the first bin with room is found by walking down from the root.
    """
    n = 1
    while n < len(sizes):
        n *= 2
    room = [capacity] * (2 * n)
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < n:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - n, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def _fill(capacity: int, order: list[str]):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", *order], ascending=False, kind="stable").reset_index(drop=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["pack_group"] * 2**32 + bins
        group["offset"] = offsets
        return group.drop(columns="pack_group")
    return run


def pack(pieces: DataFrame, n_docs: int, id_col: str = "doc_id", length: int = 2048,
         group_docs: int = GROUP_DOCS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces: sequences of at most `length` tokens, without gaps.

    Pieces are dealt at random into groups of about `group_docs` documents and each group is
    packed on its own, so no task grows with the table. Every piece is kept, repeated rows too.
    """
    groups = max(1, -(-n_docs // group_docs))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(
        _fill(length, [id_col, "start"]), f"{schema}, sequence_id long, offset long")
