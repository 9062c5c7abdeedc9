"""Byte-pair encoding and decoding of whole tables through a table of distinct words."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tableaudit.functions.session import durable

#: Most frequent words whose ids every task holds (about 20 MB).
TABLE_WORDS = 500_000
#: Bytes of text that are split and looked up at once.
BLOCK_BYTES = 1 << 21
#: How the word tokenizer cuts text, and the letters for which this cut, lower case and
#: normal form are the same in every library.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "a-zA-ZÀ-ÖØ-öø-įĲ-ſ"
#: Words of these letters, digits and signs; special tokens all hold a "|", which is left out.
_PLAIN = f"^[!-{{}}~{_LETTERS}]*$"
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^ {_LETTERS}0-9]+")


def load_tokenizer(json: str) -> Tokenizer:
    """A tokenizer from the text of its file, without truncation or padding."""
    tokenizer = Tokenizer.from_str(json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merger(settings: dict) -> tiktoken.Encoding | None:
    """The merges of a word tokenizer over bytes, with byte 0 as the end of a part.

    Ids 0 to 255 are bytes and 256 to 511 bytes that end a part. Their ranks are swapped, so
    that a last byte takes its end mark before any other merge. None for other tokenizers.
    """
    model, cuts = settings["model"], (settings.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    if (model.get("end_of_word_suffix") != "</w>" or cuts[0].get("pattern") != {"Regex": _SPLIT}
            or not all("|" in t["content"] for t in settings["added_tokens"])):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["id"] for t in settings["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece.removesuffix("</w>")) + b"\0" * piece.endswith("</w>"): i ^ 256 if i < 512 else i
             for piece, i in model["vocab"].items() if i not in special}
    return tiktoken.Encoding("words", pat_str="[^\\x00 ]+\\x00| ", mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Token ids of many words: those of word i are `sizes[i]` ids from `starts[i]` on."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.ids, self.starts, self.sizes = ids, starts, sizes

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words at these places, and how many each word has."""
        sizes = self.sizes[at]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[at] - before, sizes) + np.arange(sizes.sum())], sizes

    def followed_by(self, more: WordIds) -> WordIds:
        """These words and then those of `more`."""
        return WordIds(np.concatenate([self.ids, more.ids]), np.concatenate([self.starts, more.starts + len(self.ids)]),
                       np.concatenate([self.sizes, more.sizes]))


class WordEncoder:
    """Encodes lists of words as the tokenizer does, plain ones all in one call.

    Calling the tokenizer costs more for a word than merging its bytes, so words of plain
    letters, digits and signs have their bytes merged together; all others go to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer, self.merger = load_tokenizer(tokenizer_json), _merger(json.loads(tokenizer_json))

    def encode(self, words: pa.Array) -> WordIds:
        """Token ids of words that hold no ASCII white space."""
        plain = np.zeros(len(words), dtype=bool)
        if self.merger:
            plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(words), dtype=np.int64)
        ids = np.zeros(0, dtype=np.int32)
        if plain.any():
            text = " ".join([*words.filter(pa.array(plain)).to_pylist(), ""]).lower()
            found = self.merger.encode_to_numpy(_PARTS.sub("\\g<0>\0", text), disallowed_special=())
            gap = found == self.merger.encode_single_token(b" ")
            sizes[plain] = np.diff(np.flatnonzero(gap), prepend=-1) - 1
            found = found[~gap].astype(np.int32)
            ids = np.where(found < 512, found ^ 256, found)
        if not plain.all():
            coded = [c.ids for c in self.tokenizer.encode_batch_fast(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)]
            sizes[~plain] = [len(c) for c in coded]
            ids = np.concatenate([ids, *[np.array(c, dtype=np.int32) for c in coded]])
        starts, order = np.zeros(len(words), dtype=np.int64), np.argsort(~plain, kind="stable")
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return WordIds(ids, starts, sizes)


def text_blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into blocks of about `most` bytes of text; a longer text is one block."""
    total = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(total // most)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(i, j - i) for i, j in zip(edges, edges[1:]) if j > i)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, cut at ASCII white space, and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            counts = pc.value_counts(split_words(block.column("text"))[0])
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): every distinct word of column `text` and how often it occurs."""
    return texts.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode_words(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew in each task, so that no idle Python process keeps it.
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            ids, sizes = encoder.encode(batch.column("word")).take(np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("word"), _lists(ids, sizes)], names=["word", "ids"])
    return run


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def _bounded_cut(table: DataFrame, most: int) -> int:
    """Smallest count step whose words, with all more frequent ones, number at most `most`.

    Steps grow by a quarter power of two, so there are at most a few hundred.
    """
    steps = table.groupBy(_step().alias("s")).count().collect()
    total, cut = 0, 1 << 30
    for step, n in sorted(steps, reverse=True):
        total += n
        if total > most:
            break
        cut = step
    return cut


def _step():
    return F.floor(F.log2("n") * 4).cast("int")


def _encode_texts(held, tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = held.value[0], WordIds(*held.value[1])
        encoder = WordEncoder(tokenizer_json)
        for batch in batches:
            for block in text_blocks(batch):
                words, edges = split_words(block.column("text"))
                at = pc.index_in(words, value_set=known).fill_null(-1).to_numpy(zero_copy_only=False).copy()
                rare = words.filter(pa.array(at < 0)).dictionary_encode()
                at[at < 0] = len(known) + rare.indices.to_numpy()
                ids, sizes = table.followed_by(encoder.encode(rare.dictionary)).take(at)
                ends = np.concatenate([[0], np.cumsum(sizes)])[edges]
                yield pa.RecordBatch.from_arrays([block.column("id"), _lists(ids, np.diff(ends))], names=["id", "ids"])
    return run


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
           table_words: int = TABLE_WORDS) -> DataFrame:
    """Token ids of every whole text, as the tokenizer gives them without special tokens added.

    Works for tokenizers that drop white space, so that a text's ids are those of its words in
    order. The words of all texts are counted; those that occur again are encoded once and
    their ids go to every task, the most frequent `table_words` at most. A word outside this
    table is encoded where it stands: most such words occur only once in all texts.
    Returns one row (id, ids) per input row; a null text counts as empty and has no ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    repeated = durable(word_counts(texts).filter("n > 1"))
    common = (repeated.filter(_step() >= _bounded_cut(repeated, table_words))
              .mapInArrow(_encode_words(tokenizer_json), "word string, ids array<int>").toArrow().combine_chunks())
    ids = pa.chunked_array(common.column("ids").chunks, pa.list_(pa.int32())).combine_chunks()
    sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)
    # Broadcasts name classes instead of carrying them, so this one holds arrays only.
    held = docs.sparkSession.sparkContext.broadcast((
        common.column("word").combine_chunks(), (ids.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes)))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_encode_texts(held, tokenizer_json), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def _decode(pieces: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.string())
        for whole in batches:
            for start in range(0, whole.num_rows, 2_000):
                batch = whole.slice(start, 2_000)
                column = batch.column("ids")
                sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                parts = pa.ListArray.from_arrays(pa.array(ends), table.take(column.flatten()))
                names = [n for n in batch.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(n) for n in names], pc.binary_join(parts, " ")], names=[*names, "text"])
    return run


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add `text`, the pieces of each row's `ids` joined by one space, special tokens included.

    That is what a tokenizer without a decoder of its own returns. Null ids give an empty text.
    """
    tokenizer = load_tokenizer(tokenizer_json)
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    encoded = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(pieces), f"{schema}, text string")
