"""Jobs over stored tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tableaudit.functions.session import durable
from tableaudit.llm import (embedding_duplicates, fingerprints, language, main_text, near_duplicates as near, packing,
                            quality, secret_scan, source_mix, toxicity, whitening, word_bpe)
from tableaudit.llm.labelled import labelled_sample, labelled_texts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _fold(folds: int):
    """Fixed fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string in the documents, with the chance that it is a secret."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    return (secret_scan.find_secrets(_table(spark, data_dir, "documents"), model)
            .select("doc.doc_id", "start", "length", "secret", "before", "probability", "is_secret"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text; how alike they and the next document are."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"), digests=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.filter(_fold(3) != 1))
    found = docs.select("doc_id", language.language_labeller(spark, model)("text").alias("found"))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(labelled_texts(docs, labels.filter(_fold(5) != 0), "toxic"))
    return docs.select("doc_id", toxicity.toxicity_scorer(spark, model)("text").alias("score")).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.fit(labelled_sample(docs, labels.filter(_fold(5) != 0), "quality", quality.REFERENCE_DOCS))
    return docs.select("doc_id", quality.quality_scorer(spark, model)("text").alias("score")).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences of 2048; one row per piece, its ids as a checksum."""
    docs = _table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, docs.count())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of both results."""
    tokenizer = tokenizer_file()
    # Saved in between, so that no task runs the Python processes of both steps at once.
    encoded = durable(word_bpe.encode(_table(spark, data_dir, "documents"), tokenizer))
    digests = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return word_bpe.decode(digests, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings at cosine 0.95 or more and group them."""
    return embedding_duplicates.near_duplicate_embeddings(_table(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights of 3, 1 and 2 in turn, half as large again as the corpus."""
    docs = _table(spark, data_dir, "documents")
    return (source_mix.mix_sources(docs, source_mix.cyclic_weights(docs, [3, 1, 2]), share=1.5, most_repeats=2)
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings along their four leading components."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), components=4)
