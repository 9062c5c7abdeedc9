"""Every job over stored tables: one result for each row, in the columns it promises."""

import random

import pytest
from pyspark.sql import functions as F

from tableaudit.llm import jobs

COLUMNS = {
    "document_languages": ("documents", "doc_id held_out lang_pred score"),
    "document_toxicity": ("documents", "doc_id held_out score predicted"),
    "document_quality": ("documents", "doc_id held_out score predicted"),
    "near_duplicate_documents": ("documents", "doc_id n_shingles component_id kept"),
    "encoded_documents": ("documents", "doc_id n_tokens ids_sha256 decoded_sha256"),
    "document_fingerprints": ("documents", "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next"),
    "page_texts": ("pages", "page_id url text n_chars"),
    "near_duplicate_vectors": ("embeddings", "vec_id n_links component_id kept"),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_input_row(spark, odd, name):
    table, columns = COLUMNS[name]
    found, key = getattr(jobs, name)(spark, odd), columns.split()[0]
    assert found.columns[:len(columns.split())] == columns.split()
    count = lambda df: {r[0]: r[1] for r in df.groupBy(key).count().collect()}
    assert count(found) == count(spark.read.parquet(f"{odd}/{table}.parquet"))


def test_predictions_follow_their_scores_and_folds(spark, odd):
    fold = lambda n: F.crc32(F.col("doc_id").cast("string").cast("binary")) % n
    for name, least in (("document_toxicity", 0.5), ("document_quality", 0.3)):
        wrong = getattr(jobs, name)(spark, odd).filter(
            (F.col("held_out") != (fold(5) == 0)) | (F.col("predicted") != (F.col("score") >= least).cast("int")) | ~F.col("score").between(0, 1))
        assert wrong.count() == 0


def test_pieces_cover_every_document_once(spark, odd):
    pieces = jobs.packed_sequences(spark, odd)
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"), F.sum(F.expr("int(start = 0)")).alias("rows"))
    assert whole.filter("n <> tokens * rows").count() == 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).filter("n > 2048 or n <> end").count() == 0


def test_toxicity_learns_from_every_labelled_document(spark, scratch):
    """400 made-up insults, each in about twenty documents, can only be learned from all of them."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("bcdfghklmnprstvwz", k=9))
    insults, plain, rows = [word() for _ in range(400)], [word() for _ in range(100)], []
    for i in range(16_000):
        words = rng.choices(plain, k=8)
        # All other texts hold a word that occurs nowhere else, so being rare tells nothing.
        words[rng.randrange(8)] = insults[i // 2 % 400] if i % 2 else word()
        rows.append((i, " ".join(words), "en", i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    table.drop("toxic").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    held_out = jobs.document_toxicity(spark, scratch).where("held_out")
    assert held_out.where("predicted = doc_id % 2").count() > 0.95 * held_out.count()
