"""From raw documents to packed token sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. All but
the last return the columns of `documents`. Stages are written as Parquet in between, so a
stage never repeats the work of those before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tableaudit.functions.session import durable
from tableaudit.llm import language, near_duplicates, packing, quality, secret_scan
from tableaudit.llm.jobs import tokenizer_file
from tableaudit.llm.labelled import labelled_sample


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the table's own `lang` values teach.

    Null texts, texts without letters and texts mostly in other scripts go. If no row names a
    language, only those without letters go.
    """
    model = language.fit(docs)
    name = _free_name(docs, "found")
    found = docs.withColumn(name, language.language_labeller(spark, model)("text"))
    least = 0.0 if model["names"] == ["und"] else 0.3
    return found.filter((F.size(f"{name}.spans") > 0) & (F.col(f"{name}.score") >= least)).select(*_columns(docs))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled neighbours are mostly not poor.

    Without labels every document stays.
    """
    model = quality.fit(labelled_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "quality", quality.REFERENCE_DOCS))
    name = _free_name(docs, "score")
    return (docs.withColumn(name, quality.quality_scorer(spark, model)("text"))
            .filter(F.col(name) >= 0.3).select(*_columns(docs)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group sharing 80 % of its five-word
    shingles. Rows that share an id but not a text are documents of their own; rows equal in both
    are one."""
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words=5, percent=80)
    # The operator names a group by its smallest row number; the document that stays is chosen by its id.
    kept = (docs.select("doc_id", row.alias("row")).join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")))
    name = _free_name(docs, "row")
    return (docs.withColumn(name, row).join(kept.select(F.col("row").alias(name)), name, "left_semi")
            .dropDuplicates([name]).select(*_columns(docs)))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys and tokens in the texts by a mark; every document stays."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    clean = secret_scan.redact_secrets(docs, model, path_col="source" if "source" in docs.columns else None)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all texts into token sequences of 2048: one row per piece, with its ids."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file()), docs.count())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


def _free_name(docs: DataFrame, name: str) -> str:
    """A name for a column of our own that no column of the documents has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take `documents` through all stages and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = durable(stage(spark, docs, data_dir))
    return docs
