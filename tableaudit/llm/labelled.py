"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def _known(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    return labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))


def _texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    lang = F.col(lang_col).cast("string") if lang_col in docs.columns else F.lit(None).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), lang.alias("lang"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """All documents labelled 0 or 1: id, text, label and lang. Whole texts; null texts are empty."""
    return _texts(docs, id_col, text_col, lang_col).join(_known(labels, label_col, id_col), "id").select("id", "text", "label", "lang")


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> pd.DataFrame:
    """At most `most` documents labelled 0 or 1, chosen by a hash of their id: columns id, text, label
    and lang. Whole texts; null texts are empty."""
    picked = _known(labels, label_col, id_col).orderBy(F.xxhash64("id", F.lit("sample")), "id").limit(most)
    # The picked ids number `most` at the very most, so they fit every task.
    return (_texts(docs, id_col, text_col, lang_col).join(F.broadcast(picked), "id").select("id", "text", "label", "lang")
            .toArrow().to_pandas().sort_values(["id", "text"], ignore_index=True))
