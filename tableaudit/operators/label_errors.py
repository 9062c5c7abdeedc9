"""Find rows whose label is probably wrong: each is judged by a model that never saw it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, AuditConfig
from ..functions.columns import col, is_number_type, present, text_of
from .sampling import cap_rows

#: Stands for a missing number: trees split on order alone, so it only has to lie below all others.
_BELOW_ALL = -1e300


def suspect_labels(rows: DataFrame, key: str, label: str, categories: list[str], folds: int = 3, trees: int = 20,
                   training_rows: int = 60_000, config: AuditConfig = DEFAULT) -> DataFrame:
    """Rows whose likeliest label differs from the recorded one: ``key``, recorded_label,
    suggested_label, confidence (the model's probability for the suggestion).

    ``rows`` has one row per key, each with a label. Keys are dealt to ``folds`` by hash, and each
    fold is judged by a random forest trained on up to ``training_rows`` rows of the others. It
    learns from numbers, timestamps, booleans and the texts in ``categories`` (columns of few
    values), and nothing about any column is learned from the judged rows.
    """
    spark, inputs, prepared = rows.sparkSession, [], []
    for f in rows.schema.fields:
        if f.name in (key, label):
            continue
        c, name = col(f.name), f"x{len(inputs)}"
        if f.name in categories:
            # Its own text for a gap, so that a gap is a value like any other.
            prepared.append(F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(name))
        elif is_number_type(f.dataType) or isinstance(f.dataType, T.BooleanType):
            value = present(c, f.dataType).cast("double")
            prepared.append(F.coalesce(F.greatest(F.least(value, F.lit(1e300)), F.lit(-1e299)), F.lit(_BELOW_ALL)).alias(name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            prepared.append(F.coalesce(F.unix_timestamp(c.cast("timestamp")).cast("double"), F.lit(_BELOW_ALL)).alias(name))
        else:
            continue
        inputs.append((name, f.name in categories))
    table = rows.select(col(key).alias("id"), text_of(col(label), rows.schema[label].dataType).alias("recorded"), *prepared,
                        F.pmod(F.xxhash64(F.lit(config.seed), col(key)), F.lit(folds)).alias("fold"))
    judged = spark.createDataFrame([], "id " + rows.schema[key].dataType.simpleString()
                                   + ", recorded string, suggested string, confidence double")
    texts = [name for name, category in inputs if category]
    for fold in range(folds):
        others = cap_rows(table.where(F.col("fold") != fold), training_rows, config.seed, hash_cols=["id"]).where("in_sample")
        others = others.persist()
        if others.select("recorded").distinct().limit(2).count() < 2:
            others.unpersist()
            continue
        labels = StringIndexer(inputCol="recorded", outputCol="y", stringOrderType="alphabetAsc", handleInvalid="keep").fit(others)
        steps = [StringIndexer(inputCols=texts, outputCols=[f"{t}_i" for t in texts], handleInvalid="keep",
                               stringOrderType="alphabetAsc")] if texts else []
        steps += [VectorAssembler(inputCols=[f"{name}_i" if category else name for name, category in inputs], outputCol="features"),
                  RandomForestClassifier(labelCol="y", numTrees=trees, maxDepth=config.classifier_depth, maxBins=64, seed=config.seed,
                                         featureSubsetStrategy="onethird"),
                  IndexToString(inputCol="prediction", outputCol="suggested", labels=labels.labels + [""])]
        model = Pipeline(stages=steps).fit(labels.transform(others))
        others.unpersist()
        scored = model.transform(table.where(F.col("fold") == fold))
        judged = judged.unionByName(scored.select("id", "recorded", "suggested", F.array_max(vector_to_array("probability")).alias("confidence")))
    return (judged.where(F.col("suggested") != F.col("recorded"))
            .select(F.col("id").alias(key), F.col("recorded").alias("recorded_label"), F.col("suggested").alias("suggested_label"), "confidence"))
