"""Search combinations of attributes for groups that a model serves worse than everyone else."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col, round_half_up


def weak_groups(rows: DataFrame, model: str, right: str, attributes: list[str], most_conditions: int = 3,
                least_rows: int = 5, least_percent: int = 1, least_gap: float = 0.1) -> DataFrame:
    """Groups of up to ``most_conditions`` attribute values whose accuracy lies more than
    ``least_gap`` below that of the model's other rows.

    ``rows`` has the model's name, whether it was ``right``, and the attributes; a null value
    forms no group. A group needs ``least_rows`` rows and ``least_percent`` % of the model's.
    A group is left out if some of its conditions alone already make a weak group.

    Rows are first counted per full combination of values, so the search itself works on as many
    rows as there are combinations, however large the table is.

    Returns model, conditions (texts like ``gender=F``), group_rows, accuracy, rest_accuracy, gap.
    """
    texts = [F.concat(F.lit(f"{a}="), col(a).cast("string")).alias(f"_a{i}") for i, a in enumerate(attributes)]
    counted = (rows.select(col(model).alias("_model"), col(right).alias("_right"), *texts)
               .groupBy("_model", *[f"_a{i}" for i in range(len(texts))])
               .agg(F.count("*").alias("n"), F.count_if("_right").alias("hits")))
    sets = [F.array(*[f"_a{i}" for i in chosen])
            for size in range(1, most_conditions + 1) for chosen in combinations(range(len(texts)), size)]
    groups = (counted.select("_model", "n", "hits", F.explode(F.array(*sets)).alias("conditions"))
              .where(~F.exists("conditions", lambda c: c.isNull()))
              .groupBy("_model", "conditions").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))
    totals = counted.groupBy("_model").agg(F.sum("n").alias("all_n"), F.sum("hits").alias("all_hits"))
    rest = F.col("all_n") - F.col("n")
    weak = (groups.join(totals, "_model")
            .where((F.col("n") >= least_rows) & (100 * F.col("n") >= least_percent * F.col("all_n")) & (rest > 0))
            .withColumn("accuracy", round_half_up(F.col("hits") / F.col("n"), 4))
            .withColumn("rest_accuracy", round_half_up((F.col("all_hits") - F.col("hits")) / rest, 4))
            .withColumn("gap", round_half_up(F.col("rest_accuracy") - F.col("accuracy"), 4))
            .where(F.col("gap") > least_gap))
    # Every smaller choice of a group's conditions, to be looked up among the weak groups.
    parts = [F.array(*[F.get("conditions", F.lit(i)) for i in chosen])
             for size in range(1, most_conditions) for chosen in combinations(range(most_conditions), size)]
    smaller = (weak.select("_model", "conditions", F.explode(F.array(*parts)).alias("part"))
               .where(~F.exists("part", lambda c: c.isNull()) & (F.size("part") < F.size("conditions"))))
    covered = smaller.join(weak.select("_model", F.col("conditions").alias("part")), ["_model", "part"], "left_semi")
    return (weak.join(covered.select("_model", "conditions").distinct(), ["_model", "conditions"], "left_anti")
            .select(F.col("_model").alias(model), "conditions", F.col("n").alias("group_rows"),
                    "accuracy", "rest_accuracy", "gap"))
