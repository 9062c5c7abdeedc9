"""One wide table under audit: its labelled rows, column roles and cells.

Every audit job over a stored table starts here, so reading, dropping
unlabelled rows and unpivoting are written once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, AuditConfig
from ..functions.columns import (
    BOOLEAN, CATEGORICAL, NUMERICAL, check_names, col, column_roles, is_number_type, missing, static_role, text_of,
)
from ..functions.session import durable, held
from ..operators.cells import table_cells, table_values
from ..operators.encoding import rank_codes
from ..operators.profile import profile
from ..operators.quality import target_moments


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder named ``name.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class TableAudit:
    """A table with an optional target: rows without a target are dropped first."""

    #: Targets with more distinct labels are counted and coded without passing them through the driver.
    few_labels = 10_000

    def __init__(self, df: DataFrame, ds: str, target: str | None = None, config: AuditConfig = DEFAULT):
        check_names(df)
        self.raw = df
        self.ds = ds
        self.target = target
        self.config = config
        self.fields = {f.name: f.dataType for f in df.schema.fields}
        if target is not None:
            self.df = df.where(~missing(col(target), self.fields[target]))
        else:
            self.df = df

    # ------------------------------------------------------------ schema

    @cached_property
    def roles(self) -> dict[str, str]:
        """Role of every column over the labelled rows, the target included."""
        return column_roles(self.df)

    @property
    def columns(self) -> list[str]:
        return list(self.df.columns)

    def features(self, kind: str | None = None) -> list[str]:
        return [c for c in self.columns if c != self.target and (kind is None or self.roles[c] == kind)]

    @property
    def target_is_numeric(self) -> bool:
        return self.target is not None and is_number_type(self.fields[self.target])

    def position(self, name: str) -> int:
        return self.columns.index(name) + 1

    # ------------------------------------------------------------ derived tables

    def cells(self, features_only: bool = False, keep=None) -> DataFrame:
        roles = {c: r for c, r in self.roles.items() if not (features_only and c == self.target)}
        return table_cells(self.df, self.ds, roles, keep)

    def measure(self) -> None:
        """Take the number of rows, the missing cells and the roles of all columns from one pass,
        for audits that need them all."""
        self._missing_counts = counts = held(self._missing_counts)
        row = counts.first()
        self.rows = counts.select(F.col("_rows").alias("n"), F.lit(self.ds).alias("ds"))
        self.roles = {f.name: CATEGORICAL if static_role(f.dataType) == BOOLEAN and row[f"_m{i}"] else static_role(f.dataType)
                      for i, f in enumerate(self.df.schema.fields)}

    @cached_property
    def rows(self) -> DataFrame:
        """ds and the number of rows n."""
        return self.df.agg(F.count("*").alias("n")).withColumn("ds", F.lit(self.ds))

    def profile(self) -> DataFrame:
        return profile(self.cells())

    def numeric_values(self) -> DataFrame:
        """Present values of the numerical features as (ds, position, column_name, x),
        unpivoted without building any cell text."""
        return table_values(self.df, self.ds, self.features(NUMERICAL))

    @cached_property
    def _missing_counts(self) -> DataFrame:
        return self.df.agg(F.count("*").alias("_rows"), *[F.count_if(missing(col(f.name), f.dataType)).alias(f"_m{i}")
                                                          for i, f in enumerate(self.df.schema.fields)])

    def missing_profile(self) -> DataFrame:
        """ds, position, column_name, kind, rows, missing for every column.

        One pass over the wide table with a null test per column; only the
        one-row result is unpivoted, so no per-cell rows are generated.
        """
        one = self._missing_counts
        parts = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                          F.lit(self.roles[f.name]).alias("kind"), F.col("_rows").alias("rows"),
                          F.col(f"_m{i}").alias("missing"))
                 for i, f in enumerate(self.df.schema.fields)]
        return one.select(F.lit(self.ds).alias("ds"), F.inline(F.array(*parts)))

    def labels(self) -> DataFrame:
        """ds and the target's text per labelled row."""
        t = self.target
        return self.df.select(F.lit(self.ds).alias("ds"), text_of(col(t), self.fields[t]).alias("label"))

    @cached_property
    def label_counts(self) -> DataFrame:
        """ds, label, row_count: counted once, for the class checks and the target's codes."""
        counts = self.labels().groupBy("ds", "label").agg(F.count("*").alias("row_count"))
        few = held(counts.limit(self.few_labels + 1))
        return few if few.count() <= self.few_labels else durable(counts)

    def target_moments(self) -> DataFrame:
        """ds, and the mean and population variance of the target as a number (ybar, yvar)."""
        if self.target_is_numeric:
            return target_moments(self.df.select(F.lit(self.ds).alias("ds"), col(self.target).cast("double").alias("y")))
        y, n = F.col("code").cast("double"), F.col("row_count")
        mean = F.sum(y * n) / F.sum(n)
        return (self.label_counts.join(self.target_dictionary(), ["ds", "label"]).groupBy("ds")
                .agg(mean.alias("ybar"), (F.sum(y * y * n) / F.sum(n) - mean * mean).alias("yvar")))

    def target_dictionary(self) -> DataFrame:
        """ds, label text, code (rank in code-point order)."""
        return self._target_codes

    @cached_property
    def _target_codes(self) -> DataFrame:
        """A target with at most ``few_labels`` distinct labels (checked first) is
        ranked on the driver from that short list; a wider one is ranked by
        the distributed range-partition method.
        """
        distinct = self.label_counts.select("ds", "label")
        few = distinct.limit(self.few_labels + 1).collect()
        if len(few) <= self.few_labels:
            texts = sorted((r["label"] for r in few), key=lambda t: t.encode("utf-8"))
            spark = self.df.sparkSession
            return held(spark.createDataFrame([(self.ds, t, i) for i, t in enumerate(texts)],
                                              "ds string, label string, code int"))
        return rank_codes(distinct, ["ds"], "label")

    def with_target_code(self) -> DataFrame:
        """Labelled rows plus ``_y``: the target as a number.

        A numeric target is used as it is; any other target is coded by the
        rank of its text among the distinct labels.
        """
        t = self.target
        if self.target_is_numeric:
            return self.df.withColumn("_y", col(t).cast("double"))
        d = self.target_dictionary().select(F.col("label").alias("_label"), F.col("code").alias("_code"))
        return (self.df.withColumn("_label", text_of(col(t), self.fields[t]))
                .join(d, "_label").withColumn("_y", F.col("_code").cast("double"))
                .drop("_label", "_code"))


def role_lists(audit: TableAudit) -> tuple[list[str], list[str]]:
    """Numerical and categorical features in table order (gap-free booleans in neither)."""
    return audit.features(NUMERICAL), audit.features(CATEGORICAL)
