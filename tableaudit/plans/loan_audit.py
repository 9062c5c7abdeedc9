"""Audit jobs over the loan applications table (target ``loan_status``) and
the career profiles table (targets ``salary`` and ``recommended_career_path``).

Each job takes a session and the folder that holds the tables and returns a
DataFrame; nothing is collected except tiny schema facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.columns import CATEGORICAL, NUMERICAL, col, missing, without_nan
from ..operators import distributions as dist
from ..operators import profile as prof_ops
from ..operators import quality as q
from ..operators.cells import table_cells
from ..operators.encoding import label_dictionary
from ..operators.quantiles import approx_quantiles, quartile_fences
from .tables import TableAudit, read_table, role_lists

LOANS = "loan_applications"
LOAN_TARGET = "loan_status"
CAREERS = "career_profiles"
SALARY = "salary"
CAREER_PATH = "recommended_career_path"


def loan_audit(spark: SparkSession, data_dir: str) -> TableAudit:
    return TableAudit(read_table(spark, data_dir, LOANS), LOANS, LOAN_TARGET)


# ------------------------------------------------------------------ rows and roles

def drop_missing_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows dropped for a missing label, rows left."""
    df = read_table(spark, data_dir, LOANS)
    gone = missing(col(LOAN_TARGET), df.schema[LOAN_TARGET].dataType)
    return df.agg(F.count("*").alias("rows_in"), F.count_if(gone).alias("dropped")).select(
        "rows_in", "dropped", (F.col("rows_in") - F.col("dropped")).alias("rows_out"))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each column of the labelled loan table: target, numerical, categorical or boolean."""
    audit = loan_audit(spark, data_dir)
    rows = [(i + 1, c, "target" if c == LOAN_TARGET else audit.roles[c]) for i, c in enumerate(audit.columns)]
    return spark.createDataFrame(rows, "position int, column_name string, role string")


def _problem_type(audit: TableAudit, table: str) -> DataFrame:
    t = audit.target
    numeric = audit.target_is_numeric
    limit = audit.config.max_classes_numeric_target
    agg = audit.df.agg(F.count_distinct(col(t)).alias("distinct_values"))
    kind = F.lit("classification") if not numeric else F.when(
        F.col("distinct_values") <= limit, "classification").otherwise("regression")
    return agg.select(F.lit(table).alias("table_name"), F.lit(t).alias("target"),
                      "distinct_values", kind.alias("problem_type"))


def problem_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification or regression for each stored table and target."""
    loans = loan_audit(spark, data_dir)
    careers = read_table(spark, data_dir, CAREERS)
    return (_problem_type(loans, LOANS)
            .unionByName(_problem_type(TableAudit(careers, CAREERS, SALARY), CAREERS))
            .unionByName(_problem_type(TableAudit(careers, CAREERS, CAREER_PATH), CAREERS)))


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, feature lists by role and the target's type."""
    audit = loan_audit(spark, data_dir)
    numerical, categorical = role_lists(audit)
    target_type = NUMERICAL if audit.target_is_numeric else CATEGORICAL
    return audit.rows.select(
        F.col("n").alias("rows"),
        F.lit(len(audit.columns)).alias("columns"),
        F.lit(len(audit.columns) - 1).alias("feature_count"),
        F.array(*[F.lit(c) for c in numerical]).cast("array<string>").alias("numerical_features"),
        F.array(*[F.lit(c) for c in categorical]).cast("array<string>").alias("categorical_features"),
        F.lit(LOAN_TARGET).alias("target"),
        F.lit(target_type).alias("target_type"),
    )


# ------------------------------------------------------------------ quality checks

def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the labelled loan table, with their share of rows."""
    audit = loan_audit(spark, data_dir)
    return q.missing_by_column(audit.missing_profile()).drop("ds")


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of missing cells per column, in table order."""
    return missing_values(spark, data_dir).select("position", "column_name", "missing_count")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total missing cells and completeness as a whole percent."""
    audit = loan_audit(spark, data_dir)
    return q.completeness(audit.missing_profile()).drop("ds")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column."""
    audit = loan_audit(spark, data_dir)
    return q.table_duplicates(audit.df, LOANS).drop("ds")


def _loan_class_counts(audit: TableAudit) -> DataFrame:
    return q.class_counts(audit.labels())


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of loan_status, largest first."""
    audit = loan_audit(spark, data_dir)
    return q.class_distribution(_loan_class_counts(audit)).drop("ds")


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of rows per class."""
    audit = loan_audit(spark, data_dir)
    return _loan_class_counts(audit).select(F.col("label").alias("class_label"), "row_count")


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of classes, minority class and share, and the imbalance flag."""
    audit = loan_audit(spark, data_dir)
    return q.class_imbalance(_loan_class_counts(audit), audit.config).drop("ds")


def _salary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = TableAudit(read_table(spark, data_dir, CAREERS), CAREERS, SALARY)
    return audit.df.select(F.lit(CAREERS).alias("ds"), col(SALARY).cast("double").alias("x"))


def target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum of the salary label."""
    return q.target_statistics(_salary_values(spark, data_dir)).drop("ds")


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and outlier fences of every numerical loan feature."""
    audit = loan_audit(spark, data_dir)
    return q.iqr_bounds(audit.numeric_values(), audit.config, few_groups=True).select(
        "column_name", "q1", "q3", "iqr", "lower", "upper")


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the IQR fences per numerical loan feature."""
    audit = loan_audit(spark, data_dir)
    return q.outliers(audit.numeric_values(), audit.rows, audit.config, few_groups=True).drop("ds")


def _correlations(audit: TableAudit, med: DataFrame | None = None) -> DataFrame:
    """Correlation of every feature with the coded target.

    Numerical and boolean features: one wide aggregate with the medians as
    literals. Categorical features: the long form, reduced per distinct text.
    ``med`` may carry medians already computed (ds, position, column_name, median).
    """
    feats = [(audit.position(c), c, audit.roles[c]) for c in audit.features()]
    numeric_cols = [c for _, c, k in feats if k == NUMERICAL]
    fills = {}
    if numeric_cols:
        med = q.medians(audit.numeric_values(), audit.config, few_groups=True) if med is None else med
        fills = {r["column_name"]: r["median"] for r in med.collect()}
    wide = q.table_correlations(audit.with_target_code(), audit.ds, "_y", [f for f in feats if f[2] != CATEGORICAL], fills)
    return wide.unionByName(category_correlations(audit))


def category_correlations(audit: TableAudit) -> DataFrame:
    """Correlation of every categorical feature's codes with the coded target."""
    roles = dict.fromkeys(audit.features(CATEGORICAL), CATEGORICAL)
    if not roles:
        return audit.df.sparkSession.createDataFrame([], "ds string, position int, column_name string, r double")
    cells = table_cells(audit.with_target_code(), audit.ds, roles, [F.col("_y").alias("y")])
    return q.categorical_correlations(cells, audit.target_moments())


def target_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose correlation with the encoded label exceeds the threshold."""
    audit = loan_audit(spark, data_dir)
    return q.leakage(_correlations(audit), audit.config).drop("ds")


# ------------------------------------------------------------------ profiles

def _raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = TableAudit(read_table(spark, data_dir, LOANS), LOANS)
    careers = TableAudit(read_table(spark, data_dir, CAREERS), CAREERS)
    return loans.cells().unionByName(careers.cells())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, missing share and numeric flag of every column of both raw tables."""
    p = prof_ops.profile(_raw_cells(spark, data_dir))
    return p.select(F.col("ds").alias("table_name"), "position", "column_name", "distinct_count",
                    (F.col("missing") / F.col("rows")).alias("missing_share"),
                    prof_ops.is_numeric(F.col("kind")).alias("is_numeric"))


def suggest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three likeliest prediction targets of each raw table."""
    p = prof_ops.few_value_profile(_raw_cells(spark, data_dir))
    return prof_ops.suggest_targets(p, DEFAULT).withColumnRenamed("ds", "table_name")


def target_score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of both raw tables with each term of its target score, so a reader can
    see why a column was or was not suggested."""
    p = prof_ops.few_value_profile(_raw_cells(spark, data_dir))
    return prof_ops.target_score_terms(p, DEFAULT).withColumnRenamed("ds", "table_name")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw loan table with fixed-memory distinct estimates."""
    loans = TableAudit(read_table(spark, data_dir, LOANS), LOANS)
    p = prof_ops.approx_profile(loans.cells())
    return p.select("position", "column_name", "approx_distinct",
                    (F.col("missing") / F.col("rows")).alias("missing_share"),
                    prof_ops.is_numeric(F.col("kind")).alias("is_numeric"))


def drop_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical loan features and whether they have too many values for the model."""
    audit = loan_audit(spark, data_dir)
    p = prof_ops.profile(audit.cells(features_only=True))
    return prof_ops.high_cardinality(p, audit.config).select("column_name", "distinct_count", "dropped")


def sensitive_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitive-looking features of both labelled tables and whether each can be checked."""
    loans = loan_audit(spark, data_dir)
    careers = TableAudit(read_table(spark, data_dir, CAREERS), CAREERS, CAREER_PATH)
    cells = loans.cells(features_only=True).unionByName(careers.cells(features_only=True))
    p = prof_ops.profile(cells)
    return prof_ops.sensitive_attributes(p, DEFAULT).select(
        F.col("ds").alias("table_name"), "column_name", "distinct_count", "eligible")


# ------------------------------------------------------------------ encoding

def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionary of every categorical loan feature, missing coded as 'nan'."""
    audit = loan_audit(spark, data_dir)
    d = label_dictionary(audit.cells(features_only=True))
    return d.select("column_name", F.col("text").alias("value"), F.col("code").cast("int").alias("code"))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value of each numerical loan feature and the cells it fills."""
    audit = loan_audit(spark, data_dir)
    cells = audit.cells(features_only=True).where(F.col("kind") == NUMERICAL)
    med = q.medians(audit.numeric_values(), audit.config, few_groups=True)
    gaps = cells.groupBy("ds", "position", "column_name").agg(F.count_if(F.col("num").isNull()).alias("filled"))
    return gaps.join(med, ["ds", "position", "column_name"], "left").select("column_name", "median", "filled")


def _encode_target(audit: TableAudit, table: str) -> DataFrame:
    counts = q.class_counts(audit.labels())
    codes = audit.target_dictionary()
    return counts.join(codes, ["ds", "label"]).select(
        F.lit(table).alias("table_name"), F.col("label").alias("class_label"), F.col("code").cast("int").alias("code"), "row_count")


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of each class label of the loan and career targets."""
    loans = loan_audit(spark, data_dir)
    careers = TableAudit(read_table(spark, data_dir, CAREERS), CAREERS, CAREER_PATH)
    return _encode_target(loans, LOANS).unionByName(_encode_target(careers, CAREERS))


# ------------------------------------------------------------------ distributions

def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the salary label."""
    h = dist.histograms(_salary_values(spark, data_dir), ["ds"], DEFAULT.histogram_bins, few_groups=True)
    return h.select("bin", "lower", "upper", "row_count")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins for each of the first five numerical loan features."""
    audit = loan_audit(spark, data_dir)
    vals = audit.numeric_values()
    first = (vals.select("ds", "position").distinct()
             .orderBy("position").limit(audit.config.histogram_features))
    vals = vals.join(F.broadcast(first), ["ds", "position"], "left_semi")
    h = dist.histograms(vals, ["ds", "position", "column_name"], audit.config.histogram_bins, few_groups=True)
    return h.select("column_name", "bin", "lower", "upper", "row_count")


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest career path classes and the class total."""
    careers = TableAudit(read_table(spark, data_dir, CAREERS), CAREERS, CAREER_PATH)
    counts = q.class_counts(careers.labels())
    return dist.top_classes(counts, DEFAULT.listed_classes).drop("ds")


# ------------------------------------------------------------------ approximate checks

def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers per numerical loan feature from sketch quartiles (rank error 1/10000)."""
    audit = loan_audit(spark, data_dir)
    vals = audit.numeric_values()
    keys = ["ds", "position", "column_name"]
    qs = approx_quantiles(vals, keys, [0.25, 0.75], audit.config.quantile_accuracy)
    fences = quartile_fences(qs, keys, audit.config.iqr_multiplier)
    counted = q.count_outside(vals, fences, few_groups=True)
    return fences.join(counted, keys).select("column_name", "q1", "q3", "lower", "upper", "outlier_count")


def approx_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated repeated rows from a HyperLogLog++ count of distinct row hashes.

    Each row is reduced to two 64-bit hashes of all its columns (NaN taken
    as null); the sketch counts distinct hash pairs with fixed memory, so no
    shuffle of whole rows is needed.
    """
    df = without_nan(read_table(spark, data_dir, LOANS))
    cols = [col(c) for c in df.columns]
    # Hashes skip nulls, so each column's null flag is hashed beside it.
    parts = [x for c in cols for x in (c.isNull(), c)]
    key = F.concat_ws(":", F.xxhash64(*parts).cast("string"), F.hash(*parts).cast("string"))
    agg = df.agg(F.count("*").alias("total_rows"), F.approx_count_distinct(key, 0.005).alias("approx_distinct_rows"))
    dup = F.col("total_rows") - F.col("approx_distinct_rows")
    return agg.select("total_rows", "approx_distinct_rows", dup.alias("approx_duplicate_count"),
                      (F.lit(100.0) * dup / F.col("total_rows")).alias("approx_duplicate_percent"))

