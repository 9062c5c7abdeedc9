"""Jobs over users' uploaded files and their queue of audit requests.

Every file is decoded once into long-form cells; each job is then one Spark
job across all uploads (or all requests), keyed by ``upload_id`` or
``request_id`` instead of looping over files on the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, READABLE_EXTENSIONS
from ..functions.columns import round_half_up
from ..functions.session import durable, folder_tasks, new_output_dir
from ..operators import profile as prof_ops
from ..operators import quality as q
from ..operators.cell_cleaning import clean_cells
from ..operators.encoding import rank_codes
from ..operators.quantiles import exact_quantiles, quartile_fences
from ..operators.report import quality_summary as summarize
from ..sources import uploads as up
from .tables import read_table

SCAN_COLUMNS = ["upload_id", "row_number", "column_position", "column_name", "value"]


class Uploads:
    """Decoded uploads of one data folder, shared by the jobs below."""

    def __init__(self, spark: SparkSession, data_dir: str, uploads: DataFrame | None = None,
                 requests: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._uploads = uploads
        self._requests = requests

    @classmethod
    def requested(cls, spark: SparkSession, data_dir: str, action: str) -> Uploads:
        """Only the uploads that a request of this action names, so no other file is decoded."""
        named = read_table(spark, data_dir, "audit_requests").where(F.col("action") == action).select("upload_id")
        files = read_table(spark, data_dir, "uploads").join(named.distinct(), "upload_id", "left_semi")
        return cls(spark, data_dir, uploads=files)

    def asked(self, action: str) -> Uploads:
        """The uploads that requests of this action name, without decoding them again."""
        part = Uploads(self.spark, self.data_dir, requests=self._requests)
        part.parsed = self.parsed.join(self.requests(action).select("upload_id").distinct(), "upload_id", "left_semi")
        return part

    @cached_property
    def parsed(self) -> DataFrame:
        # Decoding runs Python over every file; keep the result so it runs once.
        uploads = self._uploads if self._uploads is not None else read_table(self.spark, self.data_dir, "uploads")
        return durable(up.parse_uploads(uploads))

    @cached_property
    def status(self) -> DataFrame:
        return up.upload_status(self.parsed)

    @cached_property
    def cells(self) -> DataFrame:
        return up.upload_cells(self.parsed)

    @cached_property
    def columns(self) -> DataFrame:
        return up.upload_columns(self.parsed)

    @cached_property
    def types(self) -> DataFrame:
        return up.infer_types(self.cells, self.columns)

    @cached_property
    def typed(self) -> DataFrame:
        # Reused by every check below; saving it keeps their plans short.
        return durable(up.typed_cells(self.cells, self.types))

    @cached_property
    def few_numeric_groups(self) -> bool:
        """Whether the numerical columns of all uploads are few enough for small per-column
        tables to pass through the driver (counted on the small type table)."""
        n = self.types.where(F.col("inferred_type").isin("bigint", "double")).limit(DEFAULT.local_groups + 1).count()
        return n <= DEFAULT.local_groups

    @cached_property
    def cleaned(self):
        result = clean_cells(self.typed.withColumn("ds", F.col("upload_id")), DEFAULT, self.few_numeric_groups)
        result.cells = durable(result.cells)
        return result

    def requests(self, action: str) -> DataFrame:
        """Distinct requests of one action (repeated request rows count once)."""
        req = self._requests
        if req is None:
            req = read_table(self.spark, self.data_dir, "audit_requests")
        return req.dropDuplicates(["request_id"]).where(F.col("action") == action)


# ------------------------------------------------------------------ scans

def _scan(spark: SparkSession, data_dir: str, extension: str, layouts: tuple[str, ...]) -> DataFrame:
    files = read_table(spark, data_dir, "uploads").where(F.lower("file_name").endswith(f".{extension}"))
    u = Uploads(spark, data_dir, uploads=files)
    chosen = u.parsed.where(F.col("layout").isin(*layouts)).select("upload_id")
    return u.cells.join(chosen, "upload_id", "left_semi").select(*SCAN_COLUMNS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every uploaded CSV file, with the header, quoting and missing-token rules."""
    return _scan(spark, data_dir, "csv", ("csv",))


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of uploaded JSON files holding an array of row objects or JSON Lines."""
    return _scan(spark, data_dir, "json", ("records", "lines"))


def json_split_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of uploaded JSON files in the split layout (columns, index, data); the index is dropped."""
    return _scan(spark, data_dir, "json", ("split",))


def json_columns_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of uploaded JSON files keyed by column (row-keyed objects or lists)."""
    return _scan(spark, data_dir, "json", ("columns",))


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first sheet of every uploaded workbook, first row as header."""
    return _scan(spark, data_dir, "xlsx", ("xlsx",))


def upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of each column of every readable upload."""
    return Uploads(spark, data_dir).types


# ------------------------------------------------------------------ standardize

def write_standard_csv(parsed: DataFrame, out: str) -> None:
    """Write each converted upload as one headed CSV folder ``upload_id=<id>`` under ``out``.

    Lines come from the decoded arrays; one upload's lines stay in the task
    that decoded it, sorted by line number, so each folder gets its header
    first. Spark's commit protocol publishes nothing from a failed task.
    """
    conv = parsed.where(F.col("status") == "converted")
    lines = conv.select("upload_id", F.concat(F.array(up.csv_line(F.col("column_names"))),
                                              F.transform("rows", lambda r: up.csv_line(r))).alias("lines"))
    flat = lines.select("upload_id", F.posexplode("lines").alias("line_no", "value"))
    (flat.sortWithinPartitions("upload_id", "line_no").select("upload_id", "value")
     .write.partitionBy("upload_id").text(out))


def standardize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every upload to headed CSV (one folder per converted upload) and report its status."""
    u = Uploads(spark, data_dir)
    write_standard_csv(u.parsed, new_output_dir(spark, "standardize_uploads"))
    return u.status


def missing_values_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of every readable upload, with their share of its rows."""
    u = Uploads(spark, data_dir)
    miss = u.cells.groupBy("upload_id", "column_position", "column_name").agg(
        F.count_if(F.col("value").isNull()).alias("missing_count"))
    return (miss.where(F.col("missing_count") > 0).join(u.status.select("upload_id", "data_rows"), "upload_id")
            .select("upload_id", "column_position", "column_name", "missing_count",
                    round_half_up(F.lit(100.0) * F.col("missing_count") / F.col("data_rows"), 2).alias("missing_percent")))


def suggest_targets_for_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three likeliest target columns of every readable upload."""
    u = Uploads(spark, data_dir)
    p = _upload_profile(u)
    return prof_ops.suggest_targets(p, DEFAULT).withColumnRenamed("ds", "upload_id")


def _upload_profile(u: Uploads) -> DataFrame:
    """Profile every column of every converted upload, header-only ones included, as far as target
    scores need it (see ``few_value_profile``)."""
    p = prof_ops.few_value_profile(u.typed)
    # Columns without any data row still need a profile row: no values, none missing.
    cols = (u.columns.join(u.types.select("upload_id", "column_position", "inferred_type"), ["upload_id", "column_position"])
            .select(F.col("upload_id").alias("ds"), F.col("column_position").alias("position"), "column_name",
                    F.when(F.col("inferred_type").isin("bigint", "double"), "numerical")
                    .when(F.col("inferred_type") == "boolean", "boolean").otherwise("categorical").alias("kind")))
    return (cols.join(p.drop("kind"), ["ds", "position", "column_name"], "left")
            .select("ds", "position", "column_name", "kind",
                    F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("missing", F.lit(0)).alias("missing"),
                    F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")))


# ------------------------------------------------------------------ requests

def _validation(u: Uploads) -> DataFrame:
    req = u.requests("analyze")
    st = u.status.select("upload_id", "extension", "status", "data_rows")
    t = req.join(st, "upload_id", "left")
    target_cols = u.columns.select("upload_id", F.col("column_name").alias("target_column"),
                                   F.lit(True).alias("_has"))
    t = t.join(target_cols, ["upload_id", "target_column"], "left")
    labelled = (u.cells.where(F.col("value").isNotNull())
                .groupBy("upload_id", F.col("column_name").alias("target_column"))
                .agg(F.count("*").alias("_labelled")))
    t = t.join(labelled, ["upload_id", "target_column"], "left")
    ext_ok = F.coalesce(F.col("extension").isin(*READABLE_EXTENSIONS), F.lit(False))
    readable = (F.col("status") == "converted") & (F.col("data_rows") > 0)
    has_target = F.col("target_column").isNotNull() & (F.col("target_column") != "")
    present = F.coalesce(F.col("_has"), F.lit(False))
    lab = F.coalesce(F.col("_labelled"), F.lit(0))
    status = (F.when(~ext_ok, "failed").when(~readable, "failed").when(~has_target, "failed")
              .when(~present, "error").when(lab < DEFAULT.min_labelled_rows, "error").otherwise("passed"))
    reason = (F.when(~ext_ok, "format").when(~readable, "unreadable").when(~has_target, "no_target")
              .when(~present, "unknown_target").when(lab < DEFAULT.min_labelled_rows, "too_few_labels"))
    return t.select("request_id", "upload_id", "target_column", status.alias("status"), reason.alias("reason"),
                    F.when(ext_ok & readable, F.col("data_rows")).alias("rows"),
                    F.when(ext_ok & readable & present, lab).cast("long").alias("labelled_rows"))


def validate_audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and reason of every analyze request, checked against its upload."""
    return _validation(Uploads.requested(spark, data_dir, "analyze")).select("request_id", "status", "reason", "rows", "labelled_rows")


def _analyses(u: Uploads) -> DataFrame:
    """Passing analyze requests with the key of the audit they need: one audit per distinct
    (upload, target), so repeated requests share their work instead of copying the table."""
    passing = _validation(u).where(F.col("status") == "passed").select("request_id", "upload_id", "target_column")
    key = F.concat(F.col("upload_id").cast("string"), F.lit(":"), F.col("target_column"))
    return passing.withColumn("ds", key)


def _request_cells(u: Uploads, typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of each distinct (upload, target) table to audit, keyed by ``ds`` (rows with a
    missing target removed), plus the per-row target."""
    audits = _analyses(u).select("upload_id", "target_column", "ds").distinct()
    cells = typed.drop("ds").join(audits, "upload_id")
    target = cells.where(F.col("column_name") == F.col("target_column"))
    labelled = target.where(F.col("val").isNotNull()).select("ds", "row_id", F.col("kind").alias("tkind"),
                                                              F.col("num").alias("tnum"), F.col("val").alias("label"))
    kept = cells.join(labelled.select("ds", "row_id"), ["ds", "row_id"], "left_semi")
    return durable(kept), durable(labelled)


def _per_request(u: Uploads, results: DataFrame) -> DataFrame:
    """Attach per-audit results (keyed by ds) to every request that asked for that audit."""
    return _analyses(u).select("request_id", "ds").join(results, "ds").drop("ds")


def _findings(kept: DataFrame, labelled: DataFrame, few_groups: bool = False) -> dict[str, DataFrame]:
    """What the five checks of every audit find, each keyed by ds, and their ``summary``."""
    prof = prof_ops.profile(kept)
    complete = q.completeness(prof)
    dups = q.cell_duplicates(kept)
    rows = labelled.groupBy("ds").agg(F.count("*").alias("n"))
    features = kept.where(F.col("column_name") != F.col("target_column"))
    keys = ["ds", "position", "column_name"]
    quartiles = exact_quantiles(q.numeric_values(features), keys, [0.25, 0.5, 0.75], DEFAULT.quantile_accuracy, few_groups)
    medians = quartiles.where(F.col("prob") == 0.5).select(*keys, F.col("q").alias("median"))
    outl = q.outliers(features, rows, fences=quartile_fences(quartiles, keys, DEFAULT.iqr_multiplier))
    # Target as a number: numbers and booleans as they are, text by its rank among the labels.
    classes = labelled.select("ds", "label").distinct()
    codes = rank_codes(classes, ["ds"], "label")
    y = (labelled.join(codes, ["ds", "label"], "left")
         .select("ds", "row_id", F.when(F.col("tkind") == "categorical", F.col("code").cast("double"))
                 .otherwise(F.col("tnum")).alias("y")))
    ystats = q.target_moments(y)
    corr = q.correlations(features.join(y, ["ds", "row_id"]), ystats, medians)
    leak = q.leakage(corr)
    # A numeric target with more than 10 values is a regression target: no class balance check.
    kinds = labelled.groupBy("ds").agg(F.max("tkind").alias("tkind"), F.count_distinct("label").alias("k"))
    kinds = kinds.withColumn("classification", (F.col("tkind") == "categorical") | (F.col("k") <= DEFAULT.max_classes_numeric_target))
    counts = q.class_counts(labelled.join(kinds.where("classification").select("ds"), "ds", "left_semi").select("ds", "label"))
    imbalance = q.class_imbalance(counts)
    return {"summary": summarize(rows, complete, dups, imbalance, outl, leak), "rows": rows, "profile": prof, "completeness": complete,
            "duplicates": dups, "outliers": outl, "leakage": leak, "kinds": kinds, "class_counts": counts, "imbalance": imbalance,
            "medians": medians}


def _request_quality(kept: DataFrame, labelled: DataFrame, few_groups: bool = False) -> DataFrame:
    """The five checks per audit: ds, check_name, flagged, magnitude, issues_fired."""
    return _findings(kept, labelled, few_groups)["summary"]


def quality_summary_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality checks for every analyze request that passes validation."""
    u = Uploads.requested(spark, data_dir, "analyze")
    kept, labelled = _request_cells(u, u.typed)
    checks = _request_quality(kept, labelled, u.few_numeric_groups).select("ds", "check_name", "flagged", "magnitude")
    return _per_request(u, checks).select("request_id", "check_name", "flagged", "magnitude")


def reanalyze_cleaned_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five checks per passing analyze request, on the upload before and after cleaning."""
    u = Uploads.requested(spark, data_dir, "analyze")
    kept, labelled = _request_cells(u, u.typed)
    before = _request_quality(kept, labelled, u.few_numeric_groups)
    cleaned = u.cleaned.cells.drop("ds")
    kept2, labelled2 = _request_cells(u, cleaned)
    after = _request_quality(kept2, labelled2, u.few_numeric_groups)
    b = before.select("ds", "check_name", F.col("flagged").alias("flagged_before"),
                      F.col("magnitude").alias("magnitude_before"))
    a = after.select("ds", "check_name", F.col("flagged").alias("flagged_after"),
                     F.col("magnitude").alias("magnitude_after"))
    both = b.join(a, ["ds", "check_name"], "left")
    return _per_request(u, both).select("request_id", "check_name", "flagged_before", "magnitude_before",
                                        "flagged_after", "magnitude_after")


def _cleaning_counts(u: Uploads) -> DataFrame:
    """Rows and missing cells of every converted upload before and after cleaning."""
    before = u.cells.groupBy("upload_id").agg(F.count_if(F.col("value").isNull()).alias("missing_before"))
    after = u.cleaned.cells.groupBy("upload_id").agg(
        F.count_if(F.col("value").isNull()).alias("missing_after"),
        F.countDistinct("row_id").alias("rows_after"))
    return (u.status.where(F.col("status") == "converted").select("upload_id", F.col("data_rows").alias("rows_before"))
            .join(before, "upload_id", "left").join(after, "upload_id", "left")
            .select("upload_id", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
                    F.coalesce("missing_before", F.lit(0)).alias("missing_before"),
                    F.coalesce("missing_after", F.lit(0)).alias("missing_after")))


def write_cleaned(u: Uploads, requests: DataFrame, out: str) -> DataFrame:
    """Write the cleaned upload of each request (request_id, upload_id) under its request_id, with
    its change log, and return its counts before and after.

    A file is written in numbered parts by as many tasks as its size needs; read in the order of
    their names, they are one headed CSV.
    """
    rows = (u.cleaned.cells.groupBy("upload_id", "row_id")
            .agg(F.sort_array(F.collect_list(F.struct("position", "value"))).alias("cells"))
            .select("upload_id", "row_id", up.csv_line(F.col("cells.value")).alias("value")))
    header = (u.parsed.where(F.col("status") == "converted")
              .select("upload_id", F.lit(0).cast("long").alias("row_id"), up.csv_line(F.col("column_names")).alias("value")))
    lines = durable(header.unionByName(rows)).join(requests, "upload_id")
    (lines.repartitionByRange(folder_tasks(u.spark), "request_id", "row_id").sortWithinPartitions("request_id", "row_id")
     .select("request_id", "value").write.partitionBy("request_id").text(f"{out}/cleaned"))
    # One change-log table keyed by request_id, as most logs are a few rows.
    u.cleaned.log.withColumnRenamed("ds", "upload_id").join(requests, "upload_id").write.parquet(f"{out}/change_log")
    return requests.join(_cleaning_counts(u), "upload_id").select(
        "request_id", "upload_id", "rows_before", "rows_after", "missing_before", "missing_after")


def clean_upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the upload of every clean request, write it as CSV with its change log, and report
    rows and missing cells before and after."""
    u = Uploads.requested(spark, data_dir, "clean")
    return write_cleaned(u, durable(u.requests("clean").select("request_id", "upload_id")), new_output_dir(spark, "clean_upload_requests"))


__all__ = ["Uploads", "csv_scan", "json_records_scan", "json_split_scan", "json_columns_scan", "xlsx_scan",
           "upload_schemas", "standardize_uploads", "missing_values_per_upload", "suggest_targets_for_uploads",
           "validate_audit_requests", "quality_summary_per_upload", "reanalyze_cleaned_uploads",
           "clean_upload_requests", "write_standard_csv"]
