"""Uploaded files that hold the same kind of table, merged into one dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.session import durable, new_output_dir
from ..sources import uploads as up
from .upload_jobs import Uploads


def with_dataset(parsed: DataFrame) -> DataFrame:
    """Converted uploads with ``dataset_id``, the smallest upload_id that has the same set of
    column names, and ``dataset_columns``, the names in that upload's order.

    Case and spaces count, order and file format don't. Uploads without columns are left out.
    """
    named = (parsed.where((F.col("status") == "converted") & (F.size("column_names") > 0))
             .withColumn("same", F.sha2(F.to_json(F.sort_array("column_names")), 256)))
    # Only names are shuffled here; the files' rows stay where they are if the names fit a broadcast.
    first = named.groupBy("same").agg(F.min(F.struct("upload_id", "column_names")).alias("first"))
    return (named.join(first, "same").withColumns({"dataset_id": F.col("first.upload_id"), "dataset_columns": F.col("first.column_names")})
            .drop("same", "first"))


def dataset_columns(members: DataFrame) -> DataFrame:
    """Each dataset's columns with the type and missing cells over all of its files."""
    sizes = members.groupBy("dataset_id").agg(
        F.count("*").alias("uploads"), F.sum(F.size("rows")).cast("long").alias("rows"), F.min("dataset_columns").alias("names"))
    columns = sizes.select("dataset_id", "uploads", "rows", F.posexplode("names").alias("p", "column_name"))
    cells = (members.select("dataset_id", "column_names", F.explode("rows").alias("cells"))
             .select("dataset_id", F.explode(F.arrays_zip("column_names", "cells")).alias("cell"))
             .select("dataset_id", F.col("cell.column_names").alias("column_name"), F.col("cell.cells").alias("value")))
    evidence = up.type_evidence(F.col("value"))
    found = cells.groupBy("dataset_id", "column_name").agg(*[c.alias(name) for name, c in evidence.items()])
    counts = {name: F.coalesce(F.col(name), F.lit(0)) for name in evidence}
    return columns.join(found, ["dataset_id", "column_name"], "left").select(
        "dataset_id", (F.col("p") + 1).cast("int").alias("position"), "column_name",
        up.inferred_type(counts).alias("inferred_type"), counts["gaps"].alias("missing_count"), "uploads", "rows")


def write_datasets(members: DataFrame, out: str) -> None:
    """Write each dataset as headed CSV under ``dataset_id=<id>``, each row led by its upload's id.

    The id's column is called upload_id, or upload_id.1 and so on if the files have such a column.
    A dataset is written in numbered parts by as many tasks as its size needs; read in the order of
    their names, they are one headed CSV.
    """
    names = F.transform(F.sequence(F.lit(0), F.size("dataset_columns")),
                        lambda i: F.when(i == 0, "upload_id").otherwise(F.concat(F.lit("upload_id."), i.cast("string"))))
    free = F.array_except(names, "dataset_columns")[0]
    header = (members.where(F.col("upload_id") == F.col("dataset_id")).dropDuplicates(["dataset_id"])
              .select("dataset_id", F.lit(None).cast("long").alias("upload_id"), F.lit(-1).alias("row"),
                      up.csv_line(F.concat(F.array(free), F.col("dataset_columns"))).alias("value")))
    places = F.transform("dataset_columns", lambda name: F.array_position("column_names", name).cast("int") - 1)
    rows = (members.withColumn("places", places)
            .select("dataset_id", "upload_id", "places", F.posexplode("rows").alias("row", "cells"))
            .withColumn("ordered", F.transform("places", lambda i: F.get("cells", i)))
            .select("dataset_id", "upload_id", "row",
                    up.csv_line(F.concat(F.array(F.col("upload_id").cast("string")), F.col("ordered"))).alias("value")))
    order = ["dataset_id", "upload_id", "row"]  # nulls come first, so each header does
    (durable(header.unionByName(rows)).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("dataset_id", "value").write.partitionBy("dataset_id").text(out))


def combine_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploads with the same columns, write each dataset, and describe its columns."""
    members = with_dataset(Uploads(spark, data_dir).parsed)
    write_datasets(members, new_output_dir(spark, "combine_uploads"))
    return dataset_columns(members)
