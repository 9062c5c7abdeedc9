"""Convert uploads to CSV as they arrive, each exactly once across restarts.

The uploads table is read as a file stream. Each micro-batch decodes its
files, writes their status rows and CSV folders under the batch id and a
fresh attempt id, and then records the attempt in a commit log; a replayed
batch whose commit is complete is skipped, and readers only see committed
attempts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.session import durable
from ..plans.upload_jobs import write_standard_csv
from ..sources.uploads import parse_uploads, upload_status
from .monitors import commit, committed, is_committed, stream_dir, stream_source


def converting_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, out, batch_id):
            return
        attempt = "a" + uuid.uuid4().hex
        parsed = durable(parse_uploads(batch))
        upload_status(parsed).write.parquet(f"{out}/status/batch_id={batch_id}/attempt={attempt}")
        write_standard_csv(parsed, f"{out}/csv/batch_id={batch_id}/attempt={attempt}")
        commit(spark, out, batch_id, attempt)
    return write


def streaming_upload_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every upload converted by the stream, one row per upload."""
    out = stream_dir(spark, "streaming_upload_standardize", data_dir)
    stream = stream_source(spark, data_dir, "uploads")
    q = (stream.writeStream.option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).foreachBatch(converting_writer(out)).start())
    q.awaitTermination()
    return committed(spark, out, "status").select("upload_id", "extension", "status", "columns", "data_rows")
