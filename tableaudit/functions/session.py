"""Where jobs keep durable intermediate tables and their written results.

Both live under the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``tableaudit.output.dir`` for results), so a lost executor never takes a
result with it.
"""

from __future__ import annotations

import atexit
import os
import shutil
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "tableaudit.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    In local mode a missing setting is filled with a fresh folder under the
    system temporary directory (one machine is the whole cluster then); on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        import tempfile
        conf = tempfile.mkdtemp(prefix="tableaudit-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder that receives written results (cleaned tables, logs, ledgers).

    It must be the same for every session on the cluster, so that a restarted
    job finds its ledger: ``tableaudit.output.dir`` when set, else a folder
    beside the configured checkpoint root.
    """
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/") + "/tableaudit-results"
    return checkpoint_root(spark).rstrip("/") + "/results"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


# Intermediate tables of this process live under one run folder, removed when
# the process ends; results (cleaned tables, logs, ledgers) live elsewhere.
_RUN = uuid.uuid4().hex
_RUN_FOLDERS: set[str] = set()


def _remove_run_folders() -> None:
    for folder in list(_RUN_FOLDERS):
        path = folder[len("file:"):] if folder.startswith("file:") else folder
        if "://" not in path and os.path.isdir(path):
            shutil.rmtree(path, ignore_errors=True)


atexit.register(_remove_run_folders)


def _run_folder(spark: SparkSession) -> str:
    folder = f"{checkpoint_root(spark).rstrip('/')}/tableaudit-run-{_RUN}"
    _RUN_FOLDERS.add(folder)
    return folder


def durable(df: DataFrame) -> DataFrame:
    """Save a reused intermediate table as Parquet in the shared checkpoint folder
    and continue from the saved copy.

    This cuts lineage: later stages, and tasks retried after a lost executor,
    read exactly the same rows from shared storage instead of recomputing
    them. Parquet keeps the write fast and lets later reads prune columns.
    The read takes the known schema instead of inferring it from the footers
    of every written file.
    """
    spark = df.sparkSession
    path = f"{_run_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Results of steps that do not need each other, run at the same time.

    Small Spark jobs leave most of a cluster idle, so several of them take hardly longer than one.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def folder_tasks(spark: SparkSession) -> int:
    """Tasks to deal rows to before writing a folder for each of many keys. Given a number, Spark does
    not merge small partitions; many folders of little data would else be written by one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held(df: DataFrame) -> DataFrame:
    """A small result, bounded by a table's schema, kept in the session: reading it again runs no job
    over the data. Sent as Arrow, it needs no tasks of its own to be read."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def local_path(path: str) -> str:
    """Strip a file: scheme so Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
