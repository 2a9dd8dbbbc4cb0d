"""Intermediate tables in the folder that ``spark.checkpoint.dir`` names.

Results that are used more than once are written there and read back. That cuts their lineage,
survives the loss of any executor, and tells Spark their true size when it chooses a join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from scholarweave.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: dict[str, files.ScratchDirectory] = {}
_short_lived_folder: ContextVar[files.ScratchDirectory | None] = ContextVar(
    "folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initializing it if needed.

    Only a local session may omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        if not current_dir.startswith(files.qualify_path(spark, configured_dir) + "/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        tmpdir = files.ScratchDirectory(
            spark, Path(tempfile.gettempdir()).as_uri(), "scholarweave"
        )
        sc.setCheckpointDir(tmpdir.location)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory.

    It lasts until the application ends, or until the enclosing ``short_lived_tables`` block exits.
    """
    scratch_dir = _short_lived_folder.get()
    if scratch_dir is None:
        base_dir = get_checkpoint_dir(spark)
        if base_dir not in _scratch_folders:
            _scratch_folders[base_dir] = files.ScratchDirectory(
                spark, base_dir, "scratch"
            )
        scratch_dir = _scratch_folders[base_dir]
    return f"{scratch_dir.location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, as long-running streams require."""
    scratch_dir = files.ScratchDirectory(spark, get_checkpoint_dir(spark), "scratch")
    token = _short_lived_folder.set(scratch_dir)
    try:
        yield
    finally:
        _short_lived_folder.reset(token)
        scratch_dir.discard()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each table or checkpoint as soon as it is written.

    Otherwise they remain until garbage collection runs on the driver.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and observe one aggregate during the write (row count by default)."""
    observation = Observation()
    measure = count("*") if measure is None else measure
    table = materialize(rows.observe(observation, measure.alias("value")))
    return table, observation.get["value"]
