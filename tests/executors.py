"""Helper for simulating executor loss in the test session."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> int:
    """Clear the session's cache, delete its shuffle files, and return the number of files."""
    spark.catalog.clearCache()
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getAbsolutePath()) for local_dir in disk_manager.localDirs()
    ]
    shuffle_files = [
        path for local_dir in local_dirs for path in local_dir.rglob("shuffle_*.data")
    ]
    for path in shuffle_files:
        path.unlink(missing_ok=True)
    return len(shuffle_files)
