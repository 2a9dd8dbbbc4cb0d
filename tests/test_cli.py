"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from scholarweave import cli
from scholarweave.plans.workspace import get_checkpoint_dir
from scholarweave.sources import files
from scholarweave.sources.graph_store import GraphStore


def test_command_cleans_up_scratch_tables(spark, small_dir, tmp_path):
    scratch_glob = f"{get_checkpoint_dir(spark)}/scratch-*/*"
    paths_before = files.glob_paths(spark, scratch_glob)
    cli.main(["author_degree", small_dir, "--output", str(tmp_path / "result")])
    assert files.glob_paths(spark, scratch_glob) == paths_before
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_custom_scorer_is_loaded_by_name(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        [
            "review_custom_scorer",
            awkward_dir,
            "--score",
            "builtins:len",
            "--output",
            output,
        ]
    )
    assert all(
        len(text) == score for text, score in spark.read.parquet(output).collect()
    )


def test_graph_dump_and_restore_round_trip(spark, small, tmp_path, capsys):
    source_dir, dump_dir, target_dir = (
        str(tmp_path / name) for name in ("here", "dump", "there")
    )
    GraphStore(spark, source_dir).load_if_absent(small)
    cli.main(["dump_graph", source_dir, dump_dir])
    for _ in range(2):
        cli.main(["restore_graph", dump_dir, target_dir])
    statuses = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert statuses == ["Dumped", "Restored", "Skipped:"]
    assert GraphStore(spark, target_dir).graph().summary().first()[1:] == (16, 50)
