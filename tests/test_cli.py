"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import cli
from shoptrail.cli import main
from shoptrail.jobs import discover_jobs
from tests.support.compare import assert_matches_definition
from tests.support.results import EXAMPLE_LOG, EXAMPLE_USERS
from tests.support.shop import task


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in discover_jobs() if name not in help_text] == []


@pytest.mark.usefixtures("spark")
def test_runs_task_by_id(shop, output, capsys):
    source = shop(
        log=EXAMPLE_LOG, users=EXAMPLE_USERS, tasks=[task(1), task(2, sex=["female"])]
    )
    main(["run_task", source, "--task-id", "2", "--output", output])
    assert " 1,2|" in capsys.readouterr().out


def test_streaming_job_accepts_options_and_saves_result(spark, shop, output):
    source = shop(log=EXAMPLE_LOG)
    main(
        [
            "stream_session_rollup",
            source,
            "--output",
            output,
            "--files-per-batch",
            "1",
            "--save",
            f"{output}/saved",
        ]
    )
    assert_matches_definition(
        spark.read.parquet(f"{output}/saved"), source, "session_rollup"
    )


@pytest.mark.usefixtures("spark")
def test_unknown_task_exits_with_error_message(shop, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["top_categories", shop(), "--task-id", "404"])
    assert "Task 404 does not exist" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "source", "catalog"),
    [
        ("run_task", "catalog:shop", "hive"),
        ("run_task", "/shop", None),
        ("publish_log_to_catalog", "/shop", "hive"),
    ],
)
def test_hive_metastore_is_enabled_only_for_catalog_jobs(
    monkeypatch, job, source, catalog
):
    def exit_with_settings(_, settings):
        raise SystemExit(settings)

    monkeypatch.setattr(cli, "open_session", exit_with_settings)
    with pytest.raises(SystemExit) as exc_info:
        main([job, source, "--task-id", "1"])
    assert exc_info.value.code.get("spark.sql.catalogImplementation") == catalog


def test_task_reads_catalog_tables_published_by_another_process(shop, tmp_path):
    # Both processes use Spark's embedded metastore in their shared working directory.
    submit_args = "--master local[2] -c spark.ui.enabled=false -c spark.sql.shuffle.partitions=2 pyspark-shell"
    env = os.environ | {
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": submit_args,
    }
    source = shop(log=EXAMPLE_LOG, users=EXAMPLE_USERS)
    for cli_args in (
        ["publish_log_to_catalog", source, "--database", "shop"],
        ["top_categories", "catalog:shop", "--save", "saved"],
    ):
        command = [sys.executable, "-m", "shoptrail", *cli_args]
        subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    assert_matches_definition(
        pq.read_table(tmp_path / "saved"), source, "top_categories"
    )
