"""Tests for the CLI, job catalog and shared directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from quoteloom.catalog import JOBS
from quoteloom.cli import main
from quoteloom.session import (
    SHARED_DIR_SETTING,
    materialize,
    get_shared_dir,
    new_work_dir,
)
from quoteloom.sinks.database import SETTING_PREFIX, Database
from quoteloom.sources.datasets import read_table, table_path
from quoteloom.sources.responses import land_responses
from quoteloom.sql import load_statement, statement_files
from quoteloom.streaming.launch import STREAM_JOBS, StreamSettings, launch
from quoteloom.streaming.loaders.current_market import CurrentMarketLoader
from tests.comparison import assert_same_rows, connect_duckdb, to_tuples


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_guide_has_section_for_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^### `(\w+)`", guide, re.MULTILINE) == list(JOBS)


def test_loader_consumes_topic_written_by_producer(
    spark, awkward_dir, tmp_path, target, eager_upkeep
):
    landing_dir = str(tmp_path / "landing")
    topic_dir = str(tmp_path / "topic")
    land_responses(read_table(spark, awkward_dir, "api_responses"), landing_dir)
    main(
        [
            "stream",
            "publish-snapshots",
            "--source",
            landing_dir,
            "--target",
            f"{target}-producer",
            "--publish-to",
            topic_dir,
        ]
    )
    initial_state_path = table_path(awkward_dir, "market_state")
    main(
        [
            "stream",
            "current-market",
            "--source",
            topic_dir,
            "--target",
            target,
            "--initial",
            initial_state_path,
        ]
    )
    expected = connect_duckdb(awkward_dir).sql(
        f"SELECT id, current_price FROM ({load_statement('scheduled_market_refresh')})"
    )
    assert_same_rows(
        CurrentMarketLoader(spark, target).state.read().select("id", "current_price"),
        expected.fetchall(),
    )


def test_missing_source_path_raises(spark, tmp_path, target):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(
            [
                "stream",
                "current-market",
                "--source",
                str(tmp_path / "missing"),
                "--target",
                target,
            ]
        )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_every_streaming_job_starts_from_settings_with_empty_source(
    spark, tmp_path, target, name
):
    session = spark.newSession()
    session.conf.set(f"{SETTING_PREFIX}url", Database.embedded(spark).url)
    (tmp_path / "source").mkdir()
    launch(
        name,
        StreamSettings(session, str(tmp_path / "source"), target, jdbc_table="quotes"),
    )
    assert list(Path(target).rglob("checkpoint/metadata"))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - statement_files().keys()))
def test_jobs_without_sql_statement_accept_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == (
        2 if name == "monitor_running_loaders" else 0
    )


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get(SHARED_DIR_SETTING))
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")


def test_replay_cleans_up_work_dir(spark, awkward_dir):
    work_root = Path(spark.conf.get(SHARED_DIR_SETTING), "quoteloom")
    before = set(work_root.glob("replay-*"))
    assert JOBS["overwrite_sink"](spark, awkward_dir).count() > 0
    assert set(work_root.glob("replay-*")) == before


def test_materialize_writes_checkpoint_files_to_shared_dir(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get(SHARED_DIR_SETTING)).glob("*/rdd-*/part-*"))

    before = list_checkpoint_files()
    df = materialize(spark.range(10, numPartitions=2))
    assert len(list_checkpoint_files() - before) == 2 and df.count() == 10


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir_setting(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        get_shared_dir(session)
