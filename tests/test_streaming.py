"""Tests that streaming results are independent of arrival order, batching, restarts and crashes."""

import random
import shutil
from pathlib import Path

import pytest

from chatsteward.definitions import list_defined_jobs, load_sql_definition
from chatsteward.sources.store import Store
from chatsteward.streaming import aggregates, intake
from chatsteward.streaming.runner import Pace
from tests.messy import generate_messy_tables
from tests.support import assert_matches_sql, column, job, write_table

STREAMING_TABLES = ("posts", "reactions", "sessions")


@pytest.fixture
def inbox(messy, tmp_path) -> Path:
    """Copy the messy workspace's static tables and create empty directories for the streaming tables."""
    input_dir = tmp_path / "inbox"
    shutil.copytree(
        messy,
        input_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in STREAMING_TABLES],
    )
    for table in STREAMING_TABLES:
        (input_dir / f"{table}.parquet").mkdir()
    return input_dir


@pytest.mark.parametrize(
    "name", [name for name in list_defined_jobs() if name.startswith("stream_")]
)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, messy, inbox, target, monkeypatch, name
):
    tables = generate_messy_tables()
    original_commit = Store.commit
    shuffled = {
        table: random.Random(3).sample(tables[table], len(tables[table]))
        for table in STREAMING_TABLES
    }

    def write_batch(batch_index: int) -> None:
        for table, rows in shuffled.items():
            write_table(
                inbox / f"{table}.parquet/{batch_index}.parquet",
                table,
                rows[batch_index::3],
            )

    def run_stream():
        return job(name)(spark, str(inbox), target=target, pace=Pace(files_per_batch=1))

    write_batch(0)
    run_stream()
    for batch_index, crash_after_commit in ((1, False), (2, True)):

        def failing_commit(store, *args, **notes):
            if crash_after_commit:
                original_commit(store, *args, **notes)
            raise ConnectionError("crash")

        write_batch(batch_index)
        with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
            patch.setattr(Store, "commit", failing_commit)
            run_stream()
    assert_matches_sql(run_stream(), messy, load_sql_definition(name))


def test_micro_batch_writes_only_changed_keys(spark, inbox, target):
    for batch_index, channels in enumerate(["abc", "b"]):
        posts = [
            dict(id=f"{channel}{batch_index}", channelid=channel)
            for channel in channels
        ]
        write_table(inbox / f"posts.parquet/{batch_index}.parquet", "posts", posts)
        counters_df = aggregates.stream_channel_counters(spark, str(inbox), target)
    assert column(counters_df, "totalmsgcount") == [1, 1, 2]
    assert column(
        spark.read.parquet(Store(spark, target).folders("channel_counters")[-1]),
        "channelid",
    ) == ["b"]


def test_streams_start_with_empty_input(spark, inbox):
    assert aggregates.stream_thread_summaries(spark, str(inbox)).isEmpty()
    assert intake.stream_post_ingestion(spark, str(inbox)).isEmpty()
    assert aggregates.stream_user_presence(spark, str(inbox)).count() == len(
        generate_messy_tables()["users"]
    )
