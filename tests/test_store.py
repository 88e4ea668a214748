from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chatsteward.sources import store as store_module
from chatsteward.sources.scratch import (
    ScratchStorage,
    create_literal_df,
    get_shared_dir,
)
from chatsteward.sources.store import Append, ReplaceDates, Store, Upsert
from tests.support import to_multiset, column, get_file_mtimes, collect_as_dict


@pytest.fixture
def rows(spark):
    return lambda **values: create_literal_df(
        spark, list(values.items()), "key string, value int"
    )


def test_multi_table_commit_is_atomic(spark, rows, target):
    Store(spark, target).commit({"left": rows(a=1), "right": rows(a=1)})
    failing_df = (
        rows(a=2)
        .repartition(1)
        .withColumn("value", F.raise_error(F.lit("lost")).cast("int"))
    )
    with pytest.raises(Exception, match="lost"):
        Store(spark, target).commit({"left": rows(a=2), "right": failing_df})
    store = Store(spark, target)
    assert (store.version, collect_as_dict(store.read("left"), "key", "value")) == (
        1,
        {"a": 1},
    )


def test_readers_have_snapshot_isolation_and_files_are_immutable(spark, rows, target):
    Store(spark, target).commit({"table": rows(a=1), "other": rows(z=0)}, note="first")
    reader = Store(spark, target)
    mtimes_before = get_file_mtimes(target)
    Store(spark, target).commit({"table": rows(b=2)})
    latest_store = Store(spark, target)
    assert (
        column(reader.read("table"), "key"),
        column(latest_store.read("table"), "key"),
    ) == (["a"], ["b"])
    assert (column(latest_store.read("other"), "key"), latest_store.notes) == (
        ["z"],
        {"note": "first"},
    )
    assert mtimes_before.items() <= get_file_mtimes(target).items()


def test_conflicting_commit_is_rejected(spark, rows, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.commit({"table": rows(a=1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({"table": rows(b=2)})
    assert column(Store(spark, target).read("table"), "key") == ["a"]


def test_store_opens_latest_version(spark, target):
    store = Store(spark, target)
    for version in range(1, 20):
        store.commit({}, version=version)
        assert Store(spark, target).notes == {"version": version}


def test_appends_accumulate_while_manifests_stay_small(
    spark, rows, target, monkeypatch
):
    monkeypatch.setattr(store_module, "APPEND_FOLDERS_MERGED", 2)
    for _ in range(6):
        Store(spark, target).commit({"table": Append(rows(a=1))})
    assert to_multiset(Store(spark, target).read("table")) == {("a", 1): 6}
    assert (
        max(
            manifest.read_text().count('"folder"')
            for manifest in Path(target, "_versions").glob("*.json")
        )
        == 2
    )
    assert len(Store(spark, target).folders("table")) == 2


def test_append_compaction_preserves_date_partitions(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "APPEND_FOLDERS_MERGED", 2)
    store = Store(spark, target)
    records = [(date(2025, 3, 1), "a"), (date(2025, 3, 2), "b"), (None, "c")]
    for batch in (records, records[:1], []):
        store.commit(
            {
                "table": Append(
                    create_literal_df(spark, batch, "day date, value string"), "day"
                )
            }
        )
    assert to_multiset(store.read("table")) == to_multiset([*records, records[0]])
    assert len(list(Path(store.folders("table")[0]).glob("day=*"))) == 3


def test_append_to_upserted_table_is_rejected(spark, rows, target):
    store = Store(spark, target)
    store.commit({"table": Upsert(rows(a=1), ["key"])})
    with pytest.raises(ValueError, match="Append cannot continue"):
        store.commit({"table": Append(rows(a=2))})


def test_upserts_and_deletes_survive_compaction(spark, rows, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 4)
    store, expected = Store(spark, target), {}
    batches = [
        (dict(a=1, b=1, c=1), "x"),
        (dict(a=2, d=2), "b"),
        (dict(b=3), "d"),
        (dict(a=4), "c"),
        ({}, "a"),
    ]
    for upserts, deleted_key in batches:
        store.commit(
            {
                "table": Upsert(
                    rows(**upserts), ["key"], removed=rows(**{deleted_key: 0})
                )
            }
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != deleted_key
        }
        assert collect_as_dict(store.read("table"), "key", "value") == expected
    assert len(store.folders("table")) == 2


def test_date_range_overwrite_preserves_other_dates(spark, target):
    store, expected = Store(spark, target), {}
    for run, (start, end, days) in enumerate(
        [(1, 9, range(1, 10)), (4, 6, [5]), (8, 12, [8, 12, 20]), (1, 4, [])]
    ):
        batch_df = create_literal_df(
            spark, [(date(2025, 1, day), run) for day in days], "day date, run int"
        )
        store.commit(
            {
                "table": ReplaceDates(
                    batch_df, "day", date(2025, 1, start), date(2025, 1, end)
                )
            }
        )
        expected = {
            day: previous_run
            for day, previous_run in expected.items()
            if not start <= day.day <= end
        }
        expected |= {date(2025, 1, day): run for day in days if day <= end}
        assert collect_as_dict(store.read("table"), "day", "run") == expected


def test_scratch_deletes_unused_tables(spark, rows):
    with ScratchStorage(spark) as scratch:
        old_df = scratch.save(rows(a=1))
        new_df = scratch.save(old_df)
        scratch.keep_only([new_df])
        assert [
            Path(urlparse(df.inputFiles()[0]).path).exists() for df in (old_df, new_df)
        ] == [False, True]


def test_scratch_uses_shared_dir_and_cleans_up_only_its_own_files(spark, rows):
    other_df = ScratchStorage(spark).save(rows(a=1))
    with ScratchStorage(spark) as scratch:
        scratch_file = Path(urlparse(scratch.save(rows(b=2)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert not scratch_file.exists()
    assert other_df.count() == 1


def test_scratch_falls_back_to_warehouse_without_checkpoint_dir(
    spark, rows, tmp_path, monkeypatch
):
    overrides = {
        "spark.checkpoint.dir": None,
        "spark.sql.warehouse.dir": tmp_path.as_uri(),
    }
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key, original_get(key, *default)),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    saved_df = ScratchStorage(spark).save(rows(a=1))
    assert saved_df.count() == 1 and Path(
        urlparse(saved_df.inputFiles()[0]).path
    ).is_relative_to(tmp_path)


def test_cluster_requires_shared_dir(spark, monkeypatch):
    overrides = {"spark.sql.warehouse.dir": "file:/home/ann/spark-warehouse"}
    monkeypatch.setattr(spark.conf, "get", overrides.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_dir(spark).startswith("file:/home/ann")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
