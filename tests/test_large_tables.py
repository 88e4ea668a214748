"""Test that the large-table code paths shuffle and write only affected rows and produce the same results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatsteward.maintenance.phases import get_rules_by_name
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.operators import sieve
from chatsteward.operators.diff import find_changed_rows
from chatsteward.plans.maintenance import maintenance_fixed_point, maintenance_resume
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.scratch import ScratchStorage, create_literal_df
from chatsteward.sources.store import Store, Upsert
from chatsteward.sources.versions import get_row_retention
from chatsteward.sources.workspace import Workspace
from tests.messy import generate_messy_tables
from tests.row_model import RowModel
from tests.support import NOW, PLACEHOLDER, to_multiset, moved_rows, collect_as_dict
from tests.test_maintenance_jobs import TABLES
from tests.test_maintenance_model import assert_published, run_until_convergence

N_FILLER_POSTS = 5000
FILLER_POSTS = [dict(id=f"quiet {n}") for n in range(N_FILLER_POSTS)]


@pytest.fixture
def mostly_quiet(export) -> str:
    return export(**TABLES | dict(posts=[*TABLES["posts"], *FILLER_POSTS]))


@pytest.mark.parametrize(
    ("most_words", "most_others"), [(1 << 21, 2_000), (64, 60_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = spark.range(90_000).selectExpr(
        "id", "nullif(string(id), '0') AS a", "nullif(id % 7, 0) AS b"
    )
    filtered_df = df.filter(
        sieve.Sieve.of(df.filter("id % 3 = 0").drop("id")).passes("a", "b")
    )
    assert (
        filtered_df.filter("id % 3 = 0").count() == 30_000
        and filtered_df.filter("id % 3 > 0").count() <= most_others
    )
    assert (
        df.filter(~sieve.Sieve.of(df.select("a").limit(0)).passes("a")).count()
        == 90_000
    )


def test_rules_do_not_shuffle_or_rewrite_unaffected_posts(
    spark, mostly_quiet, as_if_large
):
    with ScratchStorage(spark) as scratch, moved_rows(spark) as metrics:
        run = MaintenanceRun(
            Workspace(spark, mostly_quiet), EXAMPLE_SITE, scratch, slim_posts=True
        )
        affected_df = (
            run.apply(get_rules_by_name(["P4", "O4", "O5"])).settle().touched("posts")
        )
        assert collect_as_dict(affected_df, "id", "message") == {
            "inherited": "kept word for word",
            "reply": "hello",
        }
    assert (
        metrics["shuffled"] < N_FILLER_POSTS / 4
        and metrics["written"] < 1.25 * N_FILLER_POSTS
    )


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, target, as_if_large):
    def make_posts(start, end, message):
        return spark.range(start, end).selectExpr(
            "nullif(string(id), '0') AS id", f"'{message}' AS message"
        )

    store = Store(spark, target)
    store.commit({"posts": make_posts(0, N_FILLER_POSTS, "old")})
    store.commit(
        {"posts": Upsert(make_posts(0, 20, "edited"), ["id"], make_posts(20, 30, ""))}
    )
    store.commit(
        {"posts": Upsert(make_posts(10, 25, "final"), ["id"], make_posts(1, 5, ""))}
    )
    with moved_rows(spark) as metrics:
        actual = to_multiset(store.read("posts"))
    expected_spans = [
        (0, 1, "edited"),
        (5, 10, "edited"),
        (10, 25, "final"),
        (30, N_FILLER_POSTS, "old"),
    ]
    assert actual == to_multiset(
        row for span in expected_spans for row in make_posts(*span).collect()
    )
    assert metrics["shuffled"] < N_FILLER_POSTS / 4


def test_large_table_is_materialized_between_passes_without_extra_columns(
    spark, mostly_quiet, as_if_large
):
    with ScratchStorage(spark) as scratch:
        run = MaintenanceRun(
            Workspace(spark, mostly_quiet), EXAMPLE_SITE, scratch, slim_posts=True
        )
        run.apply(get_rules_by_name(["D1", "D3", "D5"])).end_pass()
        for df in run.marked(run.changed_tables).values():
            assert pq.read_schema(df.inputFiles()[0]).names == df.columns


@pytest.mark.thorough
def test_large_table_fixed_point_matches_reference_model(
    spark, messy, target, as_if_large
):
    model = RowModel(generate_messy_tables())
    assert to_multiset(
        maintenance_fixed_point(spark, messy, target=target)
    ) == to_multiset(run_until_convergence(model))
    assert_published(Store(spark, target), model)


def test_rebuilding_posts_table_does_not_shuffle_unchanged_posts(
    spark, mostly_quiet, as_if_large
):
    with ScratchStorage(spark) as scratch:
        run = MaintenanceRun(
            Workspace(spark, mostly_quiet), EXAMPLE_SITE, scratch, slim_posts=True
        )
        run.apply(get_rules_by_name(["P4", "O5"])).settle()
        with moved_rows(spark) as metrics:
            authors = collect_as_dict(run.table("posts"), "id", "userid")
    unchanged_ids = ["notice", "reply to reply", *(post["id"] for post in FILLER_POSTS)]
    assert authors == {"inherited": PLACEHOLDER} | dict.fromkeys(unchanged_ids, "ann")
    assert metrics["shuffled"] < N_FILLER_POSTS / 4


def test_row_retention_scans_each_folder_once(spark, target):
    def make_posts(start, end):
        return spark.range(start, end).selectExpr("string(id) AS id")

    def get_retention_counts(*retained_versions):
        folders = {
            folder
            for version in retained_versions
            for folder in Store(spark, target, version).folders("posts")
        }
        retained_paths = [
            ("posts", folder.removeprefix(f"{target}/")) for folder in folders
        ]
        retention_df = get_row_retention(
            store,
            create_literal_df(spark, retained_paths, "table_name string, path string"),
            ["posts"],
        )
        return to_multiset(retention_df.select("last_version", "still_stored"))

    store = Store(spark, target)
    for start in (0, 10, 30):
        store.commit({"posts": make_posts(start, 100)})
    with moved_rows(spark) as metrics:
        assert get_retention_counts(2, 3) == {
            (1, False): 10,
            (2, True): 20,
            (3, True): 70,
        }
    assert metrics["read"] == 100 + 90 + 70
    store.commit({"posts": Upsert(make_posts(100, 101), ["id"], make_posts(30, 35))})
    assert get_retention_counts(4) == {
        (1, False): 10,
        (2, False): 20,
        (3, True): 5,
        (4, True): 66,
    }


def test_resumed_run_checkpoints_unchanged_posts_once(
    spark, mostly_quiet, target, as_if_large, monkeypatch
):
    monkeypatch.setattr(MaintenanceRun, "is_large", lambda run, table: table == "posts")
    posts_df = maintenance_resume(spark, mostly_quiet, target=target).select(
        "id", "userid", "deleteat"
    )
    unchanged_rows = [
        (post_id, "ann", 0)
        for post_id in ("reply to reply", *(post["id"] for post in FILLER_POSTS))
    ]
    assert to_multiset(posts_df) == to_multiset(
        [("inherited", PLACEHOLDER, 0), ("notice", "ann", NOW), *unchanged_rows]
    )
    n_checkpointed_rows = sum(
        pq.read_metadata(file).num_rows
        for file in Path(target, "_runs").rglob("*.parquet")
    )
    assert N_FILLER_POSTS < n_checkpointed_rows < 1.1 * N_FILLER_POSTS


def test_diff_compares_columns_only_for_changed_rows(spark, as_if_large):
    common_rows = [
        *((post["id"], "x", "y", 1) for post in FILLER_POSTS),
        (None, "", "", 0),
        *[("twice", "", "", 0)] * 2,
    ]
    common_rows += [("unlike twins", "", "", 1), ("unlike twins", "", "", 2)]
    old_rows = [
        ("moved null", None, "x", 1),
        ("moved comma", "x,1,", "", 1),
        ("emptied", None, "", 1),
        ("gone", "", "", 1),
    ]
    new_rows = [
        ("moved null", "x", None, 1),
        ("moved comma", "x", ",0,", 1),
        ("emptied", "", "", 1),
        ("added", "", "", 1),
    ]
    versions = [
        create_literal_df(
            spark, common_rows + rows, "id string, a string, b string, n bigint"
        )
        for rows in (old_rows, new_rows)
    ]
    diff_df = find_changed_rows(*versions)
    with moved_rows(spark) as metrics:
        actual = to_multiset(diff_df)
    updates = [
        ("moved null", "a,b"),
        ("moved comma", "a,b"),
        ("emptied", "a"),
        *[("unlike twins", "n")] * 2,
    ]
    deletes_and_inserts = [
        ("gone", "deleted", ""),
        (None, "deleted", ""),
        ("added", "inserted", ""),
        (None, "inserted", ""),
    ]
    assert actual == to_multiset(
        [*((key, "updated", columns) for key, columns in updates), *deletes_and_inserts]
    )
    assert metrics["shuffled"] < N_FILLER_POSTS / 4
