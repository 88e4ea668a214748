"""Tests for incremental snapshot writes: monthly partitions, row-level deltas and compaction."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from chatsteward.plans import badges, maintenance, reports
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.schemas import KEYS, WORKSPACE_TABLES
from chatsteward.sources.scratch import create_literal_df
from chatsteward.sources.store import Narrow, Store
from chatsteward.sources.workspace import Workspace
from tests.messy import generate_messy_tables
from tests.row_model import RowModel
from tests.support import days_ago, to_multiset, column, write_export
from tests.test_maintenance_model import assert_published

COLUMNS = "id string, message string, createat bigint, updateat bigint"


def months(folders):
    return sorted(
        int(folder.partition("_month=")[2].partition("/")[0]) for folder in folders
    )


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory):
    """Publish two nightly deltas for the messy workspace, with an extra column added to its posts table."""
    base_dir = tmp_path_factory.mktemp("nights")
    source = write_export(base_dir / "export", **generate_messy_tables())
    posts = pq.read_table(f"{source}/posts.parquet")
    pq.write_table(
        posts.append_column("id.copy", posts["id"]), f"{source}/posts.parquet"
    )
    return (
        maintenance.maintenance_delta_publish(
            spark, source, target=str(base_dir / "store")
        ).collect(),
        base_dir,
    )


def test_nightly_runs_write_only_deltas_and_each_version_reads_as_full_snapshot(
    spark, nights
):
    (actual, base_dir), model, expected = nights, RowModel(generate_messy_tables()), []
    for night in range(2):
        before = RowModel(model.tables).tables
        after = model.one_pass(EXAMPLE_SITE.now + timedelta(days=night)).tables
        assert_published(Store(spark, str(base_dir / "store"), night + 2), model)
        for table in WORKSPACE_TABLES:
            old_rows, new_rows = (
                Counter(tuple(row.values()) for row in snapshot[table])
                for snapshot in (before, after)
            )
            change_counts = (
                old_rows.total() - new_rows.total(),
                0,
                (new_rows - old_rows).total(),
            )
            deleted, inserted, updated = (
                (old_rows.total(), new_rows.total(), 0)
                if table == "publicchannels"
                else change_counts
            )
            expected.append(
                (
                    night + 2,
                    table,
                    new_rows.total(),
                    deleted,
                    inserted,
                    updated,
                    inserted + updated,
                )
            )
    assert to_multiset(actual) == to_multiset(expected)
    for version, table, _, *change_counts in actual:
        assert len(list(base_dir.glob(f"store/{table}/v{version}-*"))) == any(
            change_counts
        )
    assert "reactions" not in KEYS and any(
        row.deleted for row in actual if row.table_name == "reactions"
    )


def test_reports_read_any_version_and_extra_columns_are_preserved(spark, nights):
    source, store_path = (str(nights[1] / name) for name in ("export", "store"))
    initial_snapshot = Workspace(spark, store_path, 1)
    assert to_multiset(initial_snapshot["posts"]) == to_multiset(
        Workspace(spark, source)["posts"]
    )
    assert to_multiset(
        reports.channel_activity(spark, initial_snapshot)
    ) == to_multiset(reports.channel_activity(spark, source))
    posts = Workspace(spark, store_path)["posts"].collect()
    assert all(post.id == post["id.copy"] for post in posts)
    weekly_post_count = sum(
        post.deleteat == 0 and (post.createat or 0) > days_ago(7) for post in posts
    )
    assert weekly_post_count in column(
        reports.active_users_and_posts(spark, store_path), "posts"
    )


def test_narrow_tables_are_written_together_to_separate_directories(spark, target):
    tables = {
        "left": ([("a", 1)], "id string, n bigint"),
        "right": ([(2,)], "m int"),
        "none": ([], "n bigint"),
    }
    Store(spark, target).commit(
        {
            name: Narrow(create_literal_df(spark, *table))
            for name, table in tables.items()
        }
    )
    assert all(
        Store(spark, target).read(name).collect() == rows
        for name, (rows, _) in tables.items()
    )
    assert {entry.name for entry in Path(target).iterdir()} == {"_versions", *tables}
