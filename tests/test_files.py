import bisect
import hashlib
import logging
import os
from dataclasses import replace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from chatsteward.plans import files
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.buckets import build_bucket_inventory
from chatsteward.sources.scratch import ScratchStorage
from chatsteward.sources.store import Store
from tests.support import to_multiset, column, get_file_mtimes


def listing(*paths: str) -> list[dict]:
    return [dict(path=path.rstrip("/"), is_dir=path.endswith("/")) for path in paths]


def test_manifest_lists_files_then_directories_deepest_first(
    spark, export, target, caplog
):
    source = export(
        storefiles=listing(
            "a/",
            "a/b/",
            "a/b/x",
            "c/",
            "c/.keep",
            "brand/",
            "brand/a",
            "brand/old/",
            "plugins/b",
            "branding/c",
        ),
        fileinfo=[dict(id="kept", path="c/.keep"), dict(id="other case", path="A/b/x")],
    )
    caplog.set_level(logging.INFO, "chatsteward")
    files.file_store_cleanup_run(spark, source, target=target)
    manifest = [
        row.path for row in Store(spark, target).read("removal_manifest").collect()
    ]
    assert manifest == ["a/b/x", "branding/c", "a/b", "brand/old", "a"]
    assert "3 files are referenced, 5 stored and 2 removable" in caplog.text


def test_dry_run_lists_removable_files_without_writing_manifest(spark, bare, target):
    removable_df = files.file_store_cleanup_run(
        spark, bare, replace(EXAMPLE_SITE, dry_run=True), target
    )
    assert (removable_df.count(), get_file_mtimes(target)) == (3, {})


def test_rejects_listing_with_only_two_distinct_files(spark, export, target):
    with pytest.raises(files.IncompleteListingError):
        files.file_store_cleanup_run(
            spark, export(storefiles=listing("a", "b", "b", "c/")), target=target
        )
    assert get_file_mtimes(target) == {}


@pytest.mark.parametrize("as_uri", [False, True])
def test_lists_all_entries_without_following_symlinks(spark, tmp_path, target, as_uri):
    root = tmp_path / "file store"
    (root / "deep/er/still/empty").mkdir(parents=True)
    contents = {
        ".hidden": b"x",
        "_empty": b"",
        "deep/100% ü[1]*.txt": b"abc",
        "deep/er/.a.crc": b"12",
    }
    for name, content in contents.items():
        (root / name).write_bytes(content)
    (root / "deep/loop").symlink_to("..")
    listing_df = files.list_file_store(
        spark, root.as_uri() if as_uri else str(root), target
    )
    expected = [(name, False, len(content)) for name, content in contents.items()] + [
        ("deep/loop", False, 2)
    ]
    expected += [
        (name, True, None)
        for name in ("deep", "deep/er", "deep/er/still", "deep/er/still/empty")
    ]
    assert (
        to_multiset(listing_df)
        == to_multiset(Store(spark, target).read("storefiles"))
        == to_multiset(expected)
    )


def test_lists_store_via_arrow_filesystem(spark, tmp_path):
    (tmp_path / "a/empty").mkdir(parents=True)
    (tmp_path / "a/.b").write_bytes(b"abc")
    listing_df = files.list_file_store(spark, f"local://{tmp_path}")
    assert to_multiset(listing_df) == to_multiset(
        [("a", True, None), ("a/empty", True, None), ("a/.b", False, 3)]
    )


def test_large_flat_bucket_prefix_is_paginated_across_tasks(spark):
    flat_paths = [f"users/{hashlib.md5(bytes(n)).hexdigest()}" for n in range(20_000)]
    file_paths = [
        *flat_paths,
        "top",
        "a/b/.c",
        "users/~ü😀",
        "users0",
        "z/\U0010ffff/\U0010ffff",
    ]
    keys = sorted(
        [
            "other/x",
            "store-2/y",
            "store/",
            "store/a/empty/",
            *(f"store/{path}" for path in file_paths),
        ]
    )

    class FakeS3Client:
        """Fake S3 client that serves paginated listings from an in-memory list of keys."""

        def list_objects_v2(self, **request):
            start_after = max(
                request.get("ContinuationToken") or request["StartAfter"],
                request["Prefix"],
            )
            next_keys = [
                key
                for key in keys[bisect.bisect(keys, start_after) :][:101]
                if key.startswith(request["Prefix"])
            ]
            page = {"IsTruncated": len(next_keys) > 100} | {
                "NextContinuationToken": key for key in next_keys[:100]
            }
            return page | (
                {"Contents": [{"Key": key, "Size": 7} for key in next_keys[:100]]}
                if next_keys
                else {}
            )

    listing_df = build_bucket_inventory(
        "bucket", "store", FakeS3Client, ScratchStorage(spark), pages_per_range=3
    )
    directories = [
        (path, True, None)
        for path in ("users", "a", "a/b", "a/empty", "z", "z/\U0010ffff")
    ]
    assert to_multiset(listing_df) == to_multiset(
        [*directories, *((path, False, 7) for path in file_paths)]
    )
    assert (
        max(
            pq.read_metadata(urlparse(file).path).num_rows
            for file in listing_df.inputFiles()
        )
        < len(flat_paths) / 10
    )


def test_empty_store_returns_empty_listing(spark, tmp_path):
    assert column(files.list_file_store(spark, str(tmp_path)), "path") == []


def test_listing_fails_on_missing_root(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        files.list_file_store(spark, str(tmp_path / "unmounted"))


def test_listing_fails_on_unreadable_directory(spark, tmp_path, target):
    # The superuser bypasses permission checks, so exceed the OS path length limit to force an error for any user.
    root = tmp_path.joinpath(*["d" * 200] * 19)
    root.mkdir(parents=True)
    parent_fd = os.open(root, os.O_RDONLY)
    os.mkdir("x" * 255, dir_fd=parent_fd)
    os.close(parent_fd)
    with pytest.raises(Exception, match="OSError"):
        files.list_file_store(spark, str(root), target)
    assert get_file_mtimes(target) == {}
