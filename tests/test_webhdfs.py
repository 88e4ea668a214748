import io
import json
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import parse_qsl, unquote, urlsplit

import pytest

from chatsteward.sources.listing import build_file_inventory
from chatsteward.sources.scratch import ScratchStorage
from chatsteward.sources.webhdfs import make_directory_reader
from tests.support import to_multiset

ROOT = "swebhdfs://namenode.example:9871/chat%20files/?user.name=steward"
FLAT_DIRECTORY = {f"{n:05} a+b&c=%ü": n for n in range(2500)}
# Maps each directory to its children's sizes (None for a subdirectory). `gone` is deleted before it is read.
DIRECTORY_TREE = {
    "": {"users": None, "a?#%41": None, "gone": None, ".hidden": 0},
    "users": FLAT_DIRECTORY,
    "a?#%41": {"empty": None, "_big": 1 << 40},
    "a?#%41/empty": {},
}


def make_fake_namenode(requests: list):
    """Return a URL opener that simulates a NameNode serving `DIRECTORY_TREE` in pages of 100 entries."""
    tree = DIRECTORY_TREE

    def open_url(url: str):
        requests.append(url)
        parsed_url = urlsplit(url)
        params = dict(parse_qsl(parsed_url.query))
        assert (parsed_url.scheme, params["op"], params["user.name"]) == (
            "https",
            "LISTSTATUS_BATCH",
            "steward",
        )
        path = (
            unquote(parsed_url.path)
            .removeprefix("/webhdfs/v1/chat files")
            .removeprefix("/")
        )
        if path not in tree:
            raise HTTPError(
                url, 403 if path == "locked" else 404, "refused", None, None
            )
        remaining = sorted(
            name for name in tree[path] if name > params.get("startAfter", "")
        )
        page = [
            {
                "pathSuffix": name,
                "type": "DIRECTORY" if size is None else "FILE",
                "length": size or 0,
            }
            for name, size in ((name, tree[path][name]) for name in remaining[:100])
        ]
        listing = {
            "partialListing": {"FileStatuses": {"FileStatus": page}},
            "remainingEntries": len(remaining[100:]),
        }
        return io.BytesIO(json.dumps({"DirectoryListing": listing}).encode())

    return open_url


def test_file_inventory_includes_all_entries(spark):
    expected = [
        (f"{path}/{name}".lstrip("/"), size is None, size)
        for path, children in DIRECTORY_TREE.items()
        for name, size in children.items()
    ]
    assert to_multiset(
        build_file_inventory(ROOT, ScratchStorage(spark), make_fake_namenode([]))
    ) == to_multiset(expected)


def test_pages_are_fetched_lazily():
    requests = []
    children = make_directory_reader(ROOT, make_fake_namenode(requests))("users")
    assert (len(list(islice(children, 150))), len(requests)) == (150, 2)
    assert (len(list(children)), len(requests)) == (len(FLAT_DIRECTORY) - 150, 25)


@pytest.mark.parametrize(
    ("root", "path"),
    [(ROOT, "locked"), (ROOT.replace("chat%20files", "elsewhere"), "")],
)
def test_unreadable_directory_or_missing_root_raises(root, path):
    with pytest.raises(HTTPError):
        list(make_directory_reader(root, make_fake_namenode([]))(path))
