"""Paginated directory listing for a file store in HDFS, using the NameNode's WebHDFS API."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from http import HTTPStatus
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import parse_qsl, quote, unquote, urlencode, urlsplit
from urllib.request import urlopen

PROTOCOLS = {"webhdfs": "http", "swebhdfs": "https"}
DEFAULT_OPENER = partial(urlopen, timeout=120)

Opener = Callable[[str], BinaryIO]
# (name, is_dir, size). The size is None for directories.
DirectoryEntry = tuple[str, bool, int | None]


def make_directory_reader(
    root: str, open_url: Opener
) -> Callable[[str], Iterator[DirectoryEntry]]:
    """Return a function that lazily lists a directory under `root`. As a closure, it runs without this package.

    Query parameters of `root`, such as `user.name` or `delegation`, are sent with every request. A directory deleted
    after its parent was listed yields no further entries. All other errors are raised, including a missing root.
    """
    root_url = urlsplit(root)
    endpoint = f"{PROTOCOLS[root_url.scheme]}://{root_url.netloc}/webhdfs/v1"
    base_path = unquote(root_url.path).rstrip("/")
    base_params = dict(parse_qsl(root_url.query), op="LISTSTATUS_BATCH")

    def list_directory(path: str) -> Iterator[DirectoryEntry]:
        url = endpoint + quote(f"{base_path}/{path}" if path else base_path or "/")
        page_params = {}
        while True:
            try:
                with open_url(
                    f"{url}?{urlencode(base_params | page_params, quote_via=quote)}"
                ) as response:
                    listing = json.load(response)["DirectoryListing"]
            except HTTPError as error:
                if path and error.code == HTTPStatus.NOT_FOUND:
                    return
                raise
            page = listing["partialListing"]["FileStatuses"]["FileStatus"]
            for entry in page:
                # Listing a file returns the file itself, with an empty pathSuffix.
                if entry["pathSuffix"]:
                    is_dir = entry["type"] == "DIRECTORY"
                    yield entry["pathSuffix"], is_dir, (
                        None if is_dir else entry["length"]
                    )
            if not listing["remainingEntries"]:
                return
            page_params = {"startAfter": page[-1]["pathSuffix"]}

    return list_directory
