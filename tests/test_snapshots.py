import random

import pyarrow.parquet as pq
import pytest

from chatsteward.plans import rules
from chatsteward.sources.workspace import Workspace
from tests.support import column


def test_published_tables_shadow_only_export_tables_with_same_name(spark, export):
    source = export(
        posts=[dict(id="kept"), dict(id="purged", deleteat=1)], emoji=[dict(id="wave")]
    )
    rules.deleted_post_purge(spark, source, target=source)
    posts_df, emoji_df, users_df = Workspace(spark, source).load(
        "posts", "emoji", "users"
    )
    assert (column(posts_df, "id"), column(emoji_df, "id"), users_df.count()) == (
        ["kept"],
        ["wave"],
        1,
    )
