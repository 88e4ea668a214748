"""Run maintenance on a slim projection of the posts that excludes message text.

Messages make up most of a workspace's size, but rules only need their expiry marker. A run with many rules
therefore scans the posts once into a slim copy without text or extra columns, and operates on that. The few
affected posts are then joined back to the full table once, by id. Large tables are prefiltered with a Bloom
filter so that only candidate matches take part in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.lifetimes import marker
from chatsteward.maintenance.ledger import EDITABLE_COLUMNS, Ledger
from chatsteward.operators.joins import fits_broadcast
from chatsteward.operators.sieve import Sieve, should_use_bloom_filter
from chatsteward.sources.schemas import SCHEMAS

_EDITABLE_POST_COLUMNS = EDITABLE_COLUMNS["posts"]
_PASSTHROUGH_COLUMNS = tuple(
    name for name in SCHEMAS["posts"].names if name != "message"
)


def to_slim_posts(posts: DataFrame, include_markers: bool) -> DataFrame:
    """Build the slim projection of `posts`. Messages are not read at all unless `include_markers` is set."""
    return posts.select(*SCHEMAS["posts"].names).withColumn(
        "message", F.when(F.lit(include_markers), marker())
    )


def apply_slim_changes(posts: DataFrame, slim_ledger: Ledger) -> DataFrame:
    """Apply the deletes and updates recorded on the slim copy to the input `posts`."""
    edits = slim_ledger.touched().select(
        "id", F.struct("_deleted_by", *_EDITABLE_POST_COLUMNS).alias("_edit")
    )

    def apply_edits(df: DataFrame) -> DataFrame:
        return (
            df.join(edits, "id", "left")
            .filter("_edit._deleted_by IS NULL")
            .withColumns(
                {
                    name: F.expr(f"IF(_edit IS NULL, {name}, _edit.{name})")
                    for name in _EDITABLE_POST_COLUMNS
                }
            )
            .to(posts.schema)
        )

    if not should_use_bloom_filter(posts) or fits_broadcast(edits):
        return apply_edits(posts)
    might_match = Sieve.of(edits.select("id")).passes("id")
    return apply_edits(posts.filter(might_match)).union(posts.filter(~might_match))


def with_text(slim_df: DataFrame, posts: DataFrame) -> DataFrame:
    """Join slim rows to the input `posts` to restore their message text and extra columns."""
    if should_use_bloom_filter(posts):
        posts = posts.filter(Sieve.of(slim_df.select("id")).passes("id"))
    return slim_df.drop("message").join(
        posts.drop(*set(_PASSTHROUGH_COLUMNS) - {"id"}), "id"
    )
