"""Post retention policies, selected by a marker at the start of the message or by an expiry property."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.functions.json_text import get_string_field
from chatsteward.functions.predicates import is_live

# Auto-delete markers and the property key that users and bots set on their posts.
DAY_MARKER = "``AUTODELETE-DAY``"
WEEK_MARKER = "``AUTODELETE-WEEK``"
MONTH_MARKER = "``AUTODELETE-MONTH``"
BOT_DAY_MARKER = "``BOT-AUTODELETE-DAY``"
BOT_WEEK_MARKER = "``BOT-AUTODELETE-WEEK``"
ANY_MARKER_PATTERN = "``AUTODELETE%``%"
EXPIRY_KEY = "somecleaner_autodelete"


@dataclass(frozen=True)
class RetentionPolicy:
    """Allows deletion of posts older than `days` when `applies`, given their `expiry_property`, is true."""

    days: int
    applies: Callable[[Column], Column]


def _starts_with(prefix: str) -> Column:
    return F.col("message").startswith(prefix)


def _has_any_marker() -> Column:
    return _starts_with("``") & F.col("message").like(ANY_MARKER_PATTERN)


BOT_DAY = RetentionPolicy(2, lambda _: _starts_with(BOT_DAY_MARKER))
BOT_WEEK = RetentionPolicy(7, lambda _: _starts_with(BOT_WEEK_MARKER))
MARKED_DAY = RetentionPolicy(2, lambda _: _starts_with(DAY_MARKER))
MARKED_WEEK = RetentionPolicy(7, lambda _: _starts_with(WEEK_MARKER))
MARKED = RetentionPolicy(31, lambda _: _has_any_marker())
PROPERTY_DAY = RetentionPolicy(1, lambda expiry: expiry == "day")
PROPERTY_WEEK = RetentionPolicy(7, lambda expiry: expiry == "week")
PROPERTY = RetentionPolicy(31, lambda expiry: expiry.isNotNull())

RETENTION_POLICIES = (
    BOT_DAY,
    BOT_WEEK,
    MARKED_DAY,
    MARKED_WEEK,
    MARKED,
    PROPERTY_DAY,
    PROPERTY_WEEK,
    PROPERTY,
)


def can_expire() -> Column:
    """Match live, unpinned posts. Posts with a null `ispinned` never expire."""
    return is_live() & ~F.col("ispinned")


def expiry_property() -> Column:
    """Return a post's expiry property, '' for a non-string value, or null if it is missing."""
    return get_string_field(F.col("props"), EXPIRY_KEY)


def lifetime_days(expiry: Column) -> Column:
    """Return a post's shortest retention period, given its `expiry_property`, or null if no policy applies."""
    sorted_policies = sorted(RETENTION_POLICIES, key=lambda policy: policy.days)
    return F.coalesce(
        *[F.when(policy.applies(expiry), policy.days) for policy in sorted_policies]
    )


def marker() -> Column:
    """Return the canonical marker matching the same retention policies as the message, or null if none match."""
    exact_matches = [
        F.when(_starts_with(prefix), prefix)
        for prefix in (BOT_DAY_MARKER, BOT_WEEK_MARKER, DAY_MARKER, WEEK_MARKER)
    ]
    return F.coalesce(*exact_matches, F.when(_has_any_marker(), MONTH_MARKER))
