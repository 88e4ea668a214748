"""Predicates and helpers for interpreting the chat server's column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.functions.json_text import has_string_value

# Channel types and the guest role, as the chat server stores them.
PUBLIC = "O"
PRIVATE = "P"
DIRECT = "D"
GROUP = "G"
GUEST_ROLE = "system_guest"


def is_live(column: str = "deleteat") -> Column:
    """Match rows that are not soft-deleted. A null deletion timestamp counts as live."""
    return F.coalesce(F.col(column), F.lit(0)) == 0


def is_soft_deleted() -> Column:
    return F.col("deleteat") != 0


def is_reportable() -> Column:
    """Match explicitly live posts. Reports exclude posts with a null deletion timestamp."""
    return F.col("deleteat") == 0


def is_root() -> Column:
    return F.coalesce(F.col("rootid"), F.lit("")) == ""


def is_reply() -> Column:
    return F.col("rootid") != ""


def is_guest() -> Column:
    return F.coalesce(F.col("roles").contains(GUEST_ROLE), F.lit(False))


def is_from_webhook() -> Column:
    return has_string_value(F.col("props"), "from_webhook", "true")


def counts_toward_badges() -> Column:
    """Match posts that count toward their author's badges: reportable, non-null `props`, and not from a webhook."""
    return is_reportable() & F.col("props").isNotNull() & ~is_from_webhook()


def counts_toward_channel_total() -> Column:
    """Match posts included in the channel's message count, which excludes system notices and superseded edits."""
    is_system_notice = F.col("type").startswith("system") & (F.col("type") != "system")
    return ~is_system_notice & (F.col("originalid") == "")


def is_one_of(column: str, values: Sequence[str]) -> Column:
    """Check whether `column` is in `values`. An empty list matches nothing."""
    return F.col(column).isin(list(values)) if values else F.lit(False)


def referenced_file_ids() -> Column:
    """Parse the IDs in a post's `fileids` leniently, so files in a malformed list still count as referenced."""
    file_ids = F.array_distinct(
        F.split(F.trim(F.translate("fileids", '"[]', "")), " *, *")
    )
    # Fast path: nearly all posts have an empty list, so return its parsed result as a literal.
    return F.when(F.col("fileids") == "[]", F.lit([""])).otherwise(file_ids)
