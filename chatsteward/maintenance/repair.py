"""Rules that reconcile derived data after deletes and fix inconsistencies caused by known chat server bugs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.json_text import equals_string_array, has_key, drop_key
from chatsteward.functions.predicates import (
    DIRECT,
    GROUP,
    GUEST_ROLE,
    PUBLIC,
    is_live,
    is_reply,
    is_soft_deleted,
)
from chatsteward.maintenance.rule import Update, deletes, replaces, updates
from chatsteward.maintenance.scope import Scope
from chatsteward.operators.counters import channel_counters, thread_summaries
from chatsteward.operators.joins import union_all
from chatsteward.sources.schemas import SCHEMAS

# The post property to remove, and the sidebar category type of a user's main channel list.
UNWANTED_PROPERTY = "disable_group_highlight"
MAIN_CATEGORY = "channels"


def _find_deleted_roots(scope: Scope) -> DataFrame:
    """Find soft-deleted posts that have replies or an active thread summary. Most deleted posts have neither."""
    dfs = [
        scope.table("posts", "id", "deleteat").filter(is_soft_deleted()),
        scope.earlier("posts")
        .filter(is_reply())
        .selectExpr("rootid AS id", "true AS is_named"),
    ]
    if propagate_thread_deletes in scope.rules:
        threads_df = scope.earlier("threads").filter(is_live("threaddeleteat"))
        dfs.append(threads_df.selectExpr("postid AS id", "true AS is_named"))
    agg_df = (
        union_all(dfs)
        .groupBy("id")
        .agg(F.max("deleteat").alias("deleteat"), F.max("is_named").alias("is_named"))
    )
    return agg_df.filter("is_named AND deleteat IS NOT NULL").drop("is_named")


@updates("C1", "threads", reads=("posts",))
def propagate_thread_deletes(scope: Scope) -> Update:
    """Propagate a soft-deleted post's deletion timestamp to its thread summary."""
    root = scope.lookup_rare("_root", "postid", _find_deleted_roots)
    return Update(
        is_live("threaddeleteat") & root.isNotNull(),
        {"threaddeleteat": root["deleteat"]},
    )


@updates("C2", "posts", reads=("posts",))
def propagate_reply_deletes(scope: Scope) -> Update:
    """Propagate a soft-deleted post's deletion timestamp to its non-deleted replies."""
    root = scope.lookup_rare("_root", "rootid", _find_deleted_roots, only=is_reply())
    return Update(is_live() & root.isNotNull(), {"deleteat": root["deleteat"]})


def _compute_thread_summaries(scope: Scope) -> DataFrame:
    summaries_df = thread_summaries(
        scope.table("posts", "rootid", "userid", "createat")
    )
    return summaries_df.selectExpr("postid AS id", "replycount", "participants")


@updates("C3", "threads", reads=("posts",))
def rebuild_thread_summaries(scope: Scope) -> Update:
    """Recompute reply counts and participants known to be stale. Threads without replies are left unchanged."""
    actual = scope.lookup("_actual", "postid", _compute_thread_summaries(scope))
    stored = F.col("participants")
    participants_differ = stored.isNotNull() & ~equals_string_array(
        stored, actual["participants"]
    )
    return Update(
        actual.isNotNull()
        & ((F.col("replycount") != actual["replycount"]) | participants_differ),
        {
            "replycount": actual["replycount"],
            "participants": F.to_json(actual["participants"]),
        },
    )


def _compute_channel_counters(scope: Scope) -> DataFrame:
    posts_df = scope.table(
        "posts", "channelid", "rootid", "originalid", "type", "createat"
    )
    return channel_counters(posts_df).withColumnRenamed("channelid", "id")


def _build_counter_updates(scope: Scope, *columns: str) -> dict[str, Column]:
    actual = scope.lookup("_actual", "id", _compute_channel_counters(scope))
    return {column: F.coalesce(actual[column], F.lit(0)) for column in columns}


@updates("C4", "channels", reads=("posts",))
def rebuild_channel_counts(scope: Scope) -> Update:
    """Update channel message counts that differ from the recomputed values."""
    counts = _build_counter_updates(scope, "totalmsgcount", "totalmsgcountroot")
    total_count_matches, root_count_matches = (
        F.col(column).eqNullSafe(count) for column, count in counts.items()
    )
    return Update(~(total_count_matches & root_count_matches), counts)


@updates("C5", "channels", reads=("posts",))
def rewind_channel_last_post(scope: Scope) -> Update:
    """Reset both last-post timestamps if either is later than the value recomputed from the remaining posts."""
    timestamps = _build_counter_updates(scope, "lastpostat", "lastrootpostat")
    is_last_post_stale, is_last_root_stale = (
        F.col(column) > timestamp for column, timestamp in timestamps.items()
    )
    return Update(is_last_post_stale | is_last_root_stale, timestamps)


def _read_stored_counters(scope: Scope) -> DataFrame:
    return scope.table(
        "channels", "id", "totalmsgcount", "totalmsgcountroot", "lastpostat"
    )


def _build_clamp_update(
    scope: Scope, member_column: str, channel_column: str
) -> Update:
    upper_bound = scope.lookup("_channel", "channelid", _read_stored_counters(scope))[
        channel_column
    ]
    return Update(F.col(member_column) > upper_bound, {member_column: upper_bound})


@updates("C6", "channelmembers", reads=("channels",))
def clamp_member_counts(scope: Scope) -> Update:
    """Cap each member's read message count at the channel's message count."""
    return _build_clamp_update(scope, "msgcount", "totalmsgcount")


@updates("C7", "channelmembers", reads=("channels",))
def clamp_member_root_counts(scope: Scope) -> Update:
    """Cap each member's read root message count at the channel's root message count."""
    return _build_clamp_update(scope, "msgcountroot", "totalmsgcountroot")


@updates("C8", "channelmembers", reads=("channels",))
def clamp_member_last_viewed(scope: Scope) -> Update:
    """Cap each member's last-viewed timestamp at the channel's last-post timestamp."""
    return _build_clamp_update(scope, "lastviewedat", "lastpostat")


@replaces("C9", "publicchannels", reads=("channels",))
def refresh_public_channels(scope: Scope) -> DataFrame:
    """Rebuild the public channel search table. Its rows do not come from an export, so `rowno` is null."""
    columns = [
        column for column in SCHEMAS["publicchannels"].names if column != "rowno"
    ]
    public_channels_df = scope.table("channels", "type", *columns).filter(
        F.col("type") == PUBLIC
    )
    return public_channels_df.selectExpr("CAST(NULL AS bigint) AS rowno", *columns)


def _find_team_channels(scope: Scope) -> DataFrame:
    return scope.table("channels", "id", "type").filter(
        ~F.col("type").isin(DIRECT, GROUP)
    )


@deletes("C10", "preferences", reads=("channels",))
def purge_misfiled_group_preferences(scope: Scope) -> Column:
    """Delete preferences that list a team channel among a user's direct and group chats."""
    is_group_pref = F.col("category") == "group_channel_show"
    return (
        is_group_pref
        & scope.lookup(
            "_channel", "name", _find_team_channels(scope), only=is_group_pref
        ).isNotNull()
    )


def _find_non_guest_users(scope: Scope) -> DataFrame:
    return scope.table("users", "id", "roles").filter(F.col("roles") != GUEST_ROLE)


@updates("C11", "channelmembers", reads=("users",))
def promote_former_guests(scope: Scope) -> Update:
    """Promote channel members who are still flagged as guests although their account is no longer guest-only."""
    user = scope.lookup(
        "_user", "userid", _find_non_guest_users(scope), only=F.col("schemeguest")
    )
    role_updates = {"schemeuser": F.lit(True), "schemeguest": F.lit(False)}
    return Update(F.col("schemeguest") & user.isNotNull(), role_updates)


@updates("C12", "posts")
def strip_post_prop(scope: Scope) -> Update:
    """Remove `UNWANTED_PROPERTY` from every post, leaving the rest of the JSON unchanged."""
    props = F.col("props")
    return Update(
        has_key(props, UNWANTED_PROPERTY), {"props": drop_key(props, UNWANTED_PROPERTY)}
    )


@updates("C13", "sidebarcategories")
def reset_sidebar_sorting(scope: Scope) -> Update:
    """Reset the main channel list to the default alphabetical sort order."""
    return Update(
        (F.col("type") == MAIN_CATEGORY) & (F.col("sorting") != ""),
        {"sorting": F.lit("")},
    )


def _find_main_categories(scope: Scope) -> DataFrame:
    categories_df = scope.table("sidebarcategories", "id", "type")
    return categories_df.filter(F.col("type") == MAIN_CATEGORY).select("id").distinct()


@deletes("C14", "sidebarchannels", reads=("sidebarcategories",))
def purge_sidebar_ordering(scope: Scope) -> Column:
    """Delete manual ordering entries from the main channel list."""
    return scope.lookup(
        "_main_category", "categoryid", _find_main_categories(scope)
    ).isNotNull()


DELETION_RULES = (propagate_thread_deletes, propagate_reply_deletes)
COUNTER_RULES = (rebuild_channel_counts, rewind_channel_last_post)
READ_MARK_RULES = (
    clamp_member_counts,
    clamp_member_root_counts,
    clamp_member_last_viewed,
)
# These rules match no rows on a healthy server.
FAULT_RULES = (purge_misfiled_group_preferences, promote_former_guests)
SIDEBAR_RULES = (reset_sidebar_sorting, purge_sidebar_ordering)
RULES = (
    *DELETION_RULES,
    rebuild_thread_summaries,
    *COUNTER_RULES,
    *READ_MARK_RULES,
    refresh_public_channels,
    *FAULT_RULES,
    strip_post_prop,
    *SIDEBAR_RULES,
)
