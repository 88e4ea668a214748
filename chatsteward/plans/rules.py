"""Jobs that run single maintenance rules or small groups, for sites that schedule or review them separately.

Every job returns the rows affected by its rules. Jobs that take a `target` also publish the modified tables
along with that change log, unless dry run is enabled. The other jobs are report-only; use `apply_rules` to
publish their changes, or those of any other set of rules.
"""

from __future__ import annotations

import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsteward.maintenance import expiry, orphans, policy, purge, repair, retention
from chatsteward.maintenance.job import warn_on_faults, require_placeholder
from chatsteward.maintenance.ledger import Ledger, original_value, matched_rule_codes
from chatsteward.maintenance.phases import STEPS, get_rules_by_name
from chatsteward.maintenance.rule import Rule
from chatsteward.maintenance.run import LOG_COLUMNS, MaintenanceRun
from chatsteward.operators.joins import union_all
from chatsteward.settings import EXAMPLE_SITE, Settings
from chatsteward.sources.scratch import (
    ScratchStorage,
    create_literal_df,
    resolve_output_dir,
)
from chatsteward.sources.store import Store
from chatsteward.sources.workspace import Source, open_workspace

log = logging.getLogger(__name__)

_REASSIGNMENT_RULES = {
    policy.reassign_idle_guest_posts,
    policy.reassign_idle_user_posts,
    policy.reassign_channel_creators,
}


def _run(
    spark: SparkSession, source: Source, settings: Settings, *rules: Rule
) -> MaintenanceRun:
    # Pruning the posts columns only pays off with the joins needed to detect orphaned posts.
    prune_posts = orphans.orphan_posts in rules
    markers = any(rule in expiry.MARKED_MESSAGE_RULES for rule in rules)
    return MaintenanceRun(
        open_workspace(spark, source),
        settings,
        ScratchStorage(spark),
        prune_posts,
        markers,
    ).apply(rules)


def _publish(
    run: MaintenanceRun, changes: DataFrame, target: str | None, **log_tables: DataFrame
) -> DataFrame:
    """Publish the run's modified tables and `changes` in a single commit, and return the changes."""
    if run.settings.dry_run:
        return changes
    with run.scratch:
        may_lack_placeholder = (
            "users" in run.changed_tables or not run.settings.placeholder_user
        )
        if may_lack_placeholder and _REASSIGNMENT_RULES.intersection(run.rules):
            require_placeholder(run)
        store = Store(run.spark, resolve_output_dir(run.spark, target))
        store.commit(
            {table: run.table(table) for table in run.changed_tables}
            | {"changes": changes}
            | log_tables
        )
    return store.read("changes")


def _publish_updated_posts(
    run: MaintenanceRun, target: str | None, *columns: Column | str
) -> DataFrame:
    """Like `_publish`, for rules that only update posts. The change log holds `columns` of the affected posts.

    To evaluate the rules only once, posts are staged with their change-tracking columns and the changes are
    read back from the staged data.
    """
    if run.settings.dry_run:
        return run.touched("posts").select(*columns)
    store = Store(run.spark, resolve_output_dir(run.spark, target))
    marked_df = run.marked(["posts"])["posts"].drop("_earlier")
    staged = store.stage("posts", marked_df, hidden=["_deleted_by", "_updated_by"])
    store.commit(
        {
            "posts": staged,
            "changes": Ledger.from_marked("posts", staged.rows)
            .touched()
            .select(*columns),
        }
    )
    return store.read("changes")


def _publish_with_counts(
    run: MaintenanceRun, target: str | None, *columns: str
) -> DataFrame:
    """Like `_publish`, logging `columns` of all changes plus a `rule_counts` table that includes zero counts."""
    changes = run.scratch.save(run.all_changes(*columns))
    counts_by_code = dict(changes.groupBy("rule").count().collect())
    warn_on_faults(counts_by_code)
    rows = [
        (rule.code, rule.name, rule.table, counts_by_code.get(rule.code, 0))
        for rule in run.rules
    ]
    for row in rows:
        log.info("%s %s on %s: %d rows", *row)
    rule_counts = create_literal_df(
        run.spark, rows, "rule string, name string, table_name string, n_rows bigint"
    )
    return _publish(run, changes, target, rule_counts=rule_counts.coalesce(1))


def _warn_if_found(run: MaintenanceRun, matched_df: DataFrame) -> DataFrame:
    """Return the rows matched by a single-rule run, logging a warning if there are any."""
    matched_df = run.scratch.save(matched_df)
    warn_on_faults({run.rules[0].code: matched_df.count()})
    return matched_df


def _first_matched_rule() -> Column:
    return matched_rule_codes()[0].alias("rule")


def list_rules(spark: SparkSession) -> DataFrame:
    """List all rules in execution order, with the codes that identify them in logs."""
    rows = [
        (
            step,
            rule.code,
            rule.name,
            rule.table,
            rule.action,
            inspect.getdoc(rule.define).splitlines()[0],
        )
        for rule, step in STEPS.items()
    ]
    schema = "step int, rule string, name string, table_name string, action string, description string"
    return create_literal_df(spark, rows, schema)


def apply_rules(
    spark: SparkSession,
    source: Source,
    rules: Sequence[str],
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Apply the rules given by name or code, in their standard execution order."""
    run = _run(spark, source, settings, *get_rules_by_name(rules)).settle()
    return _publish_with_counts(run, target, *LOG_COLUMNS)


def account_policy_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Run all account and channel policy rules. Changes are always returned, but published only if enforced."""
    run = _run(spark, source, settings, *policy.RULES).settle()
    changes = run.all_changes("rule", "table_name", "id", "action")
    return _publish(run, changes, target) if settings.enforce_policy else changes


def unverified_user_purge(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List inactive accounts that never verified their email address."""
    run = _run(spark, source, settings, policy.purge_unverified_users)
    return run.touched("users").select("id", "username", "email", "updateat")


def idle_account_purge(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List guest and non-guest accounts that have exceeded their idle threshold."""
    run = _run(
        spark, source, settings, policy.purge_idle_guests, policy.purge_idle_users
    )
    return run.touched("users").select(
        "id", "username", "roles", "_lapsed.last_activity", _first_matched_rule()
    )


def idle_author_reassignment(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Reassign all posts by idle accounts to the placeholder account."""
    run = _run(
        spark,
        source,
        settings,
        policy.reassign_idle_guest_posts,
        policy.reassign_idle_user_posts,
    )
    changes = run.touched("posts").select(
        "id",
        original_value("userid").alias("old_userid"),
        "userid",
        _first_matched_rule(),
    )
    return _publish(run, changes, target)


def channel_policy(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List channels that would be reassigned to the placeholder account, or are abandoned or unapproved."""
    run = _run(
        spark,
        source,
        settings,
        *[rule for rule in policy.RULES if rule.table == "channels"],
    )
    return run.all_changes("rule", "id", "teamid", "type", "name", "creatorid")


def history_retention(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Delete audit entries, finished jobs, link previews and channel membership history past their retention."""
    run = _run(spark, source, settings, *retention.RULES)
    changes = union_all(
        run.changes(table).select(
            "rowno", "rule", "table_name", F.col(column).alias("aged_at")
        )
        for table, column in retention.AGE_COLUMNS.items()
    )
    return _publish(run, changes, target)


def deleted_post_purge(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Hard-delete soft-deleted posts whose grace period has expired."""
    run = _run(spark, source, settings, purge.purge_deleted_posts)
    changes = run.touched("posts").select(
        "id", "userid", "channelid", "createat", "deleteat"
    )
    return _publish(run, changes, target)


def soft_deleted_row_purge(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Hard-delete all soft-deleted rows other than posts."""
    run = _run(
        spark,
        source,
        settings,
        *[rule for rule in purge.RULES if rule.table != "posts"],
    )
    return _publish(
        run, run.all_changes("rule", "table_name", "row_key", "deleteat"), target
    )


def orphan_cascade_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Cascade-delete orphaned rows in a single ordered pass over all tables."""
    run = _run(spark, source, settings, *orphans.RULES).settle()
    return _publish_with_counts(run, target, "rule", "table_name", "row_key")


def orphan_channels_and_commands(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List commands and channels whose team is missing, and private channels without members."""
    run = _run(spark, source, settings, *orphans.CHANNEL_RULES)
    return run.all_changes("rule", "table_name", "row_key", "teamid")


def orphan_posts(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List posts whose channel or author is missing, then replies left without a root post."""
    run = _run(spark, source, settings, *orphans.POST_RULES)
    return run.all_changes("id", "rule", "channelid", "userid", "rootid")


def orphan_threads(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List thread summaries with no root post or no replies, and memberships of missing threads."""
    run = _run(spark, source, settings, *orphans.THREAD_RULES)
    return run.all_changes("rule", "table_name", "row_key", "postid")


def orphan_reactions_and_marks(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List reactions, post priorities and acknowledgements whose post or user is missing."""
    run = _run(spark, source, settings, *orphans.POST_METADATA_RULES)
    return run.all_changes(
        "rule", "table_name", "rowno", "postid", "userid", "emojiname"
    )


def orphan_memberships(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List current and historical channel, team and group memberships whose user, channel or group is missing."""
    run = _run(spark, source, settings, *orphans.MEMBERSHIP_RULES)
    return run.all_changes("rule", "table_name", "row_key", "userid")


def orphan_user_state(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List status rows, sidebar entries and sessions that reference a missing user, team or channel."""
    return _run(spark, source, settings, *orphans.USER_STATE_RULES).all_changes(
        "rule", "table_name", "row_key"
    )


def orphan_file_records(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List file records that are not attached to any post."""
    run = _run(spark, source, settings, orphans.orphan_file_records)
    return run.touched("fileinfo").select("id", "path", "thumbnailpath", "previewpath")


def orphan_preferences(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List preferences whose owner is missing, or that reference a missing user, channel or post."""
    run = _run(spark, source, settings, *orphans.PREFERENCE_RULES)
    return run.all_changes("userid", "category", "name", "value", "rule")


def system_message_expiry(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Soft-delete system messages about members joining and leaving."""
    run = _run(spark, source, settings, expiry.expire_system_messages)
    return _publish_updated_posts(
        run, target, "id", "channelid", "type", "deleteat", "updateat"
    )


def marked_message_expiry(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Soft-delete posts that have exceeded the TTL set by their expiry marker or expiry property."""
    run = _run(spark, source, settings, *expiry.MARKED_MESSAGE_RULES)
    return _publish_updated_posts(
        run, target, "id", _first_matched_rule(), "deleteat", "updateat"
    )


def consistency_repair_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Run all repairs in order: propagate deletes, rebuild counters, clamp read markers and fix bad server data."""
    run = _run(spark, source, settings, *repair.RULES).settle()
    return _publish_with_counts(run, target, "rule", "table_name", "row_key", "action")


def thread_delete_propagation(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Propagate soft deletes from posts to their thread summaries and direct replies."""
    run = _run(spark, source, settings, *repair.DELETION_RULES)
    threads = run.changes("threads").selectExpr(
        "rule", "postid", "postid", "threaddeleteat"
    )
    replies = run.changes("posts").selectExpr(
        "rule", "id", "rootid AS source_id", "deleteat"
    )
    return _publish(run, replies.union(threads), target)


def thread_summary_rebuild(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild thread summaries whose reply count or participants don't match the actual replies."""
    run = _run(spark, source, settings, repair.rebuild_thread_summaries).settle()
    changes = run.touched("threads").select(
        "postid",
        original_value("replycount").alias("old_replycount"),
        "replycount",
        "_actual.participants",
    )
    return _publish(run, changes, target)


def channel_counter_rebuild(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Recompute channel message counts and last-post timestamps that are out of sync with the posts."""
    run = _run(spark, source, settings, *repair.COUNTER_RULES).settle()
    changes = run.touched("channels").select(
        "id",
        "totalmsgcount",
        "totalmsgcountroot",
        "lastpostat",
        "lastrootpostat",
        F.array_contains(
            matched_rule_codes(), repair.rebuild_channel_counts.code
        ).alias("counts_changed"),
        F.array_contains(
            matched_rule_codes(), repair.rewind_channel_last_post.code
        ).alias("times_changed"),
    )
    return _publish(run, changes, target)


def member_counter_clamp(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Clamp members' read markers to their channel's counters so that unread counts are correct."""
    run = _run(spark, source, settings, *repair.READ_MARK_RULES).settle()
    rules = F.array_join(matched_rule_codes(), ",").alias("rules")
    marker_columns = ("msgcount", "msgcountroot", "lastviewedat")
    return _publish(
        run,
        run.touched("channelmembers").select(
            "channelid", "userid", *marker_columns, rules
        ),
        target,
    )


def public_channel_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the `publicchannels` search table. `was_listed` flags the channels it already contained."""
    run = _run(spark, source, settings, repair.refresh_public_channels)
    existing_ids_df = (
        run.workspace["publicchannels"]
        .select("id")
        .distinct()
        .withColumn("was_listed", F.lit(True))
    )
    refreshed_df = (
        run.table("publicchannels").drop("rowno").join(existing_ids_df, "id", "left")
    )
    return _publish(run, refreshed_df.fillna(False, ["was_listed"]), target)


def misfiled_preference_purge(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List preferences that show a regular channel as a group chat. Logs a warning if any are found."""
    run = _run(spark, source, settings, repair.purge_misfiled_group_preferences)
    matched_df = run.touched("preferences").selectExpr(
        "userid", "category", "name", "_channel.type AS channel_type"
    )
    return _warn_if_found(run, matched_df)


def former_guest_promotion(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List members with a stale guest flag, along with their new roles. Logs a warning if any are found."""
    run = _run(spark, source, settings, repair.promote_former_guests)
    role_flags = ("schemeuser", "schemeguest", "schemeadmin")
    return _warn_if_found(
        run,
        run.touched("channelmembers").select(
            "channelid", "userid", "_user.roles", *role_flags
        ),
    )


def post_property_strip(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXAMPLE_SITE,
    target: str | None = None,
) -> DataFrame:
    """Remove the unwanted key from the JSON properties of all posts."""
    run = _run(spark, source, settings, repair.strip_post_prop)
    remaining_keys = F.sort_array(F.array_distinct(F.json_object_keys("props"))).alias(
        "remaining_keys"
    )
    return _publish_updated_posts(run, target, "id", "props", remaining_keys)


def sidebar_order_reset(
    spark: SparkSession, source: Source, settings: Settings = EXAMPLE_SITE
) -> DataFrame:
    """List sidebar rows that override the alphabetical order of a user's main channel list."""
    run = _run(spark, source, settings, *repair.SIDEBAR_RULES)
    categories = run.touched("sidebarcategories").select(
        "rowno",
        _first_matched_rule(),
        F.col("id").alias("categoryid"),
        original_value("sorting").alias("old_sorting"),
    )
    return union_all(
        [
            categories,
            run.touched("sidebarchannels").select(
                "rowno", _first_matched_rule(), "categoryid"
            ),
        ]
    )
