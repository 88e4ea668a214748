"""Rules that enforce a site's account and channel lifecycle policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.clock import days_before, months_before
from chatsteward.functions.predicates import PUBLIC, is_guest
from chatsteward.maintenance.rule import Update, deletes, updates
from chatsteward.maintenance.scope import Scope
from chatsteward.operators.joins import union_all
from chatsteward.settings import Settings

_ACTIVITY_TABLES = ("users", "sessions", "status")


def is_unverified(settings: Settings) -> Column:
    """Return whether an account is unverified and not recently updated. A recent post can still exempt it."""
    return ~F.col("emailverified") & (
        F.col("updateat") < days_before(settings.now, settings.unverified_days)
    )


def is_recent_post(settings: Settings) -> Column:
    return F.col("createat") > days_before(settings.now, settings.unverified_days)


def _find_inactive_accounts(scope: Scope) -> DataFrame:
    """Find the accounts to delete in this pass with a single aggregation over all activity sources.

    Each account is either flagged `is_unverified` or has been idle since `last_activity`. For idle accounts,
    `as_guest` indicates a guest past the guest inactivity threshold.
    """
    settings = scope.settings
    last_activity = F.col("last_activity")
    users_df = scope.table("users", "id", "roles", "emailverified", "updateat")
    flags = [
        is_guest().alias("is_guest"),
        is_unverified(settings).alias("is_unverified"),
    ]
    activity, unverified = [
        users_df.select("id", F.col("updateat").alias("last_activity"), *flags)
    ], F.lit(False)
    if any(
        "sessions" in rule.reads
        for rule in scope.rules
        if rule is not purge_unverified_users
    ):
        presence_df = union_all(
            scope.table(table, "userid", "lastactivityat")
            for table in ("sessions", "status")
        )
        activity.append(presence_df.toDF("id", "last_activity"))
    if purge_unverified_users in scope.rules:
        recent_df = scope.table("posts", "userid", "createat").filter(
            is_recent_post(settings)
        )
        activity.append(recent_df.selectExpr("userid AS id", "true AS has_posted"))
        unverified = (
            F.col("is_unverified")
            & F.isnull("has_posted")
            & ~recent_df.filter(F.isnull("userid")).exists()
        )
    activity = union_all(activity)
    accounts_df = activity.groupBy("id").agg(
        *(F.max(name).alias(name) for name in activity.columns[1:])
    )
    is_idle_guest = F.col("is_guest") & (
        last_activity < days_before(settings.now, settings.idle_guest_days)
    )
    is_idle = is_idle_guest | (
        last_activity < months_before(settings.now, settings.idle_user_months)
    )
    return (
        accounts_df.filter(F.isnotnull("is_guest"))
        .withColumn("is_unverified", unverified.eqNullSafe(True))
        .filter(F.col("is_unverified") | is_idle)
        .select(
            "id",
            "is_unverified",
            "last_activity",
            F.when(~F.col("is_unverified"), is_idle_guest).alias("as_guest"),
        )
    )


@deletes("P1", "users", reads=("posts", *_ACTIVITY_TABLES))
def purge_unverified_users(scope: Scope) -> Column:
    """Delete accounts with an unverified email address and no recent updates or posts.

    A recent post with a null author could belong to any account, so it exempts all accounts from this rule.
    """
    return scope.lookup_rare("_lapsed", "id", _find_inactive_accounts)["is_unverified"]


def _placeholder_user_id(scope: Scope) -> Column:
    return F.lit(scope.settings.placeholder_user)


@updates("P2", "posts", reads=_ACTIVITY_TABLES)
def reassign_idle_guest_posts(scope: Scope) -> Update:
    """Reassign idle guests' posts to the placeholder user to preserve them when their authors are deleted."""
    author = scope.lookup_rare("_lapsed", "userid", _find_inactive_accounts)
    return Update(author["as_guest"], {"userid": _placeholder_user_id(scope)})


@deletes("P3", "users", reads=_ACTIVITY_TABLES)
def purge_idle_guests(scope: Scope) -> Column:
    """Delete guests with no recent presence, session or account update. Posts do not count as activity."""
    return scope.lookup_rare("_lapsed", "id", _find_inactive_accounts)["as_guest"]


@updates("P4", "posts", reads=_ACTIVITY_TABLES)
def reassign_idle_user_posts(scope: Scope) -> Update:
    """Reassign the posts of all other idle accounts to the placeholder user.

    The lookup may predate the reassignment of guest posts, so the placeholder user is checked separately.
    """
    author = scope.lookup_rare("_lapsed", "userid", _find_inactive_accounts)
    placeholder = _placeholder_user_id(scope)
    idle_placeholder_df = scope.stored(_find_inactive_accounts).filter(
        (F.col("id") == placeholder) & ~F.col("as_guest")
    )
    is_idle = F.when(F.col("userid") == placeholder, not idle_placeholder_df.isEmpty())
    return Update(is_idle.otherwise(~author["as_guest"]), {"userid": placeholder})


@deletes("P5", "users", reads=_ACTIVITY_TABLES)
def purge_idle_users(scope: Scope) -> Column:
    """Delete idle accounts not covered by the unverified-user and idle-guest rules."""
    return ~scope.lookup_rare("_lapsed", "id", _find_inactive_accounts)["as_guest"]


@updates("P6", "channels", reads=("users",))
def reassign_channel_creators(scope: Scope) -> Update:
    """Reassign channels whose creator is missing to the placeholder user."""
    creator = scope.lookup("_creator", "creatorid", scope.table("users", "id"))
    return Update(
        (F.col("creatorid") != "") & creator.isNull(),
        {"creatorid": _placeholder_user_id(scope)},
    )


def _count_channel_members(scope: Scope) -> DataFrame:
    members_df = scope.table("channelmembers", "channelid")
    return members_df.groupBy(F.col("channelid").alias("id")).agg(
        F.count("*").alias("members")
    )


def member_count(scope: Scope) -> Column:
    """Return a channel's membership count, including memberships of users that no longer exist."""
    return F.coalesce(
        scope.lookup("_size", "id", _count_channel_members(scope))["members"], F.lit(0)
    )


def is_inactive_chat(settings: Settings, last_post_at: Column) -> Column:
    """Return whether a channel is non-public and has had no posts or updates since the inactivity cutoff."""
    cutoff = months_before(settings.now, settings.idle_channel_months)
    return (
        ~F.col("type").eqNullSafe(PUBLIC)
        & (last_post_at < cutoff)
        & (F.col("updateat") < cutoff)
    )


def is_unapproved(settings: Settings, creator_id: Column) -> Column:
    is_user_created = (creator_id != "") & ~creator_id.eqNullSafe(settings.house_bot)
    return (
        (F.col("teamid") == F.lit(settings.managed_team))
        & (F.col("type") == PUBLIC)
        & is_user_created
    )


@deletes("P7", "channels", reads=("channelmembers",))
def purge_idle_solo_channels(scope: Scope) -> Column:
    """Delete inactive non-public channels with at most one member."""
    return is_inactive_chat(scope.settings, F.col("lastpostat")) & (
        member_count(scope) <= 1
    )


@deletes("P8", "channels")
def purge_unapproved_channels(scope: Scope) -> Column:
    """Delete public channels in the managed team created by a user other than the configured `house_bot`."""
    return is_unapproved(scope.settings, F.col("creatorid"))


RULES = (
    purge_unverified_users,
    reassign_idle_guest_posts,
    purge_idle_guests,
    reassign_idle_user_posts,
    purge_idle_users,
    reassign_channel_creators,
    purge_idle_solo_channels,
    purge_unapproved_channels,
)
