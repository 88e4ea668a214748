"""Rules that hard-delete soft-deleted rows. The chat server only hides the data that users delete."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.functions.clock import days_before
from chatsteward.functions.predicates import is_soft_deleted
from chatsteward.maintenance.rule import Effect, Rule, deletes
from chatsteward.maintenance.scope import Scope
from chatsteward.settings import Settings


def is_past_grace_period(settings: Settings) -> Column:
    return is_soft_deleted() & (
        F.col("deleteat") < days_before(settings.now, settings.deleted_post_days)
    )


@deletes("D1", "posts")
def purge_deleted_posts(scope: Scope) -> Column:
    """Purge soft-deleted posts after the grace period in which they can be restored."""
    return is_past_grace_period(scope.settings)


@deletes("D2", "drafts")
def purge_deleted_drafts(scope: Scope) -> Column:
    """Purge drafts that are soft-deleted or empty."""
    return is_soft_deleted() | (F.col("message") == "")


@deletes("D6", "teammembers")
def purge_deleted_team_members(scope: Scope) -> Column:
    """Purge team memberships that are soft-deleted or grant no role."""
    return is_soft_deleted() | ~(
        F.col("schemeuser") | F.col("schemeadmin") | F.col("schemeguest")
    )


def _soft_deleted_condition(scope: Scope) -> Column:
    """Match soft-deleted rows, with no grace period."""
    return is_soft_deleted()


def _purge(code: str, name: str, table: str) -> Rule:
    return Rule(code, name, table, Effect.DELETE, _soft_deleted_condition)


RULES = (
    purge_deleted_posts,
    purge_deleted_drafts,
    _purge("D3", "purge_deleted_channels", "channels"),
    _purge("D4", "purge_deleted_emoji", "emoji"),
    _purge("D5", "purge_deleted_reactions", "reactions"),
    purge_deleted_team_members,
    _purge("D7", "purge_deleted_groups", "usergroups"),
    _purge("D8", "purge_deleted_group_members", "groupmembers"),
    _purge("D9", "purge_deleted_commands", "commands"),
    _purge("D10", "purge_deleted_outgoing_hooks", "outgoingwebhooks"),
    _purge("D11", "purge_deleted_incoming_hooks", "incomingwebhooks"),
)
