"""Rules that delete orphaned rows. Parents are processed before their children, so deletes cascade.

A soft-deleted parent still counts as existing. Rows with a null foreign key are retained, since their parent is
not known to be missing, unless the parent table is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.functions.predicates import PRIVATE
from chatsteward.maintenance.links import (
    CATEGORIES,
    CHANNELS,
    FILES,
    GROUPS,
    POSTS,
    ROOTS,
    TEAMS,
    THREADS,
    USERS,
    Link,
    ParentTable,
    has_foreign_key_violation,
)
from chatsteward.maintenance.policy import member_count
from chatsteward.maintenance.rule import deletes
from chatsteward.maintenance.scope import Scope

_TEAM = Link("teamid", TEAMS)
_USER = Link("userid", USERS)
_CHANNEL = Link("channelid", CHANNELS)
_POST = Link("postid", POSTS)


def _build_preference_foreign_keys(
    category: str, parent: ParentTable, predicate: str = "true"
) -> tuple[Link]:
    """Build the foreign key for a preference category whose `name` column references `parent`."""
    return (Link("name", parent, f"category = '{category}' AND {predicate}"),)


@deletes("O1", "commands", links=(_TEAM,))
def orphan_commands(scope: Scope) -> Column:
    """Delete slash commands whose team is missing."""
    return has_foreign_key_violation(scope)


@deletes("O2", "channels", links=(Link("teamid", TEAMS, "NOT teamid <=> ''"),))
def orphan_channels(scope: Scope) -> Column:
    """Delete channels whose team is missing. Direct and group chats have no team and are exempt."""
    return has_foreign_key_violation(scope)


@deletes("O3", "channels", reads=("channelmembers",))
def orphan_private_channels(scope: Scope) -> Column:
    """Delete private channels with no members, since they can no longer be joined."""
    return (F.col("type") == PRIVATE) & (member_count(scope) == 0)


@deletes("O4", "posts", links=(_CHANNEL, _USER))
def orphan_posts(scope: Scope) -> Column:
    """Delete posts whose channel or author is missing."""
    return has_foreign_key_violation(scope)


@deletes("O5", "posts", links=(Link("rootid", ROOTS, "rootid != ''"),))
def orphan_replies(scope: Scope) -> Column:
    """Delete replies whose root post is missing. Replies to those replies are deleted in the next run."""
    return has_foreign_key_violation(scope)


@deletes("O6", "threads", links=(_POST,))
def orphan_threads(scope: Scope) -> Column:
    """Delete thread summaries whose root post is missing or whose reply count is zero."""
    return has_foreign_key_violation(scope) | (F.col("replycount") == 0)


@deletes("O7", "threadmemberships", links=(Link("postid", THREADS), _POST, _USER))
def orphan_thread_members(scope: Scope) -> Column:
    """Delete thread memberships whose thread, root post or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O8", "reactions", links=(_POST, _USER))
def orphan_reactions(scope: Scope) -> Column:
    """Delete reactions whose post or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O9", "postspriority", links=(_POST,))
def orphan_post_priorities(scope: Scope) -> Column:
    """Delete priority records whose post is missing."""
    return has_foreign_key_violation(scope)


@deletes("O10", "postacknowledgements", links=(_POST, _USER))
def orphan_acknowledgements(scope: Scope) -> Column:
    """Delete acknowledgements whose post or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O11", "channelmembers", links=(_CHANNEL, _USER))
def orphan_channel_members(scope: Scope) -> Column:
    """Delete channel memberships whose channel or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O12", "channelmemberhistory", links=(_CHANNEL, _USER))
def orphan_member_history(scope: Scope) -> Column:
    """Delete membership history records whose channel or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O13", "teammembers", links=(_USER,))
def orphan_team_members(scope: Scope) -> Column:
    """Delete team memberships whose user is missing. The team is not checked."""
    return has_foreign_key_violation(scope)


@deletes("O14", "groupmembers", links=(Link("groupid", GROUPS), _USER))
def orphan_group_members(scope: Scope) -> Column:
    """Delete group memberships whose group or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O15", "status", links=(_USER,))
def orphan_statuses(scope: Scope) -> Column:
    """Delete presence statuses whose user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O16", "sidebarcategories", links=(_TEAM, _USER))
def orphan_sidebar_categories(scope: Scope) -> Column:
    """Delete sidebar categories whose team or user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O17", "sidebarchannels", links=(_CHANNEL, Link("categoryid", CATEGORIES)))
def orphan_sidebar_channels(scope: Scope) -> Column:
    """Delete sidebar entries whose channel or category is missing."""
    return has_foreign_key_violation(scope)


@deletes("O18", "sessions", links=(_USER,))
def orphan_sessions(scope: Scope) -> Column:
    """Delete sessions whose user is missing."""
    return has_foreign_key_violation(scope)


@deletes("O19", "fileinfo", links=(Link("id", FILES),))
def orphan_file_records(scope: Scope) -> Column:
    """Delete file records that no remaining post references."""
    return has_foreign_key_violation(scope)


@deletes("O20", "preferences", links=(_USER,))
def orphan_preferences(scope: Scope) -> Column:
    """Delete preferences whose user is missing."""
    return has_foreign_key_violation(scope)


@deletes(
    "O21",
    "preferences",
    links=_build_preference_foreign_keys("direct_channel_show", USERS),
)
def orphan_direct_preferences(scope: Scope) -> Column:
    """Delete visibility preferences for direct chats with missing users."""
    return has_foreign_key_violation(scope)


@deletes(
    "O22",
    "preferences",
    links=_build_preference_foreign_keys(
        "channel_approximate_view_time", CHANNELS, "name != ''"
    ),
)
def orphan_view_time_preferences(scope: Scope) -> Column:
    """Delete view time preferences for missing channels. An empty name is the user's default and is exempt."""
    return has_foreign_key_violation(scope)


@deletes(
    "O23",
    "preferences",
    links=_build_preference_foreign_keys("favorite_channel", CHANNELS),
)
def orphan_favorite_preferences(scope: Scope) -> Column:
    """Delete favorite-channel preferences whose channel is missing."""
    return has_foreign_key_violation(scope)


@deletes(
    "O24", "preferences", links=_build_preference_foreign_keys("flagged_post", POSTS)
)
def orphan_flagged_preferences(scope: Scope) -> Column:
    """Delete flagged-post preferences whose post is missing."""
    return has_foreign_key_violation(scope)


CHANNEL_RULES = (orphan_commands, orphan_channels, orphan_private_channels)
POST_RULES = (orphan_posts, orphan_replies)
THREAD_RULES = (orphan_threads, orphan_thread_members)
POST_METADATA_RULES = (
    orphan_reactions,
    orphan_post_priorities,
    orphan_acknowledgements,
)
MEMBERSHIP_RULES = (
    orphan_channel_members,
    orphan_member_history,
    orphan_team_members,
    orphan_group_members,
)
USER_STATE_RULES = (
    orphan_statuses,
    orphan_sidebar_categories,
    orphan_sidebar_channels,
    orphan_sessions,
)
PREFERENCE_RULES = (
    orphan_preferences,
    orphan_direct_preferences,
    orphan_view_time_preferences,
    orphan_favorite_preferences,
    orphan_flagged_preferences,
)
RULES = (
    *CHANNEL_RULES,
    *POST_RULES,
    *THREAD_RULES,
    *POST_METADATA_RULES,
    *MEMBERSHIP_RULES,
    *USER_STATE_RULES,
    orphan_file_records,
    *PREFERENCE_RULES,
)
