"""Soft-delete expired posts. A later run purges them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsteward.functions import lifetimes
from chatsteward.functions.clock import days_before
from chatsteward.functions.json_text import has_string_value
from chatsteward.functions.predicates import is_live
from chatsteward.maintenance.rule import Effect, Rule, soft_deletes
from chatsteward.maintenance.scope import Scope

# The chat server's post types for system messages that only clutter a channel.
EXPIRABLE_SYSTEM_TYPES = (
    "system_join_team",
    "system_leave_team",
    "system_add_to_team",
    "system_remove_from_team",
    "system_join_channel",
    "system_leave_channel",
    "system_purpose_change",
    "system_header_change",
    "system_guest_join_channel",
)
# System messages for a user being added to a channel. These expire only if the house bot added the user.
INVITATION_TYPES = ("system_add_to_channel", "system_add_guest_to_chan")


@soft_deletes("E1", "posts")
def expire_system_messages(scope: Scope) -> Column:
    """Soft-delete system messages such as membership changes, regardless of age or pinned status."""
    is_expirable = F.col("type").isin(*EXPIRABLE_SYSTEM_TYPES)
    if bot_id := scope.settings.house_bot:
        is_expirable |= F.col("type").isin(*INVITATION_TYPES) & has_string_value(
            F.col("props"), "userId", bot_id
        )
    return is_live() & is_expirable


def _expiry(code: str, name: str, retention: lifetimes.RetentionPolicy) -> Rule:
    def build_condition(scope: Scope) -> Column:
        """Soft-delete unpinned posts that are older than their requested retention period."""
        is_expired = F.col("createat") < days_before(scope.settings.now, retention.days)
        expiry_property = scope.derived("_expiry_property", lifetimes.expiry_property())
        return lifetimes.can_expire() & is_expired & retention.applies(expiry_property)

    return Rule(code, name, "posts", Effect.SOFT_DELETE, build_condition)


MARKED_MESSAGE_RULES = (
    _expiry("E2", "expire_bot_day_markers", lifetimes.BOT_DAY),
    _expiry("E3", "expire_bot_week_markers", lifetimes.BOT_WEEK),
    _expiry("E4", "expire_any_markers", lifetimes.MARKED),
    _expiry("E5", "expire_day_markers", lifetimes.MARKED_DAY),
    _expiry("E6", "expire_week_markers", lifetimes.MARKED_WEEK),
    _expiry("E7", "expire_day_props", lifetimes.PROPERTY_DAY),
    _expiry("E8", "expire_week_props", lifetimes.PROPERTY_WEEK),
    _expiry("E9", "expire_any_props", lifetimes.PROPERTY),
)
RULES = (expire_system_messages, *MARKED_MESSAGE_RULES)
