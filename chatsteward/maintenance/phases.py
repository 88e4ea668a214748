"""Registry of all rules in execution order, with helpers to select them by site settings or by name."""

from __future__ import annotations

from collections.abc import Iterable

from chatsteward.maintenance import expiry, orphans, policy, purge, repair, retention
from chatsteward.maintenance.rule import Rule
from chatsteward.settings import Settings

PHASES = {
    "policy": policy.RULES,
    "retention": retention.RULES,
    "purge": purge.RULES,
    "orphans": orphans.RULES,
    "expiry": expiry.RULES,
    "repair": repair.RULES,
}
ALL_RULES = tuple(rule for rules in PHASES.values() for rule in rules)
STEPS = {rule: step for step, rule in enumerate(ALL_RULES, start=1)}


def enabled(rules: Iterable[Rule], settings: Settings) -> list[Rule]:
    """Return the `rules` that are enabled in the site's settings."""
    enabled_by_rule = {
        **dict.fromkeys(policy.RULES, settings.enforce_policy),
        expiry.expire_system_messages: settings.expire_system_messages,
        **dict.fromkeys(expiry.MARKED_MESSAGE_RULES, settings.expire_marked_messages),
    }
    return [rule for rule in rules if enabled_by_rule.get(rule, True)]


def get_rules_by_name(names: Iterable[str]) -> list[Rule]:
    """Return the rules with the given names or codes, in execution order."""
    names = set(names)
    if unknown := names - {
        label for rule in ALL_RULES for label in (rule.name, rule.code)
    }:
        raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")
    return [rule for rule in ALL_RULES if names & {rule.name, rule.code}]
