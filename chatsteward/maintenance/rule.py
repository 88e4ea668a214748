"""What a maintenance rule is: a small function that says which rows of one table change, and how."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from chatsteward.maintenance.links import Link
from chatsteward.maintenance.scope import Scope


class Update(NamedTuple):
    """The rows to change and their new values. Both are evaluated before anything is assigned."""

    where: Column
    values: Mapping[str, Column]


class Effect(Enum):
    """What a rule does, and so what its function returns."""

    DELETE = auto()  # a condition
    SOFT_DELETE = (
        auto()
    )  # a condition; the posts get the run's time as their deletion time
    UPDATE = auto()  # an Update
    REPLACE = auto()  # the table's new rows


@dataclass(frozen=True)
class Rule:
    """`code` is the rule's short name in logs.

    A rule must declare the tables that it `reads`, other than the parents of its `links`, because rules that have no
    table in common are applied side by side.
    """

    code: str
    name: str
    table: str
    effect: Effect
    define: Callable[[Scope], Column | Update | DataFrame]
    reads: tuple[str, ...] = ()
    links: tuple[Link, ...] = ()

    @property
    def action(self) -> str:
        """The word that logs use for the rule's effect on a row."""
        return {Effect.DELETE: "delete", Effect.REPLACE: "insert"}.get(
            self.effect, "update"
        )

    @cached_property
    def tables(self) -> frozenset[str]:
        """All tables that the rule looks at."""
        return frozenset(
            [self.table, *self.reads, *(link.parent.table for link in self.links)]
        )

    def conflicts_with(self, other: Rule) -> bool:
        """Whether the order of the two rules can matter."""
        return self.table in other.tables or other.table in self.tables


def _make_rule_decorator(effect: Effect) -> Callable[..., Callable[[Callable], Rule]]:
    def declare(code: str, table: str, **inputs: tuple) -> Callable[[Callable], Rule]:
        return lambda define: Rule(
            code, define.__name__, table, effect, define, **inputs
        )

    return declare


deletes = _make_rule_decorator(Effect.DELETE)
soft_deletes = _make_rule_decorator(Effect.SOFT_DELETE)
updates = _make_rule_decorator(Effect.UPDATE)
replaces = _make_rule_decorator(Effect.REPLACE)
