"""The execution context available to a rule while it is being applied."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.maintenance.ledger import DerivedColumn, Lookup
from chatsteward.operators.joins import fits_broadcast
from chatsteward.operators.sieve import Sieve
from chatsteward.settings import Settings

if TYPE_CHECKING:
    from chatsteward.maintenance.rule import Rule
    from chatsteward.maintenance.run import MaintenanceRun

Finder = Callable[["Scope"], DataFrame]


@dataclass
class CachedSearch:
    """A finder's materialized result. When rules request it concurrently, one computes it while the others wait."""

    lock: Lock = field(default_factory=Lock)
    found: DataFrame | None = None
    is_small: bool = False
    sieve: Sieve | None = None


@dataclass(frozen=True)
class Scope:
    """The execution context for one `rule` in a pass over `rules`.

    Unqualified column names in the rule's expressions refer to its target table. The `lookups` it
    requests are joined to that table afterwards. `searches` is a cache shared by all rules in the pass.
    """

    run: MaintenanceRun
    rule: Rule
    rules: Sequence[Rule]
    searches: dict[Finder, CachedSearch]
    lookups: list[Lookup | DerivedColumn] = field(default_factory=list)

    @property
    def settings(self) -> Settings:
        return self.run.settings

    def table(self, name: str, *columns: str) -> DataFrame:
        """Select `columns` from a table with all preceding rules applied."""
        return self.run.read(name, *columns)

    def earlier(self, name: str) -> DataFrame:
        """Return an earlier snapshot of a table. It needs no join, but may include rows that were since deleted."""
        return self.run.as_last_stored(name)

    def stored(self, finder: Finder) -> DataFrame:
        """Return the result of `finder`, materialized once and shared by all rules in the pass."""
        search = self.searches.setdefault(finder, CachedSearch())
        with search.lock:
            if search.found is None:
                search.found = self.run.scratch.save(finder(self))
                search.is_small = fits_broadcast(search.found)
        return search.found

    def derived(self, alias: str, expr: Column) -> Column:
        """Register `expr` as a derived column, computed once per row for all rules that use the same alias."""
        self.lookups.append(DerivedColumn(alias, expr))
        return F.col(alias)

    def lookup(
        self, alias: str, join_key: str, source: DataFrame, only: Column | None = None
    ) -> Column:
        """Return the `source` row whose `id` matches the `join_key` column as a struct, or null if none matches."""
        self.lookups.append(Lookup(alias, join_key, source, only))
        return F.col(alias)

    def lookup_rare(
        self, alias: str, join_key: str, finder: Finder, only: Column | None = None
    ) -> Column:
        """Like `lookup`, but for a source that is usually small, such as a set of missing ids.

        The source is materialized first. If it is small enough to broadcast, the target table is not shuffled.
        Otherwise, a large target is prefiltered with a Bloom filter so that only candidate matches are shuffled.
        """
        source = self.stored(finder)
        search = self.searches[finder]
        bloom = None
        if not search.is_small and self.run.is_large(self.rule.table):
            with search.lock:
                bloom = search.sieve = search.sieve or Sieve.of(
                    source.select("id")
                ).stored(self.run.scratch.save)
        self.lookups.append(
            Lookup(alias, join_key, source, only, search.is_small, bloom)
        )
        return F.col(alias)
