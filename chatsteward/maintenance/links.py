"""Foreign key definitions and violation checks. The chat server does not enforce referential integrity.

Violations follow SQL NOT IN semantics: either the value is non-null and the parent has neither a matching key nor a
null key, or the parent is empty. Spark would execute NOT IN by broadcasting the parent regardless of its size.
Instead, one aggregation per parent finds the few missing ids across all tables that reference it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.maintenance.scope import Scope
from chatsteward.operators.files import explode_attachments
from chatsteward.operators.joins import missing_ids, union_all
from chatsteward.operators.sieve import Sieve
from chatsteward.sources.schemas import KEYS

# Ids are compared as binary, with null encoded as this byte, which never occurs in valid UTF-8. Every parent row
# also emits the sentinel, so a null reference is only missing when the parent is empty.
_NULL_SENTINEL = "X'FF'"


def _null_safe_key(column: str) -> str:
    return f"coalesce(binary({column}), {_NULL_SENTINEL})"


@dataclass(frozen=True, eq=False)
class ParentTable:
    """A `table` whose `key` column is referenced by foreign keys."""

    name: str
    table: str
    key: str = "id"

    @property
    def can_lack_key(self) -> bool:
        return self is not FILES and KEYS[self.table] != (self.key,)

    def ids(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select the parent keys in `df` as `id`, along with any additional `columns`."""
        if self is FILES:
            return explode_attachments(df, *columns).withColumnRenamed("fileid", "id")
        return df.select(F.col(self.key).alias("id"), *columns)

    def lost_ids(self, scope: Scope) -> DataFrame:
        """Return the ids that foreign keys in this pass may reference and that are known to be missing."""
        reference_dfs = [
            scope.earlier(rule.table)
            .filter(foreign_key.only)
            .selectExpr(f"{foreign_key.column} AS id")
            for rule in scope.rules
            for foreign_key in rule.links
            if foreign_key.parent is self
        ]
        if self is USERS:
            # Rows may have been reassigned to the placeholder user since the earlier snapshot.
            reference_dfs.append(
                scope.run.spark.sql(
                    "SELECT string(?) AS id", [scope.settings.placeholder_user]
                )
            )
        parent_ids_df = self.ids(scope.table(self.table, self.key))
        existing_df = parent_ids_df.selectExpr(
            f"explode(array(binary(id), {_NULL_SENTINEL})) AS id"
        )
        referenced_df = union_all(reference_dfs).selectExpr(
            f"{_null_safe_key('id')} AS id"
        )
        if self in (POSTS, ROOTS) and scope.run.is_large(self.table):
            # Most posts are never referenced, so prefilter them with a Bloom filter.
            existing_df = existing_df.filter(Sieve.of(referenced_df).passes("id"))
        missing_df = missing_ids(referenced_df, existing_df)
        return (
            missing_df.filter(~parent_ids_df.filter(F.isnull("id")).exists())
            if self.can_lack_key
            else missing_df
        )


TEAMS, USERS, CHANNELS, POSTS = (
    ParentTable(table, table) for table in ("teams", "users", "channels", "posts")
)
THREADS = ParentTable("threads", "threads", "postid")
GROUPS = ParentTable("groups", "usergroups")
CATEGORIES = ParentTable("categories", "sidebarcategories")
FILES = ParentTable("files", "posts", "fileids")
# Posts as the parents of replies. Checked separately from POSTS because it runs before the last posts are deleted.
ROOTS = ParentTable("roots", "posts")


@dataclass(frozen=True)
class Link:
    """A reference from `column` to `parent` that applies to rows matching the SQL predicate `only`."""

    column: str
    parent: ParentTable
    only: str = "true"

    @property
    def alias(self) -> str:
        return f"_{self.column}_not_in_{self.parent.name}"

    @property
    def joined_rows(self) -> Column | None:
        """Optional join filter. Most posts are not replies, and their empty `rootid` would skew the join."""
        return F.expr(self.only) if self.parent is ROOTS else None

    def is_broken(self, scope: Scope) -> Column:
        missing = scope.lookup_rare(
            self.alias,
            _null_safe_key(self.column),
            self.parent.lost_ids,
            self.joined_rows,
        )
        return F.expr(self.only) & missing.isNotNull()


def has_foreign_key_violation(scope: Scope) -> Column:
    """Return whether a row violates any foreign key declared by the current rule."""
    return reduce(
        or_, [foreign_key.is_broken(scope) for foreign_key in scope.rule.links]
    )
