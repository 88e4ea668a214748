"""Apply maintenance rules to a workspace. A run builds query plans for the output and never modifies its input."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import or_
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.clock import to_epoch_ms, utc_month
from chatsteward.functions.text import quoted
from chatsteward.maintenance import slim
from chatsteward.maintenance.ledger import (
    EDITABLE_COLUMNS,
    Ledger,
    count_rule_matches,
    original_value,
)
from chatsteward.maintenance.phases import STEPS
from chatsteward.maintenance.rule import Effect, Rule
from chatsteward.maintenance.scope import Finder, Scope, CachedSearch
from chatsteward.operators.joins import fits_broadcast, union_all
from chatsteward.operators.sieve import Sieve, should_use_bloom_filter
from chatsteward.session import run_concurrently, run_in_dependency_order
from chatsteward.settings import Settings
from chatsteward.sources.schemas import SCHEMAS, row_key_sql
from chatsteward.sources.scratch import ScratchStorage
from chatsteward.sources.store import codec
from chatsteward.sources.workspace import Workspace, count_table_rows

LOG_COLUMNS = ("step", "rule", "table_name", "action", "row_key")


class MaintenanceRun:
    """Track the state of a workspace's tables as rules are applied.

    Each rule looks up the few ids it affects, then extends the query plan. Rules with no tables in common
    run concurrently. A table is materialized in `scratch` when another rule is about to read it
    and that read would repeat a shuffle. With `slim_posts`, rules run against a materialized copy of the posts
    without message text, which is faster when many rules read them. The results are the same either way.
    That copy only needs the expiry `markers` if rules for marked messages will be applied.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: Settings,
        scratch: ScratchStorage,
        slim_posts: bool = False,
        markers: bool = True,
    ) -> None:
        self.spark = workspace.spark
        self.workspace = workspace
        self.settings = settings
        self.scratch = scratch
        self.rules: list[Rule] = []
        self._slim_posts = slim_posts
        self._markers = markers
        self._ledgers: dict[str, Ledger] = {}
        # Materialized copies of the input tables that ledgers were opened from.
        self._copies: dict[str, DataFrame] = {}
        self._locks = {table: RLock() for table in SCHEMAS}
        self._counts: dict[Rule, int] | None = None
        # Set by `settle`: for some tables, a materialized copy containing at least the affected rows.
        self._settled: dict[str, Ledger] | None = None

    def apply(self, rules: Sequence[Rule]) -> MaintenanceRun:
        """Apply `rules` as if run sequentially, so each rule sees the output of the preceding ones."""
        if self._settled is not None:
            raise RuntimeError("no rules can follow once a run is settled")
        self.workspace.load(*{table for rule in rules for table in rule.tables})
        searches: dict[Finder, CachedSearch] = {}
        last_delete_rules = {
            rule.table: rule for rule in rules if rule.effect is Effect.DELETE
        }

        def apply_batch(batch: list[Rule]) -> None:
            self._apply(batch, Scope(self, batch[0], rules, searches))
            if (
                self._slim_posts
                and batch[0] in last_delete_rules.values()
                and batch[0] is not rules[-1]
            ):
                self._spare_readers(batch[0].table)

        run_in_dependency_order(
            self.spark, apply_batch, list(_batch_rules(rules)), _batches_conflict
        )
        self.rules += [rule for rule in rules if rule not in self.rules]
        self._counts = None
        return self

    def _spare_readers(self, table: str) -> None:
        """Materialize the users or the post edits so the many downstream rules don't each recompute their joins."""
        ledger = self._ledger(table)
        if table == "users":
            self._store(table)
        elif table == "posts" and not ledger.frame_shuffles:
            edits = self.scratch.save(ledger.edits())
            self._ledgers[table] = (
                ledger.replaying(edits) if fits_broadcast(edits) else ledger
            )

    def _store(self, table: str) -> None:
        self._ledgers[table] = self._ledger(table).stored(self._save)

    def _save(self, df: DataFrame) -> DataFrame:
        return self.scratch.save(df, compression=codec(self.spark))

    def _apply(self, batch: Sequence[Rule], scope: Scope) -> None:
        rule = batch[0]
        definitions = {
            batch_rule.code: batch_rule.define(scope) for batch_rule in batch
        }
        for lookup in scope.lookups:
            self._ledgers[rule.table] = self._ledger(rule.table).with_lookup(lookup)
        ledger = self._ledger(rule.table)
        definition = definitions[rule.code]
        match rule.effect:
            case Effect.DELETE:
                ledger = ledger.delete(rule.code, definition)
            case Effect.SOFT_DELETE:
                now = F.lit(to_epoch_ms(self.settings.now.replace(microsecond=0)))
                ledger = ledger.update(definitions, {"deleteat": now, "updateat": now})
            case Effect.UPDATE:
                ledger = ledger.update({rule.code: definition.where}, definition.values)
            case Effect.REPLACE:
                ledger = Ledger.open(rule.table, definition, inserted_by=rule.code)
        self._ledgers[rule.table] = ledger

    def _ledger(self, table: str) -> Ledger:
        if table not in self._ledgers:
            with self._locks[table]:
                if table not in self._ledgers:
                    df = self.workspace[table]
                    if self._is_slim(table):
                        df = self._copies[table] = self._save(
                            slim.to_slim_posts(df, self._markers)
                        )
                    elif (
                        self._slim_posts
                        and self.workspace.has_changes(table)
                        and not fits_broadcast(df)
                    ):
                        # Materialize once; otherwise every reader would merge the stored changes again.
                        df = self._copies[table] = self._save(df)
                    self._ledgers[table] = Ledger.open(table, df)
        return self._ledgers[table]

    def _hits(self, table: str) -> Ledger:
        """Return a ledger containing at least the affected rows."""
        return (self._settled or {}).get(table) or self._ledger(table)

    def _is_slim(self, table: str) -> bool:
        return table == "posts" and self._slim_posts

    def _with_text(self, table: str, df: DataFrame) -> DataFrame:
        return slim.with_text(df, self.workspace[table]) if self._is_slim(table) else df

    # Methods that rules call through their Scope.

    def read(self, table: str, *columns: str) -> DataFrame:
        """Select `columns` from a table's remaining rows, materializing it first if each read would shuffle."""
        with self._locks[table]:
            if self._ledger(table).shuffles(*columns):
                self._store(table)
        return self._ledger(table).rows(*columns)

    def as_last_stored(self, table: str) -> DataFrame:
        return self._ledger(table).start.filter("_deleted_by IS NULL")

    def is_large(self, table: str) -> bool:
        return should_use_bloom_filter(self.workspace[table])

    # Lineage truncation.

    def marked(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Return the tables with their change-tracking columns, which is all that `restore` needs."""
        return {table: self._ledger(table).marked() for table in tables}

    def restore(
        self, marked_dfs: Mapping[str, DataFrame], rules: Iterable[Rule] = ()
    ) -> None:
        """Resume from the saved output of `marked`, to which `rules` have already been applied."""
        self._ledgers |= {
            table: Ledger.from_marked(table, df) for table, df in marked_dfs.items()
        }
        self._settled = self._counts = None
        self.rules += [rule for rule in rules if rule not in self.rules]

    def untouched_posts(self) -> DataFrame:
        """Return the slim posts in `marked` format, before any rule is applied."""
        return Ledger.open(
            "posts", slim.to_slim_posts(self.workspace["posts"], self._markers)
        ).marked()

    def post_edits(self) -> DataFrame:
        """Return all edits the rules made to the posts, in the format `replay` expects."""
        if self._ledger("posts").frame_shuffles:
            self._store("posts")
        return self._ledger("posts").edits()

    def replay(self, edits: DataFrame) -> None:
        """Resume from saved `post_edits` by applying them to an earlier state of the posts."""
        use_bloom_filter = self.is_large("posts") and not fits_broadcast(edits)
        bloom_filter = (
            Sieve.of(edits.select("id")).stored(self.scratch.save)
            if use_bloom_filter
            else None
        )
        self._ledgers["posts"] = self._ledger("posts").replaying(edits, bloom_filter)

    def save_tables(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize several tables, writing the small ones in a single query so they share broadcasts.

        That query pads every row to the combined schema and sorts by table, so large tables are written separately.
        """

        def save_group(tables: list[str]) -> dict[str, DataFrame]:
            if tables is small_tables:
                return self.scratch.save_together(
                    {table: dfs[table] for table in tables}
                )
            return {table: self._save(dfs[table]) for table in tables}

        small_tables = [table for table in dfs if not self.is_large(table)]
        groups = [
            small_tables,
            *([table] for table in dfs if table not in small_tables),
        ]
        return reduce(or_, run_concurrently(self.spark, save_group, groups))

    def end_pass(self) -> dict[Rule, int]:
        """Checkpoint the tables for the next pass, free older scratch data, and return this pass's `counts`."""
        saved_dfs = self.save_tables(self.marked(self.changed_tables))
        self._copies = {
            table: df for table, df in self._copies.items() if table not in saved_dfs
        }
        self.scratch.keep_only([*saved_dfs.values(), *self._copies.values()])
        self.restore(saved_dfs)
        counts = self.counts()
        self._ledgers |= {
            table: self._ledgers[table].for_next_pass() for table in saved_dfs
        }
        return counts

    def settle(self, changes_only: bool = False) -> MaintenanceRun:
        """Finalize the run, computing pending joins once for callers that read both the changes and the tables.

        A run with many rules (`slim_posts`) does this for all tables together. It materializes only the affected
        rows of the posts, or of every table if `changes_only` is set.
        """
        if self._settled is not None:
            return self
        if not self._slim_posts:
            dfs = {
                table: ledger.frame
                for table, ledger in self._ledgers.items()
                if ledger.frame_shuffles
            }
            dfs.pop("posts", None)
            for table, materialized in self.scratch.save_all(dfs).items():
                self._ledgers[table] = self._ledgers[table].reading(materialized)
            self._settled = {}
            return self
        ledgers = {table: self._ledgers[table] for table in self.changed_tables}
        full_tables = {
            table
            for table, ledger in ledgers.items()
            if ledger.lookups and not changes_only
        } - {"posts"}
        materialized = self.save_tables(
            {
                table: (
                    ledger.frame if table in full_tables else ledger.touched()
                ).drop(*ledger.lookups)
                for table, ledger in ledgers.items()
                if ledger.lookups or table == "posts"
            }
        )
        self._settled = {
            table: Ledger.from_marked(table, df) for table, df in materialized.items()
        }
        self._ledgers |= {table: self._settled[table] for table in full_tables}
        return self

    # Results.

    @property
    def changed_tables(self) -> list[str]:
        """The tables targeted by the applied rules."""
        return list(dict.fromkeys(rule.table for rule in self.rules))

    @property
    def replaced_tables(self) -> set[str]:
        return {rule.table for rule in self.rules if rule.effect is Effect.REPLACE}

    def known_input_sizes(self) -> dict[str, int]:
        """Return row counts for the input tables that have a materialized copy and are therefore cheap to count."""
        return dict(count_table_rows(self.spark, self._copies).collect())

    def table(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Return a maintained table with all input columns. Posts outside `months` may be omitted."""
        if self._is_slim(name):
            return slim.apply_slim_changes(
                self.workspace.posts_of(months), self._hits(name)
            )
        ledger = self._ledger(name)
        return self.workspace.as_given(name, ledger.rows(*ledger.columns))

    def touched(self, table: str) -> DataFrame:
        """Return the latest state of the rows affected by any rule."""
        return self._with_text(table, self._hits(table).touched())

    def touched_months(self) -> set[int]:
        """Return the creation months of the posts affected by any rule."""
        months = self._hits("posts").touched().select(utc_month(F.col("createat")))
        return {month for (month,) in months.distinct().collect()}

    def removed(self, table: str) -> DataFrame:
        """Return the deleted rows. Posts may not include their message text."""
        return self._hits(table).touched().filter("_deleted_by IS NOT NULL")

    def updated(self, table: str) -> DataFrame:
        """Return the remaining rows whose values differ from the input, with all input columns."""
        change_conditions = [
            ~F.col(name).eqNullSafe(original_value(name))
            for name in EDITABLE_COLUMNS.get(table, ())
        ]
        updated_df = self.touched(table).filter(
            F.isnull("_deleted_by") & reduce(or_, change_conditions, F.lit(False))
        )
        return self.workspace.as_given(
            table, updated_df.select(*map(quoted, self.workspace[table].columns))
        )

    def changes(self, table: str, as_json: bool = False) -> DataFrame:
        """Return the change log: one entry per rule and affected row, with LOG_COLUMNS and the values after that rule.

        Values are returned as the table's declared columns or, with `as_json`, as a single `row_json` object
        containing all columns.
        """
        return self._log(
            table, self._with_text(table, self._hits(table).history()), as_json
        )

    def _log(self, table: str, history: DataFrame, as_json: bool = False) -> DataFrame:
        value_exprs = SCHEMAS[table].names
        if as_json:
            columns_sql = ", ".join(
                quoted(column) for column in history.columns if column != "_rule"
            )
            value_exprs = [
                f"to_json(struct({columns_sql}), map('ignoreNullFields', 'false')) AS row_json"
            ]
        rules = [rule for rule in STEPS if rule.table == table]
        step_entries = ", ".join(f"'{rule.code}', {STEPS[rule]}" for rule in rules)
        action_entries = ", ".join(f"'{rule.code}', '{rule.action}'" for rule in rules)
        return history.selectExpr(
            f"map({step_entries})[_rule] AS step",
            "_rule AS rule",
            f"'{table}' AS table_name",
            f"map({action_entries})[_rule] AS action",
            f"{row_key_sql(table)} AS row_key",
            *value_exprs,
        )

    def all_changes(self, *columns: str) -> DataFrame:
        """Union the `changes` of all tables and select `columns`. Columns missing from a table are null."""
        change_logs = (
            (
                self.changes(table)
                if "message" in columns
                else self._log(table, self._hits(table).history())
            )
            for table in self.changed_tables
        )
        projected_logs = (
            df.selectExpr(*[c for c in columns if c in df.columns])
            for df in change_logs
        )
        return union_all(projected_logs).select(*columns)

    def counts(self) -> dict[Rule, int]:
        """Return the number of rows each applied rule affected in the current pass, including zero counts."""
        if self._counts is None:
            counts_by_code = dict(
                count_rule_matches(
                    self._hits(table) for table in self.changed_tables
                ).collect()
            )
            self._counts = {
                rule: counts_by_code.get(rule.code, 0) for rule in self.rules
            }
        return self._counts


def _batches_conflict(batch: Sequence[Rule], other: Sequence[Rule]) -> bool:
    return any(
        rule.conflicts_with(other_rule) for rule in batch for other_rule in other
    )


def _batch_rules(rules: Iterable[Rule]) -> Iterator[list[Rule]]:
    """Yield one batch per rule, but group consecutive soft deletes so they form a single first-match expression."""
    for _, batch in groupby(
        rules, lambda rule: rule.effect is Effect.SOFT_DELETE or rule
    ):
        yield list(batch)
