"""Row-level change tracking for a table under maintenance.

Rules record changes in tracking columns instead of splitting the table into unchanged and changed rows. Any
number of rules therefore forms a single chain of projections, and the maintained table, the counts and the
change log are all derived from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.text import quoted
from chatsteward.operators.joins import fits_broadcast, lookup, union_all
from chatsteward.operators.sieve import Sieve
from chatsteward.sources.schemas import SCHEMAS

# Columns that rules can update. Their previous values are retained for the change log.
EDITABLE_COLUMNS = {
    "posts": ("userid", "props", "updateat", "deleteat"),
    "threads": ("replycount", "participants", "threaddeleteat"),
    "channels": (
        "creatorid",
        "lastpostat",
        "lastrootpostat",
        "totalmsgcount",
        "totalmsgcountroot",
    ),
    "channelmembers": (
        "msgcount",
        "msgcountroot",
        "lastviewedat",
        "schemeuser",
        "schemeguest",
    ),
    "sidebarcategories": ("sorting",),
}

# _deleted_by: the code of the rule that deleted the row, or null.
# _updated_by: the codes of the rules that updated or inserted the row, in order, each prefixed with a comma.
# _earlier: the values of the editable columns before each of those updates.
_TRACKING_COLUMNS = ("_deleted_by", "_updated_by", "_earlier")
# Placeholder code for any rule applied in an earlier pass.
EARLIER_PASS = "-"
_IS_TOUCHED_SQL = "_deleted_by IS NOT NULL OR _updated_by != ''"
_RULE_CODES_SQL = "split(substring(concat_ws(',', _updated_by, _deleted_by), 2), ',')"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A many-to-one left join of the SQL expression `key` to `source.id`, adding the match as the struct `alias`.

    Rows that do not satisfy `only` get null and skip the shuffle. `is_small` means that `source` is known to fit
    within the broadcast threshold. For a larger source, `sieve` is an optional Bloom filter of its ids that lets a
    ledger exclude more rows from the shuffle.
    """

    alias: str
    key: str
    source: DataFrame
    only: Column | None = None
    is_small: bool = False
    sieve: Sieve | None = None

    def _packed(self) -> DataFrame:
        struct_fields = [
            column for column in self.source.columns if column != "id"
        ] or ["true AS found"]
        return self.source.selectExpr(
            "id AS _key", f"struct({', '.join(struct_fields)}) AS {self.alias}"
        )

    def sifted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` by the Bloom filter into definite non-matches, with a null struct added, and join candidates."""
        may_match = self.sieve.passes(F.expr(self.key))
        may_match = (
            may_match if self.only is None else self.only.eqNullSafe(True) & may_match
        )
        null_struct = F.lit(None).cast(self._packed().schema[self.alias].dataType)
        return df.filter(~may_match).withColumn(self.alias, null_struct), df.filter(
            may_match
        )

    def joined_to(self, df: DataFrame) -> DataFrame:
        source_df = self._packed()
        if not self.is_small:
            return lookup(
                df.withColumn("_key", F.expr(self.key)), source_df, "_key", self.only
            ).drop("_key")
        key_matches = F.expr(f"{self.key} = _key")
        join_condition = key_matches if self.only is None else key_matches & self.only
        return df.join(F.broadcast(source_df), join_condition, "left").drop("_key")


@dataclass(frozen=True, eq=False)
class DerivedColumn:
    """An expression shared by several rules, added as the column `alias` so that it is computed once."""

    alias: str
    value: Column
    is_small = True

    def joined_to(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.alias, self.value)


@dataclass(frozen=True, eq=False)
class Ledger:
    """A table with change tracking. `frame` holds its `columns`, the tracking columns and the lookups joined so far.

    `base` is the frame as of the last delete. It has the same rows and differs only in the columns `reassigned`
    since then, so reads of other columns can skip the joins behind those updates. `start` is the frame as it was
    opened or last fully materialized, so its plan has no joins.

    After a lookup with a Bloom filter, the frame is the union of two `parts`: the rows that no such lookup could
    match, which are neither shuffled nor materialized again, and the remaining rows.
    """

    table: str
    columns: tuple[str, ...]
    frame: DataFrame
    base: DataFrame
    start: DataFrame
    reassigned: frozenset[str] = frozenset()
    lookups: frozenset[str] = frozenset()
    frame_shuffles: bool = False
    base_shuffles: bool = False
    parts: tuple[DataFrame, ...] = ()

    @classmethod
    def open(cls, table: str, df: DataFrame, inserted_by: str | None = None) -> Ledger:
        updated_by = f",{inserted_by}" if inserted_by else ""
        tracking_exprs = [
            "CAST(NULL AS string) AS _deleted_by",
            f"'{updated_by}' AS _updated_by",
        ]
        if table in EDITABLE_COLUMNS:
            fields = ", ".join(
                SCHEMAS[table][column].simpleString()
                for column in EDITABLE_COLUMNS[table]
            )
            tracking_exprs.append(
                f"CAST(array() AS array<struct<{fields}>>) AS _earlier"
            )
        return cls.from_marked(table, df.selectExpr("*", *tracking_exprs))

    @classmethod
    def from_marked(cls, table: str, df: DataFrame) -> Ledger:
        """Build a ledger from a DataFrame that already has tracking columns, as returned by `marked()`."""
        return cls(
            table,
            tuple(column for column in df.columns if column not in _TRACKING_COLUMNS),
            df,
            df,
            df,
        )

    def marked(self) -> DataFrame:
        """Return the table and tracking columns, which is the state needed to resume later."""
        return self.frame.drop(*self.lookups)

    def reading(self, stored_df: DataFrame) -> Ledger:
        """Return a ledger backed by `stored_df`, a materialized copy of the frame including its lookups."""
        return Ledger(
            self.table,
            self.columns,
            stored_df,
            stored_df,
            stored_df,
            lookups=self.lookups,
        )

    def stored(self, materialize: Callable[[DataFrame], DataFrame]) -> Ledger:
        """Return a ledger with the same tracked rows, materialized so that reading them needs no shuffle."""
        if not self.parts:
            return Ledger.from_marked(self.table, materialize(self.marked()))
        skipped_df, joined_df = (part.drop(*self.lookups) for part in self.parts)
        parts = skipped_df, materialize(joined_df)
        df = union_all(parts)
        return Ledger(self.table, self.columns, df, df, self.start, parts=parts)

    def _then(self, transform: Callable[[DataFrame], DataFrame]) -> Ledger:
        """Return the ledger after applying `transform`, which must process each row independently."""
        parts = tuple(map(transform, self.parts))
        return replace(
            self,
            frame=union_all(parts) if parts else transform(self.frame),
            parts=parts,
        )

    def with_lookup(self, spec: Lookup | DerivedColumn) -> Ledger:
        """Add a lookup or derived column. Rules that request the same alias share one join."""
        if spec.alias in self.lookups:
            return self
        if spec.is_small:
            ledger = self._then(spec.joined_to)
        elif spec.sieve and (self.parts or not self.frame_shuffles):
            skipped_df, *joined_dfs = self.parts or [self.frame]
            skipped_df, candidates_df = spec.sifted(skipped_df)
            parts = skipped_df, spec.joined_to(union_all([*joined_dfs, candidates_df]))
            ledger = replace(self, frame=union_all(parts), parts=parts)
        else:
            ledger = replace(self, frame=spec.joined_to(self.frame), parts=())
        return replace(
            ledger,
            lookups=self.lookups | {spec.alias},
            frame_shuffles=self.frame_shuffles or not spec.is_small,
        )

    def edits(self) -> DataFrame:
        """Return the `id` of each affected row, with its editable and tracking columns in the `_edit` struct."""
        return self.touched().selectExpr(
            "id", f"struct({', '.join(self._changeable())}) AS _edit"
        )

    def replaying(
        self, edits_df: DataFrame, bloom_filter: Sieve | None = None
    ) -> Ledger:
        """Apply stored edits to `start` in one join. `bloom_filter` helps if they are too large to broadcast."""
        values = {
            name: F.expr(f"IF(_edit IS NULL, {name}, _edit.{name})")
            for name in self._changeable()
        }
        spec = Lookup(
            "_edit",
            "id",
            edits_df.select("id", "_edit.*"),
            is_small=fits_broadcast(edits_df),
            sieve=bloom_filter,
        )
        ledger = Ledger.from_marked(self.table, self.start).with_lookup(spec)
        ledger = ledger._then(lambda df: df.withColumns(values).drop("_edit"))
        return replace(
            ledger,
            base=ledger.frame,
            lookups=frozenset(),
            base_shuffles=ledger.frame_shuffles,
        )

    def _changeable(self) -> tuple[str, ...]:
        return *EDITABLE_COLUMNS[self.table], *_TRACKING_COLUMNS

    def for_next_pass(self) -> Ledger:
        """Replace the recorded rule codes with `EARLIER_PASS` so that the next pass is counted separately."""
        tracking_exprs = {
            "_deleted_by": F.expr(f"IF(_deleted_by IS NULL, NULL, '{EARLIER_PASS}')"),
            "_updated_by": F.expr(f"IF(_updated_by = '', '', ',{EARLIER_PASS}')"),
        }
        return Ledger.from_marked(self.table, self.marked().withColumns(tracking_exprs))

    def delete(self, code: str, condition: Column) -> Ledger:
        ledger = self._then(
            lambda df: df.withColumn(
                "_deleted_by", F.coalesce("_deleted_by", F.when(condition, code))
            )
        )
        return replace(
            ledger,
            base=ledger.frame,
            reassigned=frozenset(),
            base_shuffles=self.frame_shuffles,
        )

    def update(
        self, conditions: Mapping[str, Column], values: Mapping[str, Column]
    ) -> Ledger:
        """Assign `values` where a rule's condition holds. Only the first matching rule is recorded."""
        first_match = F.coalesce(
            *[F.when(condition, code) for code, condition in conditions.items()]
        )
        is_matched = F.expr("_hit IS NOT NULL")
        previous_values_sql = (
            f"array(struct({', '.join(EDITABLE_COLUMNS[self.table])}))"
        )
        assignments = {
            column: F.when(is_matched, value).otherwise(F.col(column))
            for column, value in values.items()
        } | {
            "_updated_by": F.expr("concat_ws(',', _updated_by, _hit)"),
            "_earlier": F.expr(
                f"IF(_hit IS NULL, _earlier, concat(_earlier, {previous_values_sql}))"
            ),
        }
        rule_code = F.when(F.isnull("_deleted_by"), first_match)
        ledger = self._then(
            lambda df: df.withColumn("_hit", rule_code)
            .withColumns(assignments)
            .drop("_hit")
        )
        return replace(ledger, reassigned=self.reassigned | values.keys())

    def shuffles(self, *columns: str) -> bool:
        """Return whether reading these columns requires shuffling the table."""
        return (
            self.base_shuffles
            if self.reassigned.isdisjoint(columns)
            else self.frame_shuffles
        )

    def rows(self, *columns: str) -> DataFrame:
        """Return the current values of `columns`, excluding deleted rows."""
        df = self.base if self.reassigned.isdisjoint(columns) else self.frame
        return df.filter("_deleted_by IS NULL").selectExpr(*map(quoted, columns))

    def touched(self) -> DataFrame:
        """Return the rows affected by any rule, including their tracking and lookup columns."""
        return self.frame.filter(_IS_TOUCHED_SQL)

    def history(self) -> DataFrame:
        """Return one record per `_rule` and affected row, with the row's values immediately after that rule."""
        steps_df = self.touched().selectExpr(
            "*", f"posexplode({_RULE_CODES_SQL}) AS (_step, _rule)"
        )
        value_exprs = [
            (
                f"IF(_step + 1 < size(_earlier), _earlier[_step + 1].{column}, {column}) AS {column}"
                if column in EDITABLE_COLUMNS.get(self.table, ())
                else quoted(column)
            )
            for column in self.columns
        ]
        return steps_df.selectExpr("_rule", *value_exprs)


def count_rule_matches(ledgers: Iterable[Ledger]) -> DataFrame:
    """Return `rule` and `n_rows` for each rule that matched rows in these ledgers."""
    tracking_df = union_all(
        ledger.frame.select("_deleted_by", "_updated_by") for ledger in ledgers
    )
    matches_df = tracking_df.filter(_IS_TOUCHED_SQL).selectExpr(
        f"explode({_RULE_CODES_SQL}) AS rule"
    )
    return matches_df.groupBy("rule").agg(F.count("*").alias("n_rows"))


def matched_rule_codes() -> Column:
    """Return the codes of the rules that matched a row of `Ledger.touched`, in execution order."""
    return F.expr(_RULE_CODES_SQL)


def original_value(column: str) -> Column:
    """Return the input value of an editable column for an updated row of `Ledger.touched`."""
    return F.expr(f"get(_earlier, 0).{column}")
