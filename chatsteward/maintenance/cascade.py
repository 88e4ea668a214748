"""Compute the combined result of all remaining maintenance passes from the first pass's changes.

After one pass, a rule can only match a row because another row has since been deleted or soft-deleted. Instead of
scanning every table once per pass, each row is assigned a deletion event (`_fate`): the pass and step that delete it,
if any.

- A row with foreign keys is deleted in the earliest pass that deletes one of its parents.
- Hard and soft deletes propagate down a reply chain by one post per pass. Resolving a chain takes O(log n) steps.
- Deleting posts or members can trigger user and channel deletions, which cascade to more posts. User, channel and post
  deletions are recomputed iteratively until they converge.

Counter and read marker updates are then replayed only for the passes that delete posts from their channel or thread.
Only ids are materialized along the way, and each table is written once regardless of the number of passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import (
    PRIVATE,
    is_live,
    is_reply,
    is_root,
    is_soft_deleted,
    counts_toward_channel_total,
)
from chatsteward.maintenance import orphans, policy, purge, repair
from chatsteward.maintenance.ledger import EARLIER_PASS, Lookup
from chatsteward.maintenance.links import (
    CATEGORIES,
    CHANNELS,
    FILES,
    POSTS,
    ROOTS,
    THREADS,
    USERS,
    ParentTable,
)
from chatsteward.maintenance.phases import ALL_RULES, STEPS, enabled
from chatsteward.maintenance.rule import Effect, Rule
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.operators.chains import propagate_to_replies
from chatsteward.operators.joins import fits_broadcast, union_all
from chatsteward.operators.sieve import Sieve
from chatsteward.session import run_concurrently

# Fall back to sequential passes if deletions have not converged after this many iterations.
MAX_ITERATIONS = 16
_NEXT_PASS, _NEVER = 2, 1 << 30
_NULL_EVENT_SQL = "CAST(NULL AS struct<pass_no: int, step: int>)"
_COUNTS = ("totalmsgcount", "totalmsgcountroot")
_TIMES = ("lastpostat", "lastrootpostat")
_CLAMP_COLUMNS_BY_RULE = {
    repair.clamp_member_counts: ("msgcount", "totalmsgcount"),
    repair.clamp_member_root_counts: ("msgcountroot", "totalmsgcountroot"),
    repair.clamp_member_last_viewed: ("lastviewedat", "lastpostat"),
}


@dataclass(frozen=True)
class CascadeResult:
    """The marked tables after the final pass, and per-rule affected row counts for each pass after the first."""

    tables: dict[str, DataFrame]
    passes: list[dict[Rule, int]]


def foresee(run: MaintenanceRun) -> CascadeResult | None:
    """Compute the remaining passes of a full run after its first pass, or return None if this optimization is invalid.

    It is invalid if a parent table loses its last row or a row with a null key, because that also breaks references
    that do not point to any row.
    """
    cascade = _Cascade(run)
    if run.rules != enabled(ALL_RULES, run.settings) or not cascade.settle_fates():
        return None
    final_tables = run.save_tables(cascade.fated_tables())
    events = union_all(df.select(F.inline("_events")) for df in final_tables.values())
    passes: list[dict[Rule, int]] = []
    for pass_no, step, n_rows in sorted(
        events.groupBy("pass_no", "step").count().collect()
    ):
        passes += [{} for _ in range(pass_no - 1 - len(passes))]
        passes[-1][ALL_RULES[step - 1]] = n_rows

    def breaks_other_references(parent: ParentTable) -> bool:
        df = final_tables[parent.table]
        deletes_null_key_row = (
            parent.can_lack_key
            and not df.filter("_is_removed AND id IS NULL").isEmpty()
        )
        return deletes_null_key_row or df.filter("_deleted_by IS NULL").isEmpty()

    tables_with_deletes = {
        rule.table
        for counts in passes
        for rule in counts
        if rule.effect is Effect.DELETE
    }
    parents = [
        parent
        for parent in (USERS, CHANNELS, POSTS, THREADS, CATEGORIES)
        if parent.table in tables_with_deletes
    ]
    if any(run_concurrently(run.spark, breaks_other_references, parents)):
        return None
    return CascadeResult(
        {
            table: df.drop("_events", "_is_removed")
            for table, df in final_tables.items()
        },
        passes,
    )


class _Cascade:
    def __init__(self, run: MaintenanceRun) -> None:
        self._run = run
        self._settings = run.settings
        self._save = run.scratch.save
        # Per parent table: the `id` of each deleted row and the `pass_no` in which the delete cascades to its children.
        self._gone: dict[ParentTable, DataFrame] = {}
        # The same for soft deletes, plus the `deleteat` that replies inherit.
        self._hidden: DataFrame | None = None

    # Interdependent deletions of users, channels and posts.

    def settle_fates(self) -> bool:
        """Recompute deletions iteratively and return whether they converged. Each iteration resolves at least one pass."""
        parent_posts, _ = run_concurrently(
            self._run.spark,
            lambda step: step(),
            [self._find_chains, self._update_places],
        )
        for _ in range(MAX_ITERATIONS):
            self._update_posts(parent_posts)
            previous = self._places()
            self._update_places()
            if (
                previous.union(self._places())
                .groupBy("kind", "id", "pass_no")
                .count()
                .filter("count = 1")
                .isEmpty()
            ):
                return True
        return False

    def _places(self) -> DataFrame:
        parents = [parent for parent in (USERS, CHANNELS) if parent in self._gone]
        return union_all(
            self._gone[parent].withColumn("kind", F.lit(parent.name))
            for parent in parents
        )

    def _find_chains(self) -> DataFrame:
        """Return the posts that have replies. Those deleted at the end of the first pass have only their id set."""
        parent_ids = (
            self._rows("posts").filter(is_reply()).selectExpr("rootid AS id").distinct()
        )
        posts = self._rows("posts").selectExpr(
            "id", "rootid", "userid", "channelid", "deleteat", "true AS is_present"
        )
        if self._run.is_large("posts"):
            parent_ids = self._save(parent_ids)
            posts = posts.filter(Sieve.of(parent_ids).passes("id"))
        parent_posts = self._save(parent_ids.join(posts, "id", "left"))
        soft_deletes = parent_posts.select(
            "id",
            "rootid",
            F.when(is_soft_deleted(), _NEXT_PASS).alias("pass_no"),
            "deleteat",
        )
        self._hidden = propagate_to_replies(soft_deletes, self._run.scratch)
        return parent_posts

    def _update_posts(self, parent_posts: DataFrame) -> None:
        self._gone.pop(ROOTS, None)
        deletion_pass = F.when(F.isnull("is_present"), _NEXT_PASS).otherwise(
            F.col("_fate.pass_no")
        )
        direct_deletes = self._fated_posts(parent_posts).select(
            "id", "rootid", deletion_pass.alias("pass_no")
        )
        self._gone[ROOTS] = propagate_to_replies(direct_deletes, self._run.scratch)

    def _update_places(self) -> None:
        if self._settings.enforce_policy:
            self._gone[USERS] = self._save(_get_deletion_passes(self._fated_users()))
        channels = self._rows("channels").filter(self._can_fall())
        self._gone[CHANNELS] = self._save(
            _get_deletion_passes(self._fated_channels(channels))
        )

    def _can_fall(self) -> Column:
        is_inactive = policy.is_inactive_chat(self._settings, F.lit(-(1 << 63)))
        is_unapproved = policy.is_unapproved(
            self._settings, F.lit(self._settings.placeholder_user)
        )
        return (F.col("type") == PRIVATE) | is_inactive | is_unapproved

    def _fated_posts(self, posts: DataFrame) -> DataFrame:
        purge_event = self._event(
            purge.purge_deleted_posts,
            F.when(purge.is_past_grace_period(self._settings), _NEXT_PASS),
        )
        return self._with_fate("posts", posts, purge_event)

    def _timed_posts(self) -> DataFrame:
        """Return all posts with the current estimate of their deletion pass in `pass_no`."""
        posts = self._rows("posts")
        if ROOTS not in self._gone:
            return posts.withColumn("pass_no", F.lit(_NEVER))
        return self._fated_posts(posts).withColumn(
            "pass_no", F.coalesce("_fate.pass_no", F.lit(_NEVER))
        )

    def _fated_users(self) -> DataFrame:
        """Schedule each unverified user's deletion one pass after their own and all authorless recent posts are deleted."""
        recent_posts = (
            self._timed_posts()
            .filter(policy.is_recent_post(self._settings))
            .selectExpr("userid AS id", "pass_no")
        )
        unverified = (
            self._rows("users")
            .filter(policy.is_unverified(self._settings))
            .selectExpr("id", "true AS is_due")
        )
        last_pass = F.greatest(F.max("pass_no"), F.lit(1)).alias("last")
        users = (
            union_all([recent_posts, unverified])
            .groupBy("id")
            .agg(F.max("is_due").alias("is_due"), last_pass)
        )
        last_pass = F.greatest(
            "last", recent_posts.filter(F.isnull("id")).agg(F.max("pass_no")).scalar()
        )
        pass_no = F.when(F.col("is_due") & (last_pass < _NEVER), last_pass + 1)
        return users.select(
            "id", self._event(policy.purge_unverified_users, pass_no).alias("_fate")
        )

    def _fated_channels(self, channels: DataFrame) -> DataFrame:
        """Add `_fate`, `_history` (counters after each pass that changes them) and `_inherited` (creator deletion pass)."""
        channels = self._with_history(
            Lookup("_members", "id", self._departures()).joined_to(channels)
        )
        channels = self._with_parent(channels, "creatorid", USERS, "_creator")
        channels = channels.withColumn(
            "_inherited", F.when(F.col("creatorid") != "", F.col("_creator.pass_no"))
        )
        solo_from, empty_from = (
            F.coalesce(f"_members.{name}", F.lit(_NEXT_PASS))
            for name in ("alone_from", "empty_from")
        )

        def get_idle_purge_pass(state: Column, index: Column) -> Column:
            first_pass = F.greatest(solo_from, state["pass_no"] + 1)
            last_pass = F.get("_history", index + 1)["pass_no"]
            is_inactive = policy.is_inactive_chat(self._settings, state["lastpostat"])
            return F.when(
                is_inactive & (first_pass <= F.coalesce(last_pass, F.lit(_NEVER))),
                first_pass,
            )

        is_unapproved = policy.is_unapproved(
            self._settings, F.lit(self._settings.placeholder_user)
        )
        pass_by_rule = {
            policy.purge_idle_solo_channels: F.array_min(
                F.transform("_history", get_idle_purge_pass)
            ),
            policy.purge_unapproved_channels: F.when(
                is_unapproved, F.col("_inherited")
            ),
            orphans.orphan_private_channels: F.when(
                (F.col("type") == PRIVATE) & (empty_from <= _NEVER), empty_from
            ),
        }
        return self._with_fate(
            "channels",
            channels,
            *(self._event(rule, pass_no) for rule, pass_no in pass_by_rule.items()),
        )

    def _departures(self) -> DataFrame:
        """Return, per channel `id` with members, the first pass with at most one member and the first with none."""
        members = self._with_parent(
            self._rows("channelmembers"), "userid", USERS, "_user"
        )
        # Only the last two deletions matter, so collect at most two members per pass.
        deletion_counts = members.groupBy(
            "channelid", F.coalesce("_user.pass_no", F.lit(_NEVER)).alias("pass_no")
        ).count()
        passes_desc = "sort_array(flatten(collect_list(array_repeat(pass_no + 1, int(least(count, 2))))), false)"
        return deletion_counts.groupBy(F.col("channelid").alias("id")).agg(
            F.expr(f"get({passes_desc}, 1) AS alone_from"),
            F.expr(f"get({passes_desc}, 0) AS empty_from"),
        )

    def _with_history(self, channels: DataFrame) -> DataFrame:
        """Add `_history`, pre-aggregating posts by channel and deletion pass so recounts need only those aggregates."""
        aggregations = (
            F.count_if(counts_toward_channel_total()),
            F.count_if(counts_toward_channel_total() & is_root()),
            F.max("createat"),
            F.max(F.when(is_root(), F.col("createat"))),
        )
        fields = ("pass_no", *_COUNTS, *_TIMES)
        initial_history = f"array(struct(1 AS {', '.join(fields)}))"
        if ROOTS not in self._gone:
            return channels.withColumn("_history", F.expr(initial_history))
        cohorts = (
            self._timed_posts()
            .groupBy("channelid", "pass_no")
            .agg(*aggregations)
            .toDF("id", *fields)
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("cohorts"))
            .filter(F.col("cohorts")[0]["pass_no"] < _NEVER)
        )
        remaining = "filter(_posts.cohorts, other -> other.pass_no > lost.pass_no)"
        counts = [
            f"aggregate({remaining}.{name}, 0L, (sum, n) -> sum + n) AS {name}"
            for name in _COUNTS
        ]
        latest_times = {
            name: f"coalesce(array_max({remaining}.{name}), 0)" for name in _TIMES
        }
        needs_rewind = " OR ".join(
            f"element_at(past, -1).{name} > {time}"
            for name, time in latest_times.items()
        )
        times = [
            f"IF({needs_rewind}, {time}, element_at(past, -1).{name}) AS {name}"
            for name, time in latest_times.items()
        ]
        state_schema = ", ".join(
            ["pass_no: int", *(f"{name}: bigint" for name in fields[1:])]
        )
        history = f"""aggregate(
            filter(_posts.cohorts, cohort -> cohort.pass_no < {_NEVER}),
            CAST({initial_history} AS array<struct<{state_schema}>>),
            (past, lost) -> concat(past, array(struct(lost.pass_no AS pass_no, {", ".join(counts + times)}))))"""
        channels = Lookup("_posts", "id", cohorts).joined_to(channels)
        return channels.withColumn(
            "_history", F.expr(f"coalesce({history}, {initial_history})")
        )

    # Final table states derived from those deletions.

    def fated_tables(self) -> dict[str, DataFrame]:
        """Return the final state of each table that can still change, with the `_events` applied to each row."""
        posts = self._timed_posts()
        categories = self._with_fate(
            "sidebarcategories", self._rows("sidebarcategories")
        )
        materialized = self._run.scratch.save_all(
            {
                "posts": _get_deletion_passes(posts),
                "files": _get_parent_deletion_passes(FILES, posts),
                "categories": _get_parent_deletion_passes(CATEGORIES, categories),
                "channels": self._fated_channels(self._rows("channels")),
            }
        )
        self._gone |= {
            parent: materialized[parent.name] for parent in (POSTS, FILES, CATEGORIES)
        }
        custom_builders = {
            "users": self._last_users,
            "posts": self._last_posts,
            "threads": self._last_threads,
            "channels": lambda: self._last_channels(materialized["channels"]),
            "channelmembers": lambda: self._last_members(materialized["channels"]),
        }

        def build_final_state(table: str) -> DataFrame:
            if table in custom_builders:
                return custom_builders[table]()
            return self._ended(table, self._with_fate(table, self._rows(table)))

        child_tables = [
            rule.table
            for rule in self._run.rules
            if any(link.parent in self._gone for link in rule.links)
        ]
        tables = list(dict.fromkeys([*custom_builders, *child_tables]))
        return dict(
            zip(
                tables,
                run_concurrently(self._run.spark, build_final_state, tables),
                strict=True,
            )
        )

    def _last_users(self) -> DataFrame:
        users = self._with_parent(self._rows("users"), "id", USERS, "_own")
        deletion_event = self._event(
            policy.purge_unverified_users, F.col("_own.pass_no")
        )
        return self._ended("users", users.withColumn("_fate", deletion_event))

    def _last_posts(self) -> DataFrame:
        """Return the final posts. Earlier deletions remain as marked rows, as publishing subtracts them from the input."""
        posts = self._with_parent(
            self._timed_posts(), "rootid", POSTS, "_root", is_reply()
        )
        posts = _join_lookup(posts, "rootid", self._hidden, "_hidden", is_reply())
        root_exists = F.col("_hidden.pass_no") < F.coalesce(
            "_root.pass_no", F.lit(_NEVER)
        )
        soft_delete_pass = F.when(is_live() & root_exists, F.col("_hidden.pass_no"))
        values = {
            "deleteat": F.when(
                soft_delete_pass.isNotNull(), F.col("_hidden.deleteat")
            ).otherwise(F.col("deleteat"))
        }
        final_posts = self._ended(
            "posts",
            posts,
            [F.array(self._event(repair.propagate_reply_deletes, soft_delete_pass))],
            values,
        )
        return union_all(
            [final_posts, self._marked("posts").filter("_deleted_by IS NOT NULL")]
        )

    def _last_threads(self) -> DataFrame:
        """Return the final threads, rebuilding a summary in each pass that deletes some but not all of its replies."""
        posts = _join_lookup(
            self._rows("posts"), "rootid", self._hidden, "_hidden", is_reply()
        )
        soft_deleted_roots = posts.select(
            "id",
            F.when(is_soft_deleted(), _NEXT_PASS)
            .otherwise(F.col("_hidden.pass_no") + 1)
            .alias("pass_no"),
            F.when(is_soft_deleted(), F.col("deleteat"))
            .otherwise(F.col("_hidden.deleteat"))
            .alias("deleteat"),
        ).filter("pass_no IS NOT NULL")
        replies = (
            self._timed_posts()
            .filter(is_reply())
            .groupBy(F.col("rootid").alias("id"), "userid", "pass_no")
            .count()
            .groupBy("id")
            .agg(
                F.collect_list(F.struct("userid", "pass_no", "count")).alias("cohorts"),
                F.collect_set("pass_no").alias("passes"),
            )
            .filter("size(passes) > 1")
        )
        threads = self._with_fate("threads", self._rows("threads"))
        for alias, source in (("_root", soft_deleted_roots), ("_replies", replies)):
            threads = Lookup(alias, "postid", source).joined_to(threads)

        def cohorts_after_sql(pass_no: str) -> str:
            return f"filter(_replies.cohorts, cohort -> cohort.pass_no > {pass_no})"

        def authors_after_sql(pass_no: str) -> str:
            return f"sort_array(array_distinct(array_compact({cohorts_after_sql(pass_no)}.userid)))"

        authors_changed = f"{authors_after_sql('p')} != {authors_after_sql('1')}"
        is_stale = (
            f"replycount IS NOT NULL OR participants IS NOT NULL AND {authors_changed}"
        )
        rebuild_passes = f"filter(_replies.passes, p -> p < array_max(_replies.passes) AND ({is_stale}))"
        threads = threads.withColumn(
            "_rebuilds", F.expr(f"coalesce({rebuild_passes}, array())")
        )
        threads = threads.withColumn("_last", F.array_max("_rebuilds"))
        summary_exprs = {
            "replycount": f"aggregate({cohorts_after_sql('_last')}.count, 0L, (sum, n) -> sum + n)",
            "participants": f"to_json({authors_after_sql('_last')})",
        }
        soft_delete_pass = F.when(is_live("threaddeleteat"), F.col("_root.pass_no"))
        values = {
            name: F.expr(f"IF(_last IS NULL, {name}, {value})")
            for name, value in summary_exprs.items()
        }
        values["threaddeleteat"] = F.nvl2(
            soft_delete_pass, "_root.deleteat", "threaddeleteat"
        )
        updates = [
            F.array(self._event(repair.propagate_thread_deletes, soft_delete_pass)),
            self._events(repair.rebuild_thread_summaries, "_rebuilds"),
        ]
        return self._ended("threads", threads, updates, values)

    def _last_channels(self, channels: DataFrame) -> DataFrame:
        def changed_passes_sql(columns: Sequence[str]) -> str:
            is_unchanged = " AND ".join(
                f"state.{name} <=> get(_history, n - 1).{name}" for name in columns
            )
            return f"filter(_history, (state, n) -> n > 0 AND NOT ({is_unchanged})).pass_no"

        updates = [
            F.array(self._event(policy.reassign_channel_creators, F.col("_inherited"))),
            self._events(repair.rebuild_channel_counts, changed_passes_sql(_COUNTS)),
            self._events(repair.rewind_channel_last_post, changed_passes_sql(_TIMES)),
        ]
        values = {
            name: F.element_at("_history", -1)[name] for name in (*_COUNTS, *_TIMES)
        }
        values["creatorid"] = F.nvl2(
            "_inherited", F.lit(self._settings.placeholder_user), "creatorid"
        )
        return self._ended("channels", channels, updates, values)

    def _last_members(self, channels: DataFrame) -> DataFrame:
        """Return the final members, clamping a read marker in each pass where its counter hits a new minimum below it."""
        histories = channels.filter("size(_history) > 1").select("id", "_history")
        members = self._with_fate("channelmembers", self._rows("channelmembers"))
        members = Lookup("_channel", "channelid", histories).joined_to(members)
        updates = []
        values = {}
        for rule, (marker, counter) in _CLAMP_COLUMNS_BY_RULE.items():
            limits = f"_channel._history.{counter}"
            needs_clamp = f"state.{counter} < {marker} AND state.{counter} < least({marker}, array_min(slice({limits}, 1, n)))"
            updates.append(
                self._events(
                    rule,
                    f"filter(_channel._history, (state, n) -> {needs_clamp}).pass_no",
                )
            )
            values[marker] = F.expr(
                f"IF({marker} > array_min({limits}), array_min({limits}), {marker})"
            )
        return self._ended("channelmembers", members, updates, values)

    # Table access and event helpers.

    def _marked(self, table: str) -> DataFrame:
        return self._run.marked([table])[table]

    def _rows(self, table: str) -> DataFrame:
        return self._run.as_last_stored(table)

    def _event(self, rule: Rule, pass_no: Column) -> Column:
        """Build a (pass_no, step) struct that sorts in execution order; null if `pass_no` is null or `rule` is disabled."""
        if rule not in self._run.rules:
            return F.expr(_NULL_EVENT_SQL)
        return F.when(
            pass_no.isNotNull(),
            F.struct(pass_no.alias("pass_no"), F.lit(STEPS[rule]).alias("step")),
        )

    def _events(self, rule: Rule, passes_sql: str) -> Column:
        return F.transform(
            F.expr(f"coalesce({passes_sql}, array())"),
            lambda pass_no: self._event(rule, pass_no),
        )

    def _with_parent(
        self,
        df: DataFrame,
        key: str,
        parent: ParentTable,
        alias: str,
        only: Column | None = None,
    ) -> DataFrame:
        if parent not in self._gone:
            return df.withColumn(alias, F.expr(_NULL_EVENT_SQL))
        return _join_lookup(df, key, self._gone[parent], alias, only)

    def _with_fate(self, table: str, df: DataFrame, *extra_events: Column) -> DataFrame:
        """Add `_fate`, the row's earliest deletion event from either a broken foreign key or `extra_events`."""
        events = [F.expr(_NULL_EVENT_SQL), *extra_events]
        joined_aliases = set()
        for rule in self._run.rules:
            for link in rule.links if rule.table == table else ():
                if link.parent in self._gone:
                    if link.alias not in joined_aliases:
                        df = self._with_parent(
                            df, link.column, link.parent, link.alias, link.joined_rows
                        )
                        joined_aliases.add(link.alias)
                    events.append(
                        self._event(
                            rule, F.expr(f"IF({link.only}, {link.alias}.pass_no, NULL)")
                        )
                    )
        return df.withColumn("_fate", F.least(*events) if events[1:] else events[0])

    def _ended(
        self,
        table: str,
        df: DataFrame,
        updates: Sequence[Column] = (),
        values: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the table's marked rows with their final `values`, discarding `updates` after a row's deletion."""
        events = F.concat(*updates, F.array("_fate"))
        events = F.filter(events, lambda event: event <= F.coalesce("_fate", event))
        audit_columns = {
            "_deleted_by": F.expr(f"IF(_is_removed, '{EARLIER_PASS}', NULL)"),
            "_updated_by": F.expr(
                f"IF(size(_events) > 0, ',{EARLIER_PASS}', _updated_by)"
            ),
        }
        df = df.withColumns(
            {"_events": events, "_is_removed": F.isnotnull("_fate")}
            | dict(values or {})
        )
        output_columns = {*self._marked(table).columns, "_events", "_is_removed"}
        return df.withColumns(audit_columns).drop(
            *(name for name in df.columns if name not in output_columns)
        )


def _join_lookup(
    df: DataFrame, key: str, stored: DataFrame, alias: str, only: Column | None = None
) -> DataFrame:
    return Lookup(alias, key, stored, only, fits_broadcast(stored)).joined_to(df)


def _get_deletion_passes(df: DataFrame) -> DataFrame:
    return df.select("id", "_fate.pass_no").filter("pass_no IS NOT NULL")


def _get_parent_deletion_passes(parent: ParentTable, df: DataFrame) -> DataFrame:
    """Return each parent id's deletion pass. An id shared by several rows is deleted with the last of them."""
    parent_ids = parent.ids(
        df, F.coalesce("_fate.pass_no", F.lit(_NEVER)).alias("pass_no")
    )
    return (
        parent_ids.groupBy("id")
        .agg(F.max("pass_no").alias("pass_no"))
        .filter(F.col("pass_no") < _NEVER)
    )
