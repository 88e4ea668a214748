"""Trace each post deleted by maintenance to the root cause of its cascading delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsteward.functions.predicates import is_live
from chatsteward.maintenance import orphans, purge
from chatsteward.maintenance.phases import ALL_RULES, STEPS
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.operators.joins import lookup, union_all

# Later rules never delete posts, and rules on other tables do not affect these rules.
ROOT_CAUSE_RULES = tuple(
    rule
    for rule in ALL_RULES[: STEPS[orphans.orphan_replies]]
    if rule.table in ("users", "channels", "posts")
)
ABSENT = "absent"


def find_deletion_causes(run: MaintenanceRun) -> DataFrame:
    """Return the posts deleted by a run of `ROOT_CAUSE_RULES`, each with the row that triggered its deletion."""

    def get_deletion_status(table: str, key: str) -> DataFrame:
        return marked_tables[table].select(
            F.col("id").alias(key), F.struct("_deleted_by").alias(table)
        )

    marked_tables = run.marked(["users", "channels", "posts"])
    deleted_posts = run.scratch.save(
        marked_tables["posts"]
        .filter(F.isnotnull("_deleted_by"))
        .select(
            "id",
            F.col("_deleted_by").alias("rule"),
            is_live().alias("was_live"),
            "channelid",
            "userid",
            "rootid",
        )
    )
    is_orphan_reply = F.col("rule") == orphans.orphan_replies.code

    # A null channel id counts as a dangling reference only if the channels table is empty.
    is_channel_missing = F.when(
        F.isnull("channelid"), run.read("channels", "id").isEmpty()
    ).otherwise(F.isnull("channels") | F.isnotnull("channels._deleted_by"))
    cause = (
        F.when(
            F.col("rule") == purge.purge_deleted_posts.code,
            _build_cause_struct("posts", "id", F.col("rule")),
        )
        .when(
            is_channel_missing,
            _build_cause_struct("channels", "channelid", F.col("channels._deleted_by")),
        )
        .otherwise(_build_cause_struct("users", "userid", F.col("users._deleted_by")))
    )
    direct_deletes = lookup(
        deleted_posts.filter(~is_orphan_reply),
        get_deletion_status("channels", "channelid"),
        "channelid",
    )
    direct_deletes = lookup(
        direct_deletes, get_deletion_status("users", "userid"), "userid"
    )
    direct_deletes = run.scratch.save(
        direct_deletes.select("id", "rule", "was_live", cause.alias("cause"))
    )

    replies = lookup(
        deleted_posts.filter(is_orphan_reply),
        direct_deletes.selectExpr("id AS rootid", "cause"),
        "rootid",
    )
    replies = replies.withColumn(
        "cause",
        F.coalesce("cause", _build_cause_struct("posts", "rootid", F.lit(None))),
    )
    return union_all([direct_deletes, replies]).select(
        "id", "rule", "was_live", "cause.*"
    )


def _build_cause_struct(table: str, key: str, deleted_by: Column) -> Column:
    rule = F.coalesce(deleted_by, F.lit(ABSENT))
    return F.struct(
        F.lit(table).alias("cause_table"),
        F.col(key).alias("cause_id"),
        rule.alias("cause_rule"),
    )
