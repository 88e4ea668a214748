"""Row-by-row reference implementation of table maintenance, used to verify the Spark rules independently."""

from __future__ import annotations

import copy
import json
import re
from collections import defaultdict
from datetime import datetime

from chatsteward.functions.clock import days_before, to_epoch_ms, months_before
from chatsteward.maintenance.expiry import EXPIRABLE_SYSTEM_TYPES, INVITATION_TYPES
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.schemas import SCHEMAS
from tests.support import HOUSE_BOT, PLACEHOLDER

# Maps each simple orphan rule to its table and foreign key columns.
_ORPHAN_RULE_FOREIGN_KEYS = {
    "orphan_reactions": ("reactions", "postid userid"),
    "orphan_post_priorities": ("postspriority", "postid"),
    "orphan_acknowledgements": ("postacknowledgements", "postid userid"),
    "orphan_channel_members": ("channelmembers", "channelid userid"),
    "orphan_member_history": ("channelmemberhistory", "channelid userid"),
    "orphan_team_members": ("teammembers", "userid"),
    "orphan_group_members": ("groupmembers", "groupid userid"),
    "orphan_statuses": ("status", "userid"),
    "orphan_sidebar_categories": ("sidebarcategories", "teamid userid"),
    "orphan_sidebar_channels": ("sidebarchannels", "channelid categoryid"),
    "orphan_sessions": ("sessions", "userid"),
    "orphan_preferences": ("preferences", "userid"),
}
_PARENT_TABLES = dict(
    postid="posts",
    userid="users",
    channelid="channels",
    teamid="teams",
    groupid="usergroups",
    categoryid="sidebarcategories",
)


def null_safe_less_than(a: int | None, b: int | None) -> bool:
    return a is not None and b is not None and a < b


def try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def normalize_row(table: str, row: dict) -> tuple:
    """Return the row's values in schema order, with valid JSON formatted consistently."""
    normalized_json = {
        name: json.dumps(try_parse_json(row[name]))
        for name in ("props", "participants")
        if try_parse_json(row.get(name))
    }
    return tuple((row | normalized_json)[name] for name in SCHEMAS[table].names)


def properties(post: dict) -> dict:
    value = try_parse_json(post["props"])
    return value if isinstance(value, dict) else {}


class RowModel:
    """In-memory reference model. `log` holds a (rule name, row copy) pair for each match in the latest pass."""

    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.tables = copy.deepcopy(tables)
        self.log: list[tuple[str, dict]] = []

    def one_pass(self, now: datetime = EXAMPLE_SITE.now) -> RowModel:
        self.log, self._now = [], now
        for phase in (
            self._policy,
            self._purge,
            self._orphans,
            self._expiry,
            self._threads,
            self._repair,
        ):
            phase()
        return self

    def _ago(self, days: int) -> int:
        return days_before(self._now, days)

    def _delete(self, rule, table, predicate) -> None:
        flagged_rows = [(bool(predicate(row)), row) for row in self.tables[table]]
        self.log += [(rule, row) for matched, row in flagged_rows if matched]
        self.tables[table] = [row for matched, row in flagged_rows if not matched]

    def _update(self, rule, table, get_updates) -> None:
        for row in self.tables[table]:
            if updates := get_updates(row):
                row.update(updates)
                self.log.append((rule, dict(row)))

    def _by(self, table, column) -> dict[str, list[dict]]:
        groups = defaultdict(list)
        for row in self.tables[table]:
            groups[row[column]].append(dict(row))
        return groups

    def _lost(self, table, column="id"):
        parent_keys = {row[column] for row in self.tables[table]}
        return lambda value: not parent_keys or (
            value is not None and not parent_keys & {value, None}
        )

    def _policy(self) -> None:
        cutoff = self._ago(31)
        recent_authors = {
            post["userid"]
            for post in self.tables["posts"]
            if null_safe_less_than(cutoff, post["createat"])
        }
        self._delete(
            "purge_unverified_users",
            "users",
            lambda u: u["emailverified"] is False
            and null_safe_less_than(u["updateat"], cutoff)
            and not recent_authors & {u["id"], None},
        )
        sessions = self._by("sessions", "userid")
        status = self._by("status", "userid")
        idle_policies = {
            "guest": ("system_guest", self._ago(91)),
            "user": ("", months_before(self._now, 48)),
        }
        author_update = {"userid": PLACEHOLDER}
        for user_type, (role, idle_cutoff) in idle_policies.items():
            idle_user_ids = set()
            for user in self.tables["users"]:
                activity_times = {
                    row["lastactivityat"]
                    for row in sessions[user["id"]] + status[user["id"]]
                }
                last_activity = max(
                    {user["updateat"], *activity_times} - {None}, default=None
                )
                if role in (user["roles"] or "") and null_safe_less_than(
                    last_activity, idle_cutoff
                ):
                    idle_user_ids.add(user["id"])
            self._update(
                f"reassign_idle_{user_type}_posts",
                "posts",
                lambda p: p["userid"] in idle_user_ids and author_update,
            )
            self._delete(
                f"purge_idle_{user_type}s", "users", lambda u: u["id"] in idle_user_ids
            )

        valid_creator_ids = {None, "", *self._by("users", "id")}
        members = self._by("channelmembers", "channelid")
        year_ago = months_before(self._now, 12)
        self._update(
            "reassign_channel_creators",
            "channels",
            lambda c: c["creatorid"] not in valid_creator_ids
            and {"creatorid": PLACEHOLDER},
        )
        self._delete(
            "purge_idle_solo_channels",
            "channels",
            lambda c: c["type"] != "O"
            and len(members[c["id"]]) < 2
            and all(
                null_safe_less_than(c[timestamp_col], year_ago)
                for timestamp_col in ("lastpostat", "updateat")
            ),
        )
        self._delete(
            "purge_unapproved_channels",
            "channels",
            lambda c: (c["teamid"], c["type"]) == (EXAMPLE_SITE.managed_team, "O")
            and c["creatorid"] not in (None, "", HOUSE_BOT),
        )

    def _purge(self) -> None:
        cutoff = self._ago(31)
        self._delete(
            "purge_old_audits",
            "audits",
            lambda r: null_safe_less_than(r["createat"], cutoff),
        )
        self._delete(
            "purge_old_jobs",
            "jobs",
            lambda r: null_safe_less_than(r["createat"], cutoff)
            and r["status"] == "success",
        )
        self._delete(
            "purge_old_link_metadata",
            "linkmetadata",
            lambda r: null_safe_less_than(r["timestamp"], cutoff),
        )
        self._delete(
            "purge_old_member_history",
            "channelmemberhistory",
            lambda r: null_safe_less_than(r["leavetime"], cutoff),
        )
        self._delete(
            "purge_deleted_posts",
            "posts",
            lambda r: r["deleteat"] and r["deleteat"] < self._ago(14),
        )
        self._delete(
            "purge_deleted_drafts",
            "drafts",
            lambda r: r["deleteat"] or r["message"] == "",
        )
        self._delete(
            "purge_deleted_team_members",
            "teammembers",
            lambda r: r["deleteat"]
            or {r["schemeuser"], r["schemeadmin"], r["schemeguest"]} == {False},
        )
        soft_delete_tables = dict(
            channels="channels",
            emoji="emoji",
            reactions="reactions",
            groups="usergroups",
            commands="commands",
            group_members="groupmembers",
            outgoing_hooks="outgoingwebhooks",
            incoming_hooks="incomingwebhooks",
        )
        for name, table in soft_delete_tables.items():
            self._delete(f"purge_deleted_{name}", table, lambda r: r["deleteat"])

    def _sweep(
        self, rule, table, foreign_keys, extra_predicate=lambda row: False
    ) -> None:
        checks = {
            column: self._lost(_PARENT_TABLES[column])
            for column in foreign_keys.split()
        }
        self._delete(
            rule,
            table,
            lambda r: extra_predicate(r)
            or any(is_missing(r[column]) for column, is_missing in checks.items()),
        )

    def _orphans(self) -> None:
        is_team_missing = self._lost("teams")
        members = self._by("channelmembers", "channelid")
        self._sweep("orphan_commands", "commands", "teamid")
        self._delete(
            "orphan_channels",
            "channels",
            lambda c: c["teamid"] != "" and is_team_missing(c["teamid"]),
        )
        self._delete(
            "orphan_private_channels",
            "channels",
            lambda c: c["type"] == "P" and not members[c["id"]],
        )
        self._sweep("orphan_posts", "posts", "channelid userid")
        is_root_missing = self._lost("posts")
        self._delete(
            "orphan_replies",
            "posts",
            lambda p: p["rootid"] and is_root_missing(p["rootid"]),
        )
        self._sweep(
            "orphan_threads", "threads", "postid", lambda t: t["replycount"] == 0
        )
        is_thread_missing = self._lost("threads", "postid")
        self._sweep(
            "orphan_thread_members",
            "threadmemberships",
            "postid userid",
            lambda r: is_thread_missing(r["postid"]),
        )
        for rule, (table, foreign_keys) in _ORPHAN_RULE_FOREIGN_KEYS.items():
            self._sweep(rule, table, foreign_keys)
        file_id_lists = [
            post["fileids"]
            for post in self.tables["posts"]
            if post["fileids"] is not None
        ]
        referenced_file_ids = {
            file_id.strip(" ")
            for text in file_id_lists
            for file_id in re.sub(r'["\[\]]', "", text).split(",")
        }
        self._delete(
            "orphan_file_records",
            "fileinfo",
            lambda f: f["id"] not in referenced_file_ids,
        )
        for kind, category, parent_table, exempt_name in (
            ("direct", "direct_channel_show", "users", None),
            ("view_time", "channel_approximate_view_time", "channels", ""),
            ("favorite", "favorite_channel", "channels", None),
            ("flagged", "flagged_post", "posts", None),
        ):
            valid_names = {exempt_name, *self._by(parent_table, "id")}
            rule = f"orphan_{kind}_preferences"
            self._delete(
                rule,
                "preferences",
                lambda r: r["category"] == category and r["name"] not in valid_names,
            )

    def _expiry(self) -> None:
        def is_expired(post: dict, days: int) -> bool:
            return post["ispinned"] is False and null_safe_less_than(
                post["createat"], self._ago(days)
            )

        def expire(rule, predicate) -> None:
            timestamps = dict.fromkeys(("deleteat", "updateat"), to_epoch_ms(self._now))
            self._update(
                rule,
                "posts",
                lambda p: not p["deleteat"] and predicate(p) and timestamps,
            )

        expire(
            "expire_system_messages",
            lambda p: p["type"] in EXPIRABLE_SYSTEM_TYPES
            or (
                p["type"] in INVITATION_TYPES
                and properties(p).get("userId") == HOUSE_BOT
            ),
        )
        for name, marker, days in (
            ("bot_day", "BOT-AUTODELETE-DAY", 2),
            ("bot_week", "BOT-AUTODELETE-WEEK", 7),
            ("any", "AUTODELETE.*", 31),
            ("day", "AUTODELETE-DAY", 2),
            ("week", "AUTODELETE-WEEK", 7),
        ):
            match_marker = re.compile(f"``{marker}``", re.DOTALL).match
            expire(
                f"expire_{name}_markers",
                lambda p: is_expired(p, days) and match_marker(p["message"] or ""),
            )
        key = "somecleaner_autodelete"
        expire(
            "expire_day_props",
            lambda p: is_expired(p, 1) and properties(p).get(key) == "day",
        )
        expire(
            "expire_week_props",
            lambda p: is_expired(p, 7) and properties(p).get(key) == "week",
        )
        expire("expire_any_props", lambda p: is_expired(p, 31) and key in properties(p))

    def _threads(self) -> None:
        deletion_times = {
            post["id"]: post["deleteat"]
            for post in self.tables["posts"]
            if post["deleteat"]
        }
        for rule, table, join_key, timestamp_col in (
            ("propagate_thread_deletes", "threads", "postid", "threaddeleteat"),
            ("propagate_reply_deletes", "posts", "rootid", "deleteat"),
        ):
            self._update(
                rule,
                table,
                lambda r: not r[timestamp_col]
                and r[join_key] in deletion_times
                and {timestamp_col: deletion_times[r[join_key]]},
            )
        replies_by_root = self._by("posts", "rootid")

        def get_summary_updates(thread):
            replies = replies_by_root[thread["postid"]]
            authors = sorted({post["userid"] for post in replies} - {None})
            participants_differ = (
                thread["participants"] is not None
                and try_parse_json(thread["participants"]) != authors
            )
            is_stale = participants_differ or thread["replycount"] not in (
                None,
                len(replies),
            )
            return (
                replies
                and is_stale
                and dict(replycount=len(replies), participants=json.dumps(authors))
            )

        self._update("rebuild_thread_summaries", "threads", get_summary_updates)

    def _repair(self) -> None:
        posts_by_channel = self._by("posts", "channelid")

        def get_count_updates(channel):
            counted_posts = [
                post
                for post in posts_by_channel[channel["id"]]
                if post["originalid"] == ""
                and post["type"] is not None
                and not re.match("system.", post["type"])
            ]
            counts = dict(
                totalmsgcount=len(counted_posts),
                totalmsgcountroot=sum(not p["rootid"] for p in counted_posts),
            )
            return (
                any(channel[name] != value for name, value in counts.items()) and counts
            )

        def get_last_post_updates(channel):
            timestamped_posts = [
                post
                for post in posts_by_channel[channel["id"]]
                if post["createat"] is not None
            ]
            timestamps = dict(
                lastpostat=max(
                    (post["createat"] for post in timestamped_posts), default=0
                ),
                lastrootpostat=max(
                    (
                        post["createat"]
                        for post in timestamped_posts
                        if not post["rootid"]
                    ),
                    default=0,
                ),
            )
            return (
                any(
                    null_safe_less_than(value, channel[name])
                    for name, value in timestamps.items()
                )
                and timestamps
            )

        self._update("rebuild_channel_counts", "channels", get_count_updates)
        self._update("rewind_channel_last_post", "channels", get_last_post_updates)
        for rule, member_col, channel_col in (
            ("clamp_member_counts", "msgcount", "totalmsgcount"),
            ("clamp_member_root_counts", "msgcountroot", "totalmsgcountroot"),
            ("clamp_member_last_viewed", "lastviewedat", "lastpostat"),
        ):
            get_limit = {
                channel["id"]: channel[channel_col]
                for channel in self.tables["channels"]
            }.get
            self._update(
                rule,
                "channelmembers",
                lambda m: null_safe_less_than(get_limit(m["channelid"]), m[member_col])
                and {member_col: get_limit(m["channelid"])},
            )

        public_channels = [
            channel for channel in self.tables["channels"] if channel["type"] == "O"
        ]
        public_columns = SCHEMAS["publicchannels"].names
        self.tables["publicchannels"] = [
            {name: channel.get(name) for name in public_columns}
            for channel in public_channels
        ]
        self.log += [
            ("refresh_public_channels", row) for row in self.tables["publicchannels"]
        ]
        regular_channel_ids = {
            c["id"]
            for c in self.tables["channels"]
            if c["type"] not in (None, "D", "G")
        }
        self._delete(
            "purge_misfiled_group_preferences",
            "preferences",
            lambda r: r["category"] == "group_channel_show"
            and r["name"] in regular_channel_ids,
        )
        non_guest_ids = {
            user["id"]
            for user in self.tables["users"]
            if user["roles"] not in (None, "system_guest")
        }
        self._update(
            "promote_former_guests",
            "channelmembers",
            lambda m: m["schemeguest"]
            and m["userid"] in non_guest_ids
            and dict(schemeuser=True, schemeguest=False),
        )
        self._update("strip_post_prop", "posts", _strip_props)
        self._update(
            "reset_sidebar_sorting",
            "sidebarcategories",
            lambda r: r["type"] == "channels" and r["sorting"] and {"sorting": ""},
        )
        channel_category_ids = {
            row["id"] for row in self._by("sidebarcategories", "type")["channels"]
        } - {None}
        self._delete(
            "purge_sidebar_ordering",
            "sidebarchannels",
            lambda r: r["categoryid"] in channel_category_ids,
        )


def _strip_props(post: dict) -> dict | None:
    props = properties(post)
    if "disable_group_highlight" not in props:
        return None
    del props["disable_group_highlight"]
    return {"props": json.dumps(props)}
