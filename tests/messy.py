"""Generate a small test workspace in which nearly every row contains an edge case.

All data is synthetic, including the messages and malformed JSON. Only primary keys are guaranteed to be valid.
"""

from __future__ import annotations

import json
import random
from itertools import count

from chatsteward.functions.clock import start_of_day_ms, months_before
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.schemas import KEYS, SCHEMAS, SIDE_TABLES
from tests.support import BANNED, HOUSE_BOT, IGNORED, NOW, PLACEHOLDER, days_ago

BOUNDARY_TIMESTAMPS = [
    *[days_ago(days) for days in (0, 1, 2, 7, 14, 31, 91, 182, 365)],
    *[months_before(EXAMPLE_SITE.now, months) for months in (1, 6, 12, 48)],
    *[
        start_of_day_ms(EXAMPLE_SITE.cutoff.replace(day=day))
        for day in (9, 10, 15, 16, 17)
    ],
]
MESSAGES = [
    "",
    " ",
    "null",
    "plain words",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines\r\n",
    "\r",
    " padded ",
    "é 🎉",
    "``AUTODELETE-DAY`` a",
    "``AUTODELETE-WEEK``",
    "``AUTODELETE-MONTH`` b",
    "``AUTODELETE\nx``",
    "``AUTODELETE`` c",
    "``AUTODELETE-DAY` d",
    "``BOT-AUTODELETE-DAY``",
    "``BOT-AUTODELETE-WEEK`` e",
    "``BOT-AUTODELETE-MONTH``",
    " ``AUTODELETE-DAY``",
    "``autodelete-day``",
    "``AUTODELETE" + "x" * 9000 + "``",
]
PROPS = [
    *["{}"] * 12,
    "",
    "null",
    "[]",
    '["disable_group_highlight"]',
    '{"from_webhook":"tr',
    '{"from_webhook":"true"}',
    ' { "from_webhook" : "true" } ',
    '{"from_webhook":true}',
    '{"from_webhook":"true"} junk',
    '{"from_webhook":"true","from_webhook":"no"}',
    '{"from_webhook":1,"from_webhook":"true"}',
    '{"from_\\u0077ebhook":"tru\\u0065"}',
    "{'from_webhook':'true'}",
    '[{"from_webhook":"true"}]',
    '{"o":{"from_webhook":"true"}}',
    '{"somecleaner_autodelete":"day"}',
    '{"somecleaner_autodelete": "week"}',
    '{"somecleaner_autodelete":null}',
    '{"somecleaner_autodelete":["day"]}',
    '{"note":"somecleaner_autodelete"}',
    '{"disable_group_highlight":true}',
    '{"a":[1,{"b":","}],"disable_group_highlight":null,"z":"}"}',
    '{"o":{"disable_group_highlight":true}}',
    f'{{"userId":"{HOUSE_BOT}"}}',
    f'{{"userId": "{HOUSE_BOT}"}}',
    f'{{"userid":"{HOUSE_BOT}"}}',
]
POST_TYPES = [
    *[""] * 12,
    "system",
    "systemx",
    "System_join_team",
    "system_join_team",
    "system_header_change",
    "system_add_to_channel",
    "system_add_to_channel",
    "system_add_guest_to_chan",
    "system_other",
    "poll",
]
CATEGORIES = [
    "direct_channel_show",
    "channel_approximate_view_time",
    "favorite_channel",
    "flagged_post",
    "group_channel_show",
    "Favorite_channel",
    "theme",
]


def generate_messy_tables(seed: int = 13) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    special_channels = [
        f"{name:0<26}" for name in ("lobby", "club", "mentors", "alumni")
    ]
    teams = [EXAMPLE_SITE.club_team, EXAMPLE_SITE.managed_team, "t2", "t3", "t4"]
    users = [
        PLACEHOLDER,
        HOUSE_BOT,
        BANNED,
        IGNORED,
        "Zoë",
        "￮",
        "😀",
        *[f"u{n}" for n in range(70)],
    ]
    channels = [*special_channels, *[f"c{n}" for n in range(70)]]
    posts, uploads, other_ids = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("pfs", (2500, 90, 30))
    )
    paths = [
        f"2024/{folder}/{name}"
        for folder in ("a", "A", "b/c", "d e")
        for name in ("x", ".y", "_z", "ü%")
    ]

    def choose(values: list, null_rate: float = 0.04):
        return None if rng.random() < null_rate else rng.choice(values)

    def make_foreign_key(ids: list[str]) -> str | None:
        skewed_id = ids[int(len(ids) * rng.random() ** 2)]
        return rng.choices(
            [skewed_id, "gone", skewed_id.upper(), "", None], [92, 3, 1, 2, 2]
        )[0]

    def make_timestamp() -> int | None:
        near_boundary = rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice([-1, 0, 1])
        return choose(
            [
                near_boundary,
                near_boundary,
                days_ago(rng.uniform(-1, 50)),
                days_ago(rng.uniform(0, 2200)),
            ]
        )

    def make_old_timestamp() -> int | None:
        return choose(
            [
                make_timestamp(),
                days_ago(rng.uniform(20, 2200)),
                days_ago(rng.uniform(1400, 2200)),
            ]
        )

    def make_file_ids_json() -> str | None:
        file_ids = [
            make_foreign_key(uploads[:70]) or "f0" for _ in range(rng.randint(1, 3))
        ]
        return choose(
            [
                *["[]"] * 40,
                "",
                "null",
                json.dumps(file_ids),
                json.dumps(file_ids, separators=",:")[:-1],
            ]
        )

    column_generators = {
        "id": lambda: rng.choice(other_ids),
        "userid": lambda: make_foreign_key(users),
        "creatorid": lambda: make_foreign_key(users),
        "channelid": lambda: make_foreign_key(channels[:55]),
        "teamid": lambda: make_foreign_key(teams),
        "postid": lambda: make_foreign_key(posts[:300]),
        "groupid": lambda: make_foreign_key(other_ids),
        "categoryid": lambda: make_foreign_key(other_ids),
        "rootid": lambda: make_foreign_key(posts[:300]) if rng.random() < 0.4 else "",
        "originalid": lambda: make_foreign_key(posts) if rng.random() < 0.1 else "",
        "deleteat": lambda: rng.choices(
            [0, None, make_timestamp(), -5], [84, 4, 11, 1]
        )[0],
        "threaddeleteat": lambda: choose([0, 0, NOW], null_rate=0.3),
        "lastteamiconupdate": lambda: choose([0, NOW], null_rate=0.3),
        "updateat": make_old_timestamp,
        "lastactivityat": make_old_timestamp,
        "lastpostat": make_old_timestamp,
        "message": lambda: choose(MESSAGES),
        "props": lambda: choose(PROPS),
        "fileids": make_file_ids_json,
        "roles": lambda: choose(
            ["system_user"] * 5
            + ["system_guest", "system_guest reader", "SYSTEM_GUEST", ""]
        ),
        "status": lambda: choose(["success", "Success", "error"]),
        "sorting": lambda: choose(["", "manual", " "]),
        "category": lambda: rng.choice(CATEGORIES),
        "participants": lambda: choose(
            ["[]", "null", '["u1"', '["u1", "u2"]'], null_rate=0.3
        ),
        "replycount": lambda: choose([0, 1, 2, 3, 3], null_rate=0.1),
        **dict.fromkeys(
            ("path", "thumbnailpath", "previewpath"),
            lambda: choose([*paths[:12], "", "lost", "2024"]),
        ),
    }

    def make_value(column_name: str, data_type: str):
        if column_name in column_generators:
            return column_generators[column_name]()
        if data_type == "bigint":
            return (
                choose(list(range(40))) if "count" in column_name else make_timestamp()
            )
        return choose([True, False] if data_type == "boolean" else ["one", "two|2", ""])

    def make_table(name: str, overrides: list[dict]) -> list[dict]:
        rows = [
            {
                f.name: make_value(f.name, f.dataType.simpleString())
                for f in SCHEMAS[name]
            }
            | row
            for row in overrides
        ]
        if name not in KEYS:
            return rows + rng.sample(rows, len(rows) // 10)
        rows_by_key = {tuple(row[key] for key in KEYS[name]): row for row in rows}
        return [row for key, row in rows_by_key.items() if None not in key]

    team_names = ["campus", "managed", "north-campus", "Campus", None]
    tables = {
        "teams": make_table(
            "teams", [dict(id=team, name=name) for team, name in zip(teams, team_names)]
        ),
        "users": make_table("users", [dict(id=user) for user in users]),
        "channels": make_table(
            "channels",
            [dict(id=id_, type=choose(list("OOOOPPDGo"))) for id_ in channels],
        ),
        "posts": make_table(
            "posts",
            [
                dict(
                    id=id_, type=choose(POST_TYPES), userid=make_foreign_key(users[:60])
                )
                for id_ in posts
            ],
        ),
        "threads": make_table(
            "threads",
            [dict(postid=id_) for id_ in [*rng.sample(posts[:320], 220), "gone"]],
        ),
        "reactions": make_table("reactions", [{}] * 500),
        "sessions": make_table("sessions", [dict(id=f"s{n}") for n in range(70)]),
        "channelmembers": make_table("channelmembers", [{}] * 400),
        "fileinfo": make_table("fileinfo", [dict(id=upload) for upload in uploads]),
        "preferences": make_table(
            "preferences",
            [
                dict(name=make_foreign_key(rng.choice([users, channels, posts])))
                for _ in range(400)
            ],
        ),
    }
    row_numbers = count(10, 3)
    for name in SIDE_TABLES:
        has_type_column = "type" in SCHEMAS[name].names
        overrides = [
            dict(type=choose(["channels", "custom"])) if has_type_column else {}
            for _ in range(50)
        ]
        tables[name] = make_table(
            name, [row | dict(rowno=next(row_numbers)) for row in overrides]
        )
    tables["siderows"] = [
        dict(rowno=next(row_numbers), tablename=name, deleteat=1)
        for name in ("Emoji", "posts", "")
    ]
    tables["users"][0].update(emailverified=True, updateat=NOW)

    # Backdate recent posts with a null userid, which would prevent any unverified account from being purged.
    for post in tables["posts"]:
        if post["userid"] is None and (post["createat"] or 0) > days_ago(31):
            post["createat"] = days_ago(40)
    for thread in tables["threads"][:80]:
        replies = [
            post for post in tables["posts"] if post["rootid"] == thread["postid"]
        ]
        authors = sorted({post["userid"] for post in replies} - {None})
        thread.update(
            replycount=len(replies),
            participants=json.dumps(authors, indent=rng.choice([None, 1])),
        )

    image_paths = [
        "users/u1/profile.png",
        "users/gone/profile.png",
        "teams/t2/teamIcon.png",
        "emoji/s1/image",
    ]
    stored_paths = [
        *paths[2:],
        *image_paths,
        "brand/logo",
        "branding/logo",
        "plugins/p/x",
        "Plugins/x",
        "lone",
        ".dot",
    ]
    folders = {
        path.rsplit("/", n)[0]
        for path in stored_paths
        for n in range(1, path.count("/") + 1)
    }
    listing = [
        dict(path=path, is_dir=False, size=choose([0, 7, 2**33], null_rate=0.2))
        for path in stored_paths
    ]
    listing += [
        dict(path=path, is_dir=True)
        for path in [*sorted(folders), "plugins/empty", "2024/b/c/d/e", "202"]
    ]
    tables["storefiles"] = listing + rng.sample(listing, 12)
    return tables
