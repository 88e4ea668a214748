"""Compare the cascade, which computes later passes in one batch, with the pass-by-pass reference model."""

import random

import pytest

from chatsteward.maintenance import cascade
from chatsteward.maintenance.run import MaintenanceRun
from chatsteward.operators.chains import propagate_to_replies
from chatsteward.plans.maintenance import maintenance_fixed_point
from chatsteward.settings import EXAMPLE_SITE
from chatsteward.sources.schemas import SCHEMAS, SIDE_TABLES, WORKSPACE_TABLES
from chatsteward.sources.scratch import ScratchStorage, create_literal_df
from chatsteward.sources.store import Store
from tests.row_model import RowModel
from tests.support import (
    HOUSE_BOT,
    NOW,
    PLACEHOLDER,
    accounts,
    days_ago,
    to_multiset,
    query,
)
from tests.test_maintenance_model import assert_published, run_until_convergence


def build_row_model(source):
    def read_rows(table):
        columns = SCHEMAS[table].names
        from_clause = (
            f"siderows WHERE tablename = '{table}'" if table in SIDE_TABLES else table
        )
        rows = query(
            source, f"SELECT {', '.join(columns)} FROM {from_clause}"
        ).fetchall()
        return [dict(zip(columns, row, strict=True)) for row in rows]

    return RowModel({table: read_rows(table) for table in WORKSPACE_TABLES})


def generate_cascade_tables():
    """Generate a synthetic site with users and channels prone to cascading deletes, linked by long reply chains."""
    rng = random.Random(0)
    users, channels, posts = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("ucp", (150, 150, 900))
    )
    users[0] = HOUSE_BOT

    def generate_post(n):
        is_reply = n % 30 and rng.random() < 0.9
        return dict(
            id=posts[n],
            rootid=(
                posts[n - rng.choice([1, 1, 1, 2, 3])]
                if is_reply
                else rng.choice([""] * 14 + ["gone"])
            ),
            userid=rng.choice([*users[1:], *["ann", "bob"] * 300]),
            channelid=rng.choice([*channels, *["town"] * 400, None]),
            createat=rng.choice(
                [
                    days_ago(1),
                    days_ago(2),
                    days_ago(3),
                    days_ago(400),
                    days_ago(500),
                    -n,
                    None,
                ]
            ),
            deleteat=rng.choice(
                [0] * 150 + [None, days_ago(1), days_ago(2), days_ago(3), days_ago(20)]
            ),
            fileids=f'["f{rng.randrange(500)}"]',
        )

    def generate_rows(n_rows, **choices):
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(n_rows)
        ]

    read_state_choices = dict(
        msgcount=[0, 1, 2, 600, None],
        msgcountroot=[0, 1, 600],
        lastviewedat=[NOW, days_ago(450), None],
    )
    members = generate_rows(
        400,
        channelid=[*channels, *["town"] * 9],
        userid=[*users, *["ann"] * 60],
        **read_state_choices,
    )
    channel_rows = generate_rows(
        150,
        type="PPDO",
        creatorid=users,
        lastpostat=[NOW, NOW, 0, None],
        lastrootpostat=[NOW, 0],
    )
    summaries = generate_rows(
        900,
        replycount=[1, 2, None],
        participants=["[]", '["ann","bob"]', None],
        threaddeleteat=[0, None],
    )
    names_by_category = dict(
        flagged_post=posts, favorite_channel=channels, direct_channel_show=users
    )
    return dict(
        teams=[dict(id="team"), dict(id=EXAMPLE_SITE.managed_team)],
        users=[
            *accounts(PLACEHOLDER, "ann", "bob"),
            *(
                dict(id=user, emailverified=n % 4 > 0, updateat=days_ago(40))
                for n, user in enumerate(users)
            ),
        ],
        channels=[
            dict(id="town"),
            dict(
                id="by the bot", teamid=EXAMPLE_SITE.managed_team, creatorid=HOUSE_BOT
            ),
            *(
                row | dict(id=channel_id, updateat=days_ago(400))
                for channel_id, row in zip(channels, channel_rows, strict=True)
            ),
        ],
        posts=[
            *map(generate_post, range(900)),
            dict(id="last word", userid=HOUSE_BOT, rootid="gone"),
        ],
        channelmembers=list(
            {(row["channelid"], row["userid"]): row for row in members}.values()
        ),
        threads=[
            summary | dict(postid=post_id)
            for post_id, summary in zip(posts, summaries, strict=True)
        ],
        reactions=generate_rows(300, postid=[*posts, None], userid=users),
        threadmemberships=generate_rows(200, postid=posts, userid=users),
        fileinfo=[dict(id=f"f{n}") for n in range(500)],
        sidebarcategories=generate_rows(
            200, id=channels, teamid=["team"], userid=users
        ),
        sidebarchannels=generate_rows(300, channelid=channels, categoryid=channels),
        preferences=[
            dict(userid=rng.choice(users), category=category, name=name)
            for category, names in names_by_category.items()
            for name in names
        ],
    )


@pytest.fixture
def settled(spark, export, target, monkeypatch):
    """Provide a helper that checks the fixed point against the model and returns (pass results, full pass count)."""

    def verify_fixed_point(**tables):
        source = export(**tables)
        apply_calls = []
        original_apply = MaintenanceRun.apply
        monkeypatch.setattr(
            MaintenanceRun,
            "apply",
            lambda run, rules: apply_calls.append(rules) or original_apply(run, rules),
        )
        model = build_row_model(source)
        expected = run_until_convergence(model)
        assert to_multiset(
            maintenance_fixed_point(spark, source, target=target)
        ) == to_multiset(expected)
        assert_published(Store(spark, target), model)
        return expected, len(apply_calls)

    return verify_fixed_point


def test_long_cascade_across_all_tables_takes_two_full_passes(settled):
    passes, n_full_passes = settled(**generate_cascade_tables())
    later_pass_rules = {rule for pass_no, rule, *_ in passes if pass_no > 1}
    assert later_pass_rules >= {
        *"P1 P6 P7 P8 O3 O4 O5 O17 O19 O21 O24".split(),
        *(f"C{n}" for n in range(1, 9)),
    }
    assert passes[-1][0] > 12 and n_full_passes == 2


@pytest.mark.parametrize(
    "overlooked", [False, pytest.param(True, marks=pytest.mark.thorough)]
)
def test_falls_back_to_full_passes_when_last_post_is_deleted_or_cascade_misses_a_row(
    settled, monkeypatch, overlooked
):
    if overlooked:
        monkeypatch.setattr(
            cascade, "foresee", lambda run: cascade.CascadeResult({}, [])
        )
    passes, n_full_passes = settled(
        teams=[dict(id="team")],
        users=accounts(PLACEHOLDER, "ann"),
        channels=[dict(id="town")],
        posts=[dict(id="reply", rootid="gone"), dict(id="last", rootid="reply")],
        reactions=[dict(postid=None)],
    )
    assert (2, "O8", "reactions", 1) in passes and n_full_passes == 3 + overlooked


def test_propagates_earliest_pass_through_long_chains_and_cycles(spark):
    seeds = {0: (2, "top"), 150: (7, "sooner"), 160: (99, "later")}
    chain = [(f"p{n}", f"p{n - 1}", *seeds.get(n, (None, None))) for n in range(200)]
    cycles = [
        ("a", "b", 3, "round"),
        ("b", "a", None, None),
        ("x", "y", None, None),
        ("y", "x", None, None),
    ]
    posts_df = create_literal_df(
        spark, chain + cycles, "id string, rootid string, pass_no int, cargo string"
    )
    expected = [
        (f"p{n}", *((2 + n, "top") if n < 150 else (n - 143, "sooner")))
        for n in range(200)
    ]
    assert to_multiset(
        propagate_to_replies(posts_df, ScratchStorage(spark))
    ) == to_multiset([*expected, ("a", 3, "round"), ("b", 4, "round")])
