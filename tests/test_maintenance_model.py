"""Test end-to-end maintenance runs on the messy workspace against the row-by-row reference model."""

import json
from collections import Counter
from itertools import count

import pytest

from chatsteward.maintenance.phases import ALL_RULES, STEPS
from chatsteward.session import run_concurrently
from chatsteward.sources.schemas import WORKSPACE_TABLES
from chatsteward.sources.store import Store
from tests.messy import generate_messy_tables
from tests.row_model import RowModel, normalize_row
from tests.support import NO_BROADCASTS, to_multiset, get_file_mtimes, job

RULES = {rule.name: rule for rule in ALL_RULES}

# Runs fall back to a shuffle join when the set of missing ids is too large to broadcast.
STRATEGIES = {"broadcast": {}, "shuffled": NO_BROADCASTS}


@pytest.fixture
def model() -> RowModel:
    return RowModel(generate_messy_tables())


@pytest.fixture(scope="module")
def runs(spark, messy, tmp_path_factory):
    """Run all (job, join strategy) pairs concurrently and return the result rows and target store for each."""

    def run_case(case: tuple[str, str, str]):
        job_name, strategy, target = case
        session = spark.newSession()
        for key, value in STRATEGIES[strategy].items():
            session.conf.set(key, value)
        return job(job_name)(session, messy, target=target).collect(), Store(
            spark, target
        )

    job_names = (
        "maintenance_fixed_point",
        "table_maintenance_run",
        "maintenance_change_log",
    )
    cases = [
        (job_name, strategy, str(tmp_path_factory.mktemp(job_name)))
        for job_name in job_names
        for strategy in STRATEGIES
    ]
    mtimes_before = get_file_mtimes(messy)
    results = run_concurrently(spark, run_case, cases)
    assert get_file_mtimes(messy) == mtimes_before, "a job changed its input"
    return {case[:2]: result for case, result in zip(cases, results, strict=True)}


@pytest.fixture(params=STRATEGIES)
def outcome(runs, request):
    return lambda job_name: runs[job_name, request.param]


def assert_published(store: Store, model: RowModel) -> None:
    for table in WORKSPACE_TABLES:
        actual = Counter(
            normalize_row(table, row.asDict()) for row in store.read(table).collect()
        )
        assert actual == Counter(
            normalize_row(table, row) for row in model.tables[table]
        ), table


def test_messy_workspace_exercises_every_rule(model):
    assert {name for name, _ in model.one_pass().log} == set(RULES)


def test_single_run_publishes_tables_matching_reference_model(outcome, model):
    _, store = outcome("table_maintenance_run")
    assert_published(store, model.one_pass())

    audited_rule_prefixes = (
        "purge_unverified_users",
        "purge_idle_",
        "purge_unapproved_channels",
        "orphan_channels",
    )
    expected = [
        (RULES[name].code, row["id"])
        for name, row in model.log
        if name.startswith(audited_rule_prefixes)
    ]
    audit_dfs = [
        store.read(table).select("rule", "id")
        for table in ("removed_users", "removed_channels")
    ]
    assert to_multiset(audit_dfs[0].union(audit_dfs[1])) == to_multiset(expected)


def test_change_log_records_row_state_after_each_rule(outcome, model):
    change_log, _ = outcome("maintenance_change_log")
    actual = Counter(
        (
            entry.step,
            entry.rule,
            entry.action,
            normalize_row(entry.table_name, json.loads(entry.row_json)),
        )
        for entry in change_log
    )
    expected_changes = [(RULES[name], row) for name, row in model.one_pass().log]
    assert actual == Counter(
        (STEPS[rule], rule.code, rule.action, normalize_row(rule.table, row))
        for rule, row in expected_changes
    )

    key_templates = {
        "posts": "{id}",
        "threads": "{postid}",
        "publicchannels": "{id}",
        "audits": "{rowno}",
        "channelmembers": "{channelid}/{userid}",
        "preferences": "{userid}/{category}/{name}",
        "reactions": "{postid}/{userid}/{emojiname}",
    }
    for entry in change_log:
        if entry.table_name in key_templates:
            row = {
                name: "" if value is None else value
                for name, value in json.loads(entry.row_json).items()
            }
            assert entry.row_key == key_templates[entry.table_name].format(**row)


def run_until_convergence(model: RowModel) -> list[tuple]:
    pass_counts = []
    for pass_no in count(1):
        rule_counts = Counter(
            RULES[name]
            for name, _ in model.one_pass().log
            if name != "refresh_public_channels"
        )
        if not rule_counts:
            return pass_counts
        pass_counts += [
            (pass_no, rule.code, rule.table, n_rows)
            for rule, n_rows in rule_counts.items()
        ]


def test_fixed_point_matches_reference_model(outcome, model):
    expected = run_until_convergence(model)
    assert expected[-1][0] > 3
    pass_counts, store = outcome("maintenance_fixed_point")
    assert to_multiset(pass_counts) == to_multiset(expected)
    assert store.version == 1
    assert_published(store, model)


def test_post_loss_causes_covers_exactly_the_removed_posts(spark, messy, model):
    removal_rules = {"purge_deleted_posts", "orphan_posts", "orphan_replies"}
    expected = [
        (row["id"], RULES[name].code)
        for name, row in model.one_pass().log
        if name in removal_rules
    ]
    assert to_multiset(
        job("post_loss_causes")(spark, messy).select("id", "rule")
    ) == to_multiset(expected)
