"""Tests for conversation repair. All conversations and their defects are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from chatsteward.llm import edit_search
from chatsteward.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
)
from chatsteward.llm.queries import conversation_repairs, read_corpus_table
from chatsteward.sources.scratch import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset


def table(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def enumerate_repairs(turn_codes, roles="", consecutive_inserts=0):
    """Yield (cost, audit) for every edit sequence that produces a well-formed conversation."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not turn_codes and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, ""
    candidates = [
        ("I", 3, turn_codes, role) for role in "ua" if consecutive_inserts < 3
    ]
    if turn_codes:
        truncation_cost = 3 * turn_codes[0].isupper()
        candidates.append(("D", 4, turn_codes[1:], ""))
        if turn_codes[0] != "x":
            candidates += [
                ("K", truncation_cost, turn_codes[1:], turn_codes[0].lower())
            ]
            candidates += [
                ("R", 3 + truncation_cost, turn_codes[1:], role) for role in "ua"
            ]
    for edit, cost, remaining_codes, role in candidates:
        for remaining_cost, audit in enumerate_repairs(
            remaining_codes, roles + role, consecutive_inserts + 1 if edit == "I" else 0
        ):
            yield cost + remaining_cost, edit + audit


def compute_reference_report(turns):
    """Compute the report by dynamic programming over the last repaired role, breaking ties on the full audit string."""
    turns = sorted(turns, key=lambda turn: (turn[0] is not None, *turn))
    best, defects, seen = {"": (0, "", ())}, [], set()

    def extend_repairs(edit, cost, role, text):
        allowed_prev_roles = {"s": [""], "u": ["", "s", "a"], "a": ["u"]}.get(
            role[:1], []
        )
        prev_repairs = [
            best[prev_role] for prev_role in allowed_prev_roles if prev_role in best
        ]
        return [
            (role[0], (total + cost, audit + edit, (*lines, f"{role}:{text}")))
            for total, audit, lines in prev_repairs
        ]

    def select_best_per_role(candidates):
        return dict(
            sorted(candidates, key=lambda candidate: candidate[1][:2], reverse=True)
        )

    for turn in [*turns, None]:
        for role in ("assistant", "user", "assistant"):
            best = select_best_per_role(
                [*best.items(), *extend_repairs("I", 3, role, "")]
            )
        if turn:
            _, role, text = turn
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            defect = (
                "blank"
                if not last_char
                else (
                    "duplicate"
                    if turn[1:] in seen
                    else "" if last_char in ".!?" else "truncated"
                )
            )
            candidates = [
                (last_role, (total + 4, audit + "D", lines))
                for last_role, (total, audit, lines) in best.items()
            ]
            for edit, cost, new_role in [
                ("K", 0, role),
                ("R", 3, "user"),
                ("R", 3, "assistant"),
            ]:
                candidates += (
                    extend_repairs(edit, cost + 3 * bool(defect), new_role, text)
                    if defect in ("", "truncated")
                    else []
                )
            best = select_best_per_role(candidates)
            defects.append(defect)
            seen.add(turn[1:])
    cost, audit, lines = min(best[""], best["a"])
    turn_numbers = {turn[0] for turn in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *defect_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def compute_reference_reports(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return to_multiset(
        (conv_id, *compute_reference_report(turns))
        for conv_id, turns in conversations.items()
    )


def test_search_returns_lexicographically_first_min_cost_repair():
    for turn_codes in (
        "".join(codes) for n in range(4) for codes in product("suaoxSUA", repeat=n)
    ):
        audit, cost, _ = edit_search.repair(turn_codes + edit_search.CLOSING)
        assert (cost, audit) == min(enumerate_repairs(turn_codes)), turn_codes


def test_repairs_conversation_with_multiple_defects(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hi!"),
        (7, 3, "user", "Well"),
        (7, 6, "assistant", None),
    ]
    (part,) = repair_conversations(table(spark, rows)).collect()
    assert (part.audit, part.cost) == ("KKDRDD", 15)
    assert part.turns == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hi!"),
    ]
    assert (part.gaps, part.blank, part.duplicate, part.truncated, part.illegal) == (
        2,
        1,
        1,
        1,
        3,
    )


@pytest.mark.parametrize("turns_per_part", [7, 512])
def test_edge_case_repairs_match_reference_regardless_of_part_size(
    spark, turns_per_part
):
    rng = random.Random(0)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "system", "tool", "admin", "User", "", None]
    )
    texts = [None, "", " \x0b\n", "Again.", "Cut", "Ends? \n", " ", "😀" * 20_000 + "!"]
    rows = [
        (
            conv_id,
            rng.choice([n, n, n + 2, -n, None]),
            rng.choice(roles),
            rng.choice([*texts, *[f"{n}."] * 16]),
        )
        for conv_id, size in [*((n, n % 16) for n in range(200)), (None, 30), (-1, 120)]
        for n in range(size)
    ]
    assert to_multiset(
        build_repair_reports(repair_conversations(table(spark, rows), turns_per_part))
    ) == compute_reference_reports(rows)


def test_splits_large_conversation_of_duplicate_rows_into_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1L AS conv_id", "int(NULL) AS turn", "'user' AS role", "'Hi.' AS text"
    )
    parts = (
        repair_conversations(turns_df, 256)
        .select(F.length("audit"), "cost", "duplicate")
        .collect()
    )
    lengths, costs, duplicates = zip(*parts, strict=True)
    assert (max(lengths), sum(costs), sum(duplicates)) == (256, 4 * 19_999 + 3, 19_999)


def test_repair_reports_for_sample_corpus_and_empty_input(spark, small):
    rows = read_corpus_table(spark, small, "conversations").collect()
    assert to_multiset(conversation_repairs(spark, small)) == compute_reference_reports(
        rows
    )
    assert build_repair_reports(repair_conversations(table(spark, []))).collect() == []
