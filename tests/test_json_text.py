"""Test the JSON helpers against Python's parser. All inputs, including the malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from chatsteward.functions.json_text import (
    equals_string_array,
    has_key,
    has_string_value,
    drop_key,
)
from chatsteward.plans.rules import post_property_strip
from chatsteward.sources.scratch import create_literal_df
from chatsteward.sources.store import Store
from tests.support import collect_as_dict, query

KEYS = [
    '"k"',
    '"k"',
    '"\\u006b"',
    '"K"',
    '"kk"',
    '"a,b"',
    '"}"',
    '"_seal"',
    '""',
    '"ü\\"🎉"',
]
VALUES = [
    '"yes"',
    '"yes"',
    '"y\\u0065s"',
    '"Yes"',
    "true",
    "null",
    "1.10",
    "1e400",
    "-0",
    "9" * 50,
    '"\\\\"',
    '"{[,"',
    '["yes"]',
    '{"k":"yes"}',
    '{"a":1,"a":2}',
    "[]",
    "{}",
    '[{"k":[1, 2]}, ","]',
]
CORRUPTIONS = [
    lambda text: text[:-1],
    lambda text: text + " x",
    lambda text: text + "}",
    lambda text: text + "]",
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: text.replace('"', "'"),
    lambda text: text.rstrip()[:-1] + ",}",
    lambda text: text.rstrip()[:-1] + ',"n":NaN}',
    lambda text: text.replace("yes", "y\nes"),
]


class JsonObjectPairs(list):
    """A JSON object as a list of key-value pairs, preserving duplicate keys and key order."""


def members(text: str | None) -> JsonObjectPairs | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            object_pairs_hook=JsonObjectPairs,
            parse_float=str.encode,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, JsonObjectPairs) else None


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)

    def generate_sample() -> str:
        whitespace = rng.choice(["", " ", "\n\t"])
        body = ",".join(
            f"{whitespace}{rng.choice(KEYS)}{whitespace}:{rng.choice(VALUES)}"
            for _ in range(rng.randint(0, 4))
        )
        valid_json = f"{whitespace}{{{body}}}{whitespace}"
        return rng.choice(CORRUPTIONS)(valid_json) if rng.random() < 0.3 else valid_json

    samples = {None, "", "null", '"k"', *[generate_sample() for _ in range(3000)]}
    return create_literal_df(
        spark, [(sample,) for sample in samples], "text string"
    ).repartition(4)


def test_key_predicates_match_strict_parser(texts):
    text = F.col("text")
    for sample, key_exists, value_matches in texts.select(
        text, has_key(text, "k"), has_string_value(text, "k", "yes")
    ).collect():
        parsed = dict(members(sample) or [])
        assert (key_exists, value_matches) == (
            "k" in parsed,
            parsed.get("k") == "yes",
        ), sample


def test_drop_key_preserves_other_members(texts):
    text = F.col("text")
    stripped_rows = (
        texts.filter(has_key(text, "k")).select(text, drop_key(text, "k")).collect()
    )
    assert len(stripped_rows) > 500
    for before, after in stripped_rows:
        assert members(after) == [
            pair for pair in members(before) if pair[0] != "k"
        ], before


def test_drop_key_handles_large_objects(spark):
    other_members = {"text": 'x\\"' * 100_000, "list": list(range(20_000))}
    df = create_literal_df(
        spark, [(json.dumps({"k": 1} | other_members),)], "text string"
    )
    assert (
        json.loads(df.select(drop_key(F.col("text"), "k")).first()[0]) == other_members
    )


def test_has_string_value_is_false_for_long_truncated_json(spark):
    df = create_literal_df(
        spark, [('{"k":"yes","text":"' + 'x\\"' * 300_000,)], "text string"
    )
    assert df.select(has_string_value(F.col("text"), "k", "yes")).first()[0] is False


@pytest.mark.parametrize(
    ("text", "strings", "equal"),
    [
        ('[ "a",\n"b" ]', ["a", "b"], True),
        (
            '["\\u0061", "\\u00fc\\"\\/\\u0001", "\\ud83c\\udf89"]',
            ["a", 'ü"/\x01', "🎉"],
            True,
        ),
        (" [] ", [], True),
        ('["b","a"]', ["a", "b"], False),
        ("[1]", ["1"], False),
        ('["a"] x', ["a"], False),
        ("['a']", ["a"], False),
        ("null", [], False),
        ("", [], False),
    ],
)
def test_string_arrays_are_compared_by_content(spark, text, strings, equal):
    df = create_literal_df(
        spark, [(text, strings)], "text string, strings array<string>"
    )
    assert (
        df.select(equals_string_array(F.col("text"), F.col("strings"))).first()[0]
        is equal
    )


@pytest.mark.parametrize("workspace", ["messy", "small"])
def test_post_property_strip_updates_only_posts_with_key(
    spark, request, workspace, target
):
    source = request.getfixturevalue(workspace)
    key = "disable_group_highlight"
    before = dict(query(source, "SELECT id, props FROM posts").fetchall())
    changed = {
        row.id: row
        for row in post_property_strip(spark, source, target=target).collect()
    }
    assert changed.keys() == {
        post_id
        for post_id, props in before.items()
        if key in dict(members(props) or [])
    }
    for post_id, row in changed.items():
        other_members = [pair for pair in members(before[post_id]) if pair[0] != key]
        assert (members(row.props), row.remaining_keys) == (
            other_members,
            sorted(dict(other_members)),
        )
    after = collect_as_dict(Store(spark, target).read("posts"), "id", "props")
    assert after == before | {post_id: row.props for post_id, row in changed.items()}
    assert post_property_strip(spark, target).isEmpty()
