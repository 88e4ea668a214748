"""Tests for spelling variant grouping. The misspellings here are synthetic."""

import random
from os.path import commonprefix

import duckdb

from chatsteward.llm.queries import variant_groups
from chatsteward.llm.spelling import (
    VARIANT_GROUPS_SQL,
    VariantConfig,
    group_variants,
    extract_words,
)
from chatsteward.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import to_multiset


def make_word_occurrences(spark, counts):
    counts_df = create_literal_df(spark, list(counts.items()), "word string, times int")
    return with_conflicting_columns(
        counts_df.selectExpr("word", "explode(sequence(1, times))")
    )


def is_within_one_edit(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + (len(left) >= len(right)) :]
        == right[prefix_len + (len(right) >= len(left)) :]
    )


def brute_force_spelling_variants(counts, config=VariantConfig()):
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    neighbours = {
        word: sorted(
            (-n, other) for other, n in vocab.items() if is_within_one_edit(word, other)
        )
        for word in vocab
    }
    parents = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= config.ratio * vocab[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return to_multiset(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(parents.get(word)),
        )
        for word, n in vocab.items()
    )


def test_groups_misspellings_under_frequent_spelling(spark):
    counts = {
        "separate": 300,
        "seperate": 30,
        "seperete": 3,
        "separat": 31,
        "separated": 300,
        "seprate": 1,
        None: 5,
    }
    assert to_multiset(
        group_variants(make_word_occurrences(spark, counts))
    ) == to_multiset(
        [
            ("separate", None, "separate", 300, 3, None),
            ("separated", None, "separated", 300, 1, None),
            ("separat", None, "separat", 31, 1, None),
            ("seperate", "separate", "separate", 30, 2, 300),
            ("seperete", "seperate", "separate", 3, 1, 30),
        ]
    )


def test_variant_groups_match_brute_force_for_similar_and_long_words(spark):
    rng = random.Random(0)
    config = VariantConfig(min_length=0, min_count=1, ratio=2)

    def random_string(max_length):
        return "".join(rng.choices("aaé$😀", k=rng.randint(0, max_length)))

    words = [random_string(6) for _ in range(900)] + [
        random_string(2) + "a" * 62 + random_string(3) for _ in range(400)
    ]
    words += ["ab" * 5000 + middle + "c" * 10_000 for middle in ("", "c", "x", "xy")]
    counts = {word: 1 << rng.randrange(7) for word in words}
    assert to_multiset(
        group_variants(make_word_occurrences(spark, counts), config)
    ) == brute_force_spelling_variants(counts, config)


def test_extract_words_returns_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLEs d'Été, ZŁoty a×b"),
        *[row for row in EDGE_CASE_ROWS if row[0] in (-5, 9001, 9006, None)],
    ]
    expected = [
        (1, "Écoles"),
        (1, "Été"),
        (1, "oty"),
        (1, "a×b"),
        (9006, "w" * 20_000),
        (None, "all"),
    ]
    assert to_multiset(extract_words(documents(spark, rows), 3)) == to_multiset(
        expected
    )


def test_sample_corpus_matches_reference_sql_and_empty_input_returns_no_rows(
    spark, small
):
    connection = duckdb.connect()
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words_expr = f"regexp_extract_all(translate(text, '{uppercase}', '{uppercase.lower()}'), '[a-zÀ-ÿ]+')"
    connection.execute(
        f"CREATE VIEW occurrences AS SELECT unnest({words_expr}) AS word FROM '{small}/documents.parquet'"
    )
    expected = connection.sql(VARIANT_GROUPS_SQL)
    actual = variant_groups(spark, small)
    assert (actual.columns, to_multiset(actual)) == (
        expected.columns,
        to_multiset(expected.fetchall()),
    )
    assert group_variants(extract_words(documents(spark, []))).collect() == []
