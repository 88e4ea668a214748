import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from chatsteward.llm.class_softmax import ClassSoftmax, ClassTree
from chatsteward.llm.columns import in_fold
from chatsteward.llm.maxent import (
    MaxEntConfig,
    score_texts,
    train_and_score,
    train_language_model,
)
from chatsteward.llm.queries import read_corpus_table, maxent_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)

# Keep the broadcast vocabulary small so that most word counts must come from the join.
SMALL_CONFIG = MaxEntConfig(hash_bits=14, shard_tokens=25_000, broadcast_words=200)


def generate_skip_gram_text(seed, matched=True):
    """Generate word triples whose first word determines the third if `matched`; only a skip-gram feature isolates this."""
    rng = random.Random(seed)
    pairs = [
        (n, n if matched else rng.randrange(8)) for n in rng.choices(range(8), k=40)
    ]
    return " ".join(f"open{n} noise{rng.randrange(5000)} close{m}" for n, m in pairs)


TRAINING_ROWS = [(n, generate_skip_gram_text(n)) for n in range(600)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS), SMALL_CONFIG)


def test_counts_and_unigram_scores_are_exact(spark, model):
    counts = Counter(
        token
        for _, text in TRAINING_ROWS
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.vocabulary.n_tokens, model.vocabulary.band_mass.sum()) == (
        counts.total(),
        pytest.approx(smoothed_total),
    )

    rows = [
        (1, generate_skip_gram_text(-1)),
        (2, generate_text(5, 300) + " NEVER seen"),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        expected.append(
            (
                str(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts),
            )
        )
    actual = sorted(
        (str(row[0]), *row[1:])
        for row in score_texts(documents(spark, rows), model).collect()
    )
    assert [row[:4] for row in actual] == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in sorted(expected)
    ]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_vocabulary_covers_all_words_and_breaks_count_ties_by_code_point(model):
    vocab_rows = sorted(model.vocabulary.table.collect(), key=lambda row: row.symbol)
    assert {row.word for row in vocab_rows} == {
        "",
        *(word for _, text in TRAINING_ROWS for word in split_lowercase_words(text)),
    }
    assert [row.symbol for row in vocab_rows] == list(range(model.vocabulary.unseen))
    singletons = [row.word for row in vocab_rows if row.n == 1]
    assert (
        singletons
        == sorted(singletons)
        == [row.word for row in vocab_rows[-len(singletons) :]]
    )


def test_probabilities_sum_to_one_and_context_distinguishes_rare_words(model):
    symbols = np.arange(model.vocabulary.unseen + 1)
    sequences = np.column_stack(
        [np.tile([3, 1, 2], (len(symbols), 1)), symbols]
    ).astype(model.classes.dtype)
    softmax = ClassSoftmax(model.weights, model.classes, SMALL_CONFIG.features)
    log_probs = softmax.log_probabilities(
        sequences.ravel(), 4 * np.arange(len(symbols) + 1)
    )[3::4]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    assert len(set(log_probs[-500:].tolist())) > 450


def test_zero_weights_give_uniform_probabilities_within_each_band():
    band_sizes = np.array([1, 2, 16, 17, 300, *[1] * 20, 4097])
    band_mass = np.arange(1.0, 27)
    softmax = ClassSoftmax(
        np.zeros((256, 16)), ClassTree(band_sizes, band_mass), SMALL_CONFIG.features
    )
    log_probs = softmax.log_probabilities(
        np.arange(band_sizes.sum(), dtype=np.uint16), np.array([0, band_sizes.sum()])
    )
    assert np.exp(log_probs) == pytest.approx(
        np.repeat(band_mass / band_sizes, band_sizes) / band_mass.sum(), rel=1e-5
    )


def test_scores_match_reference_computed_from_weights(spark, model):
    word_to_symbol = dict(model.vocabulary.table.select("word", "symbol").collect())

    def hash_context(feature, history):
        hash_value = feature + 1
        for lag in SMALL_CONFIG.features[feature]:
            context_symbol = history[-lag] + 1 if lag <= len(history) else 0
            hash_value = (
                (hash_value * 0xBF58476D1CE4E5B9 + context_symbol)
                * 0x9E3779B97F4A7C15
                % (1 << 64)
            )
        return hash_value >> (64 - SMALL_CONFIG.hash_bits)

    def compute_reference_score(text):
        symbols = [
            word_to_symbol.get(word, len(word_to_symbol))
            for word in [*split_lowercase_words(text), ""]
        ]
        log_prob = 0
        for n, symbol in enumerate(symbols):
            for _, node, branch, prior_index in zip(
                *model.classes.path(np.array([symbol])), strict=True
            ):
                weight_indices = [
                    (hash_context(feature, symbols[:n]) + node) % len(model.weights)
                    for feature in range(4)
                ]
                unnormalized_probs = model.classes.shares[prior_index] * np.exp(
                    sum(model.weights[weight_indices])
                )
                log_prob += math.log10(
                    unnormalized_probs[branch] / sum(unnormalized_probs)
                )
        return log_prob

    texts = [
        generate_skip_gram_text(-2),
        generate_text(-1, 200) + " never-seen " + "w" * 20_000,
        None,
    ]
    actual = sorted(
        score_texts(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(compute_reference_score, texts)), rel=1e-5
    )


def test_skip_gram_features_capture_non_adjacent_dependencies(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_skip_gram_text(-1)),
            (2, generate_skip_gram_text(-1, matched=False)),
        ],
    )
    matched_gain, mismatched_gain = (
        row.score - row.base_score
        for row in sorted(score_texts(docs_df, model).collect())
    )
    assert matched_gain > 40 and matched_gain > mismatched_gain + 15


def test_beats_unigram_baseline_on_held_out_text_regardless_of_partitioning(
    spark, small
):
    def compute_perplexity(rows):
        return 10 ** -(
            sum(row.score for row in rows) / sum(row.n_tokens for row in rows)
        )

    def compute_sharded_perplexity(num_partitions):
        docs_df = read_corpus_table(spark, small).repartition(num_partitions)
        _, scored_df = train_and_score(
            docs_df,
            in_fold(0, 10),
            replace(MaxEntConfig(), shard_tokens=rows[0].train_tokens // 14),
        )
        return compute_perplexity(scored_df.filter(in_fold(0, 10)).collect())

    rows = maxent_scores(spark, small).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in rows) > 0.9 * len(rows) > 50
    sharded_perplexity = compute_sharded_perplexity(16)
    assert sharded_perplexity == pytest.approx(
        compute_sharded_perplexity(1), rel=1e-3
    ) and sharded_perplexity < 1.05 * compute_perplexity(rows)


def test_handles_empty_training_and_scoring_inputs(spark):
    untrained_model = train_language_model(documents(spark, []), SMALL_CONFIG)
    (row,) = score_texts(
        documents(spark, [(1, "two words")]), untrained_model
    ).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)
    assert score_texts(documents(spark, []), untrained_model).collect() == []
