import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatsteward.llm.columns import in_fold
from chatsteward.llm.cotraining import (
    VIEWS,
    CoTrainingConfig,
    Examples,
    drop_low_quality,
    extract_features,
    fit_view,
    score_quality,
    train_quality_model,
)
from chatsteward.llm.logistic import logit, sigmoid
from chatsteward.llm.queries import read_corpus_table
from chatsteward.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, split_words, documents, generate_text
from tests.support import to_multiset


def labelled(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, small):
    docs_df = read_corpus_table(spark, small)
    labels_df = read_corpus_table(spark, small, "labels")
    model = train_quality_model(docs_df, labels_df.filter(~in_fold(0, 3)))
    rows = (
        score_quality(docs_df, model)
        .join(labels_df.filter(in_fold(0, 3)), "doc_id")
        .collect()
    )
    assert min(model.pseudo_labels.values()) > 0
    assert sum(row.kept == row.quality for row in rows) > 0.96 * len(rows)
    assert sum((row.score - row.quality) ** 2 for row in rows) < 0.03 * len(rows)


def test_metadata_view_learns_unlabelled_hosts_from_content_pseudo_labels(spark):
    def make_doc(doc_id, is_high_quality, host):
        return (
            doc_id,
            (
                generate_text(doc_id, 100)
                if is_high_quality
                else generate_text(doc_id, 100).upper()
            ),
            "en",
            host,
        )

    rows = [make_doc(n, n % 2, "mixed") for n in range(400)]
    rows += [
        make_doc(n, n % 2, "library" if n % 2 else "farm") for n in range(400, 800)
    ]
    eval_docs = [
        (n, generate_text(-2, 100), "en", host)
        for n, host in enumerate(["farm", "library"])
    ]
    train_docs, eval_docs = (
        documents(spark, doc_rows).withColumn("n_chars", F.lit(500))
        for doc_rows in (rows, eval_docs)
    )
    labels_df = labelled(spark, [(n, n % 2) for n in range(400)])

    def compute_score_gap(rounds):
        farm, library = sorted(
            score_quality(
                eval_docs,
                train_quality_model(train_docs, labels_df, CoTrainingConfig(rounds)),
            ).collect()
        )
        return library.metadata_score - farm.metadata_score

    assert compute_score_gap(0) == pytest.approx(0) and compute_score_gap(1) > 0.4


def test_view_scores_match_reference_and_metadata_view_ignores_text(spark, small):
    docs_df = read_corpus_table(spark, small)
    labels_df = read_corpus_table(spark, small, "labels")
    label_by_id = dict(labels_df.select("doc_id", "quality").collect())
    model = train_quality_model(
        docs_df,
        labels_df,
        CoTrainingConfig(rounds=2, max_labelled=len(label_by_id), pseudo_labels=60),
    )

    docs = sorted(
        extract_features(docs_df).toArrow().to_pylist(), key=lambda doc: doc["draw"]
    )
    labelled_docs = [
        doc | {"label": label}
        for label in (0, 1)
        for doc in docs
        if label_by_id.get(doc["doc_id"]) == label
    ]
    held_out = labelled_docs[3::4]
    positive_rate = (sum(label_by_id.values()) + 1) / (len(label_by_id) + 2)
    train_sets = {
        view: [doc for doc in labelled_docs if doc not in held_out] for view in VIEWS
    }

    def fit_and_predict(view):
        tables = (pa.Table.from_pylist(rows) for rows in (train_sets[view], held_out))
        view_model = fit_view(view, *tables, float(logit(positive_rate)), model.hosts)
        return sigmoid(
            view_model.log_odds(Examples.of(pa.Table.from_pylist(docs), model.hosts))
        )

    for _ in range(2):
        probs = {view: fit_and_predict(view) for view in VIEWS}
        for student, teacher in (VIEWS, VIEWS[::-1]):
            used_ids = {doc["doc_id"] for doc in [*train_sets[student], *held_out]}
            for label, class_prior in ((0, 1 - positive_rate), (1, positive_rate)):
                is_eligible = (abs(probs[teacher] - label) <= 0.05) & (
                    abs(probs[student] - label) < 0.95
                )
                candidates = [
                    doc
                    for n, doc in enumerate(docs)
                    if is_eligible[n] and doc["doc_id"] not in used_ids
                ]
                train_sets[student] += [
                    doc | {"label": label}
                    for doc in candidates[: math.ceil(60 * class_prior)]
                ]

    scores_by_id = {row.doc_id: row for row in score_quality(docs_df, model).collect()}
    for view in VIEWS:
        assert [
            scores_by_id[doc["doc_id"]][f"{view}_score"] for doc in docs
        ] == pytest.approx(fit_and_predict(view), abs=1e-3)
    spam_scores = score_quality(
        docs_df.withColumn("text", F.repeat(F.lit("$$ buy "), 99)), model
    ).collect()
    assert all(
        row.metadata_score == pytest.approx(scores_by_id[row.doc_id].metadata_score)
        for row in spam_scores
    )


def test_word_features_alone_predict_quality(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 60) + [" silent", " listen"][n % 2] * 3)
            for n in range(600)
        ],
    )
    model = train_quality_model(
        docs_df,
        labelled(spark, [(n, n % 2) for n in range(400)]),
        CoTrainingConfig(rounds=0),
    )
    assert (
        sum(
            row.kept == row.doc_id % 2
            for row in score_quality(docs_df.filter("doc_id >= 400"), model).collect()
        )
        > 170
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(9003, 1), (9003, 1), (9005, 0), (9005, 1), (9006, None), (None, 0), (7, 0)]],
)
def test_drops_only_blank_texts_without_valid_negative_examples(spark, labels):
    rows = [(*row, None, None) for row in EDGE_CASE_ROWS]
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, labelled(spark, labels), CoTrainingConfig(rounds=1)
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row for row in EDGE_CASE_ROWS if split_words(row[1])
    )
    assert [0 <= row.score <= 1 for row in score_quality(docs_df, model).collect()] == [
        True
    ] * len(rows)


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df, train_quality_model(docs_df, labelled(spark, [(1, 1)]))
        ).collect()
        == []
    )
