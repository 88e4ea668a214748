import re

import pytest

import corpus_pipeline
from chatsteward.llm.queries import read_corpus_table
from chatsteward.sources.scratch import saved
from tests.llm.support import (
    EDGE_CASE_ROWS,
    split_words,
    find_base_pii_spans,
    documents,
)
from tests.support import to_multiset


def stage_results(spark, docs, source):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = saved(stage(spark, docs, source))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    return results


def test_each_stage_transforms_sample_corpus_with_edge_cases(spark, small):
    sample = [tuple(row)[:4] for row in read_corpus_table(spark, small).collect()]
    filtered, deduped, decontaminated, masked, pieces = stage_results(
        spark, documents(spark, sample + EDGE_CASE_ROWS), small
    ).values()

    retained_ids = {row.doc_id for row in filtered}
    labels = read_corpus_table(spark, small, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.98 * len(labels)

    assert (
        len(filtered)
        > len(deduped)
        == len({row.text for row in deduped})
        > 0.98 * len({row.text for row in filtered})
    )

    benchmark_texts = [
        row.text for row in read_corpus_table(spark, small, "benchmark").collect()
    ]
    assert {row.text for row in decontaminated} == {
        row.text
        for row in deduped
        if not any(text in row.text for text in benchmark_texts)
    }
    assert len(decontaminated) < len(deduped)

    secret_pattern = re.compile("AKIA|password=|token = ")
    changed_texts = {row.text for row in decontaminated} - {row.text for row in masked}
    assert (
        changed_texts
        == {
            row.text
            for row in decontaminated
            if find_base_pii_spans(row.text) or secret_pattern.search(row.text)
        }
        != set()
    )
    assert len(masked) == len(decontaminated) and all(
        row.n_chars == len(row.text) and "@" not in row.text for row in masked
    )

    assert sum(piece.start == 0 for piece in pieces) == len(masked)
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_in_isolation(spark, small, name, stage):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = stage(spark, docs, small)
    if name == "packing":
        assert to_multiset(result.filter("start = 0").select("doc_id")) == to_multiset(
            row[:1] for row in EDGE_CASE_ROWS
        )
        return
    rows_with_words = [row for row in EDGE_CASE_ROWS if split_words(row[1])]
    expected = {
        "quality": rows_with_words,
        "near_duplicates": {*rows_with_words, EDGE_CASE_ROWS[0]},
    }.get(name, EDGE_CASE_ROWS)
    assert result.dtypes == docs.dtypes and to_multiset(
        result.select("doc_id", "text")
    ) == to_multiset(expected)


def test_pipeline_returns_no_pieces_for_empty_tables(spark, small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, small, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
