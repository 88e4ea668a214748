import pytest
import zstandard

from chatsteward.llm.columns import in_fold
from chatsteward.llm.language import (
    CompressionConfig,
    identify_languages,
    learn_dictionaries,
)
from chatsteward.llm.queries import compression_languages, read_corpus_table
from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import to_multiset

SYLLABLES_BY_LANGUAGE = {
    "soft": SYLLABLES,
    "hard": "krz tsch örg üpf str änk wyk zgr pfl ulm".split(),
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 200, syllables), lang)
        for n in range(40)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]
    return learn_dictionaries(
        documents(
            spark,
            [*rows, (1, "unlabelled", None), (2, None, "mute"), (3, "12", "mute")],
        )
    )


def test_identifies_languages_of_held_out_documents(spark, small):
    rows = (
        compression_languages(spark, small)
        .join(read_corpus_table(spark, small), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert sum(row.lang_accepted == row.lang for row in rows) > 0.97 * len(rows)


def test_full_text_dictionaries_identify_languages_of_held_out_documents(spark, small):
    docs_df = read_corpus_table(spark, small)
    full_text_config = CompressionConfig(excerpt_chars=None)
    full_text_dicts = learn_dictionaries(
        docs_df.filter(~in_fold(2, 4)), full_text_config
    )
    texts = {
        row.text
        for row in docs_df.filter(~in_fold(2, 4)).filter("lang = 'en'").collect()
    }
    included_texts = [
        text for text in texts if f" {text.lower()} ".encode() in full_text_dicts["en"]
    ]
    assert (
        sum(len(text.encode()) for text in included_texts)
        >= full_text_config.dictionary_bytes
    )
    rows = (
        identify_languages(docs_df.filter(in_fold(2, 4)), full_text_dicts)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_accepted == row.lang for row in rows) > 0.95 * len(rows)


def test_predictions_match_compressed_size_reference(spark, dictionaries):
    def get_compressed_size(text, dict_content):
        dict_size_bits = len(dict_content).bit_length()
        params = zstandard.ZstdCompressionParameters(
            window_log=dict_size_bits + 1,
            hash_log=dict_size_bits,
            chain_log=dict_size_bits,
            search_log=4,
            min_match=4,
            strategy=4,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        data = f" {text} ".encode()
        return sum(
            len(compressor.compress(data[n : n + 2048] + bytes(64)))
            for n in range(0, len(data), 2048)
        )

    texts = [
        f"{generate_text(-n, n * 13 % 500)} {generate_text(-n, n * 7 % 400, SYLLABLES_BY_LANGUAGE['hard'])}"
        for n in range(1, 80)
    ]
    expected = []
    for text in texts:
        sizes = {
            lang: get_compressed_size(text, dict_content)
            for lang, dict_content in dictionaries.items()
        }
        best_size, runner_up_size = sorted(sizes.values())
        expected.append(
            (
                min(sizes, key=sizes.get),
                runner_up_size - best_size < max(2, 0.02 * runner_up_size),
            )
        )
    actual = sorted(
        identify_languages(
            documents(spark, list(enumerate(texts))), dictionaries
        ).collect()
    )
    assert [(row.lang_pred, row.rejected) for row in actual] == expected and len(
        set(expected)
    ) > 2


def test_uses_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    soft_text, hard_text = (
        generate_text(99, 3000, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    docs_df = documents(
        spark, [(1, soft_text), (2, soft_text[:3000] + hard_text), (3, "中文")]
    )
    monolingual, mixed, unknown = sorted(
        identify_languages(docs_df, dictionaries).collect()
    )
    assert (monolingual.lang_accepted, mixed.lang_accepted, unknown.lang_accepted) == (
        "soft",
        "hard",
        "und",
    )
    assert (unknown.lang_pred, unknown.score, unknown.rejected) == (
        next(iter(dictionaries)),
        0.5,
        True,
    )


def test_returns_prediction_for_every_edge_case_row(spark, dictionaries):
    rows = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3")]), dictionaries
    ).collect()
    assert dictionaries.keys() == SYLLABLES_BY_LANGUAGE.keys()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    without_letters = to_multiset(
        (row.doc_id, row.score)
        for row in rows
        if row.lang_pred not in SYLLABLES_BY_LANGUAGE
    )
    assert without_letters == to_multiset(
        (doc_id, 0) for doc_id in (-5, 9001, 9002, None, 1)
    )


def test_handles_zero_or_one_language_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, [(1, "words")])
    assert (
        identify_languages(docs_df, learn_dictionaries(documents(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(docs_df, learn_dictionaries(docs_df)).first().lang_accepted
        == "en"
    )
    assert identify_languages(documents(spark, []), dictionaries).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="3 languages"):
        learn_dictionaries(
            documents(spark, [(n, "word", f"l{n}") for n in range(3)]),
            CompressionConfig(max_languages=2),
        )
