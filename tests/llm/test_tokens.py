import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatsteward.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from chatsteward.llm.sentences import sentence_ends
from chatsteward.llm.tokens import Encoder, read_tokenizer, tokenizer_path

CHARACTERS = "ab Z9.,!?;:'\n\t\r×éİΣ中😀\u0301\u00a0\u0085\u2028\u3000\ufdd0"
FRAGMENTS = st.sampled_from([*CHARACTERS, "  ", "'s", "<|endoftext|>"])
TEXTS = st.lists(
    st.none() | st.text() | st.lists(FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(name):
    encoder = Encoder(read_tokenizer(tokenizer_path(name)))
    reference = Tokenizer.from_file(tokenizer_path(name))

    @given(TEXTS)
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    def assert_matches_reference(texts):
        ids, offsets, _ = encoder.encode(pa.array(texts, pa.string()), 7)
        actual = [
            ids[start:end].tolist()
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        assert actual == [
            [*reference.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]

    assert_matches_reference()


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking():
    definition = json.loads(read_tokenizer(tokenizer_path(FILE_TOKENIZER)))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    ids = Encoder(json.dumps(definition)).encode(pa.array([text]), 0).ids
    assert (
        ids[:-1].tolist() == Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    )


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_chunking_preserves_token_ids_regardless_of_character_before_delimiter(name):
    texts = [
        "TAKSİ. Geldi",
        *(
            f"ab{chr(code_point)}{delimiter}cd"
            for code_point in range(0x800)
            for delimiter in " \n.,;:!?"
        ),
    ]
    ids = Encoder(read_tokenizer(tokenizer_path(name))).encode(pa.array(texts), 7).ids
    expected_encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.tolist() == [
        token for encoding in expected_encodings for token in [*encoding.ids, 7]
    ]


def test_sentences_end_at_multilingual_terminators_or_newlines():
    sentences_by_doc = [
        ["one two.", " three", " \n\nfour, 3.5 five. "],
        [""],
        ["\n six?!", " “seven.”", " (eight…)", " nine"],
        ["中文。", "「再见！」", "好。"],
        ["नमस्ते।", " धन्यवाद"],
    ]
    texts = pa.array([None, *map("".join, sentences_by_doc)])
    path = tokenizer_path(PACKING_TOKENIZER)
    _, doc_offsets, sentence_offsets = Encoder(read_tokenizer(path)).encode(
        texts, 1, sentence_ends(texts)
    )
    tokenizer = Tokenizer.from_file(path)
    assert sentence_offsets.tolist() == [
        start + len(tokenizer.encode("".join(sentences[:n]), add_special_tokens=False))
        for sentences, start in zip(sentences_by_doc, doc_offsets[1:], strict=False)
        for n in range(1, len(sentences))
    ]
