import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chatsteward.llm.word_table import WordTable

# Generate words that differ only in trailing zero bytes or near the maximum key length.
WORDS = st.builds(
    lambda prefix_len, suffix: b"x" * prefix_len + bytes(suffix),
    st.sampled_from([0, 1, 7, 29, 30, 31, 32, 300]),
    st.lists(st.sampled_from([0, 1, 31, 32]), max_size=3),
)


@given(
    st.lists(st.lists(WORDS, unique=True, max_size=30), max_size=8), st.integers(1, 40)
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_lookups_are_correct_at_any_load_factor(batches, capacity):
    table = WordTable(lambda words: words, np.dtype(np.uint8), capacity)
    for words in batches + batches:
        assert table.ids_of(pa.array(words, pa.binary())).to_pylist() == words


def test_only_words_exceeding_max_key_length_bypass_cache():
    cache_misses = []

    def record_cache_misses(words):
        cache_misses.extend(words.to_pylist())
        return words

    short_words = [b"%d" % n for n in range(1000)] + [b"x" * 31]
    long_word = b"x" * 32
    table = WordTable(
        record_cache_misses, np.dtype(np.uint8), capacity=len(short_words)
    )
    for words in (
        short_words[:600],
        [*short_words, long_word],
        [long_word, *short_words],
    ):
        assert table.ids_of(pa.array(words)).to_pylist() == words
    assert cache_misses == [*short_words, long_word, long_word]
