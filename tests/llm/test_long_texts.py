"""Tests that processing a long text in sections matches processing it whole and keeps memory usage low."""

import tracemalloc
from collections import Counter
from collections.abc import Callable

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from specloom.llm.batches import iter_sections
from specloom.llm.decontamination import iter_prefiltered_windows
from specloom.llm.encoder import Encoder
from specloom.llm.language import ngram_counts
from specloom.llm.packing import PACKING_TOKENIZER
from specloom.llm.quality import hashed_ngrams
from specloom.llm.simhash import fingerprint
from specloom.llm.token_counts import PrefixTrie, UnigramModel
from specloom.llm.vocabularies import read_vocabulary_file
from tests.llm.corpora import generate_text

WORDS = [
    "ran",
    "ran",
    "so",
    "Mary",
    "Ann",
    "The",
    "3",
    "twenty",
    "one",
    "km",
    "$",
    "研",
    "щи",
    "é",
    "",
]
SEPARATORS = [" ", " ", " ", "\n", "  ", ", ", "-", ""]
REJECT_ALL_FILTER = np.zeros(2**20, np.uint64)
ACCEPT_ALL_FILTER = ~REJECT_ALL_FILTER

texts = st.lists(
    st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)).map("".join),
    max_size=40,
).map("".join)
block_sizes = st.integers(1, 20)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(texts, block_sizes)
def test_sections_preserve_text_and_word_boundaries(text, size):
    sections = list(iter_sections(text, size=size))
    assert "".join(sections) == text
    assert [word for section in sections for word in section.split()] == text.split()


@hypothesis_settings
@given(texts, block_sizes)
def test_character_ngrams_are_independent_of_section_size(text, size):
    assert np.array_equal(ngram_counts(text, size), ngram_counts(text))


@hypothesis_settings
@given(texts, block_sizes)
def test_token_ngrams_are_independent_of_section_size(text, size):
    def count_features(*args) -> Counter:
        return Counter(
            feature
            for features, _ in hashed_ngrams([text * 3], *args)
            for feature in features
        )

    assert count_features(size) == count_features()


@hypothesis_settings
@given(texts, block_sizes)
def test_template_windows_are_independent_of_section_size(text, size):
    def collect_windows(*args) -> list[tuple]:
        batches = iter_prefiltered_windows([text * 3], [2, 5], ACCEPT_ALL_FILTER, *args)
        return sorted(
            tuple(window.values())
            for _, windows in batches
            for window in windows.to_pylist()
        )

    assert collect_windows(size) == collect_windows()


def measure_peak_bytes_per_char(func: Callable[[str], object]) -> float:
    """Return peak bytes per character for ``func`` on a multi-megabyte text, after a warm-up call builds its tables."""
    passage = generate_text("long", 1000) + " "
    func(passage)
    text = passage * 1200
    tracemalloc.start()
    try:
        func(text)
        return tracemalloc.get_traced_memory()[1] / len(text)
    finally:
        tracemalloc.stop()


def test_peak_memory_stays_within_small_multiple_of_text_size():
    encoder = Encoder(read_vocabulary_file(PACKING_TOKENIZER))
    assert measure_peak_bytes_per_char(ngram_counts) < 4
    assert (
        measure_peak_bytes_per_char(
            lambda text: sum(len(features) for features, _ in hashed_ngrams([text]))
        )
        < 4
    )
    assert (
        measure_peak_bytes_per_char(
            lambda text: list(iter_prefiltered_windows([text], [8], REJECT_ALL_FILTER))
        )
        < 4
    )
    assert measure_peak_bytes_per_char(lambda text: encoder.encode([text])) < 4
    assert measure_peak_bytes_per_char(lambda text: fingerprint(text.encode())) < 4
    assert (
        measure_peak_bytes_per_char(PrefixTrie(UnigramModel({"th": -1.0})).measure) < 4
    )
