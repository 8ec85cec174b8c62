"""Tests for tokenization and sequence packing: each token is packed once, in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from specloom.llm.encoder import Encoder
from specloom.llm.jobs import packed_sequences
from specloom.llm.packing import PACKING_TOKENIZER, assemble_sequences, pack_pieces
from specloom.llm.packing_plan import (
    enumerate_patterns,
    fit_repeats,
    pack_residual,
    plan_packing,
    round_repeats,
)
from specloom.llm.tokenizing import tokenize_into_pieces
from specloom.llm.vocabularies import read_vocabulary_file
from specloom.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file(PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    return pieces


def assert_tightly_packed(packed_pieces: list[dict], capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= math.ceil(sum(sequence_lengths.values()) / capacity) + 1
    )


def count_sequences(plan) -> int:
    return sum(repeats for _, repeats in plan)


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_uses_every_piece_once(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts])):
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == Counter(dict(enumerate(counts, start=1)))


def test_pattern_packing_outperforms_best_fit_on_adversarial_input():
    histogram = np.bincount(
        [51] * 600
        + [27] * 600
        + [22] * 600
        + [26] * 600
        + [24] * 600
        + [40] * 600
        + [30] * 1200
    )
    histogram.resize(101, refcheck=False)
    assert (
        count_sequences(plan_packing(histogram))
        <= 1501
        < 1560
        < count_sequences(pack_residual([], histogram.tolist()))
    )


def test_fitted_patterns_cover_nearly_all_of_large_corpus():
    lengths = np.random.default_rng(0).lognormal(4.2, 1, 10**6).astype(int) % 512 + 1
    histogram = np.bincount(lengths)
    patterns = enumerate_patterns(histogram, 6)
    plan, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    assert 0.95 * lengths.sum() / 512 < count_sequences(plan)
    assert count_sequences(pack_residual(plan, residual)) < 1.001 * lengths.sum() / 512


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word):
    tokenizer_json = read_vocabulary_file(name)
    encoder = Encoder(tokenizer_json, slot_bits=6)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    assert encoder.encodes_by_word == by_word
    edge_cases = [
        *" \n\x0b\x1c\x85\xa0\u0301\u030c\u0338'.,=<1aJsΣİß研🦉",
        "'ll",
        "<|endoftext|>",
        " Word",
        "x" * 70,
    ]
    fragments = st.sampled_from(edge_cases) | st.characters(max_codepoint=0x600)

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.lists(fragments, max_size=12).map("".join), max_size=4))
    def assert_matches_tokenizer(texts):
        actual = [ids.tolist() for ids in encoder.encode(texts)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, make_edge_case_rows()), PACKING_TOKENIZER, 1, 100
        ),
        100,
    )
    pieces = records(packed_df)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    assert_tightly_packed(pieces, 100)
    recovered = [
        (
            *list(piece.values())[:4],
            sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :][
                : 4 * piece["length"]
            ],
        )
        for piece in pieces
    ]
    assert_same_rows(recovered, reference_chunks(make_edge_case_rows(), 100))
    assert all(4 * sum(row["lengths"]) == len(row["ids"]) for row in sequences.values())


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c d")]),
        PACKING_TOKENIZER,
        1,
        4,
    )
    assert collect_sorted_tuples(pieces_df.drop("ids")) == [
        (1, 0, 0, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 1),
    ]


def test_packs_many_duplicate_pieces_with_extra_columns(spark):
    rows = [(n % 50, 0, 3 if n % 3 else 4) for n in range(900)]
    pieces_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, piece int, length bigint")
    )
    packed_pieces = records(pack_pieces(pieces_df, 10))
    assert len(packed_pieces) == 900 and packed_pieces[0]["rank"] == "extra"
    assert_tightly_packed(packed_pieces, 10)
    with pytest.raises(ValueError, match="300 pieces"):
        pack_pieces(pieces_df, 3)


def test_empty_table(spark):
    assert (
        records(
            pack_pieces(
                tokenize_into_pieces(
                    make_documents_df(spark, []), PACKING_TOKENIZER, 1, 8
                ),
                8,
            )
        )
        == []
    )


def test_job_matches_reference_chunks_and_packs_tightly(spark, larger_sample_dir):
    packed_df = packed_sequences(spark, larger_sample_dir)
    expected = reference_chunks(
        read_table_rows(larger_sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert_same_rows(
        collect_sorted_tuples(packed_df.drop("sequence_id", "offset")),
        [(*rest, zlib.crc32(ids)) for *rest, ids in expected],
    )
    assert_tightly_packed(records(packed_df), 4096)
