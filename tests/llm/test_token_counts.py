"""Tests for unigram token counts against exhaustive segmentation and the SentencePiece encoder."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from specloom.llm.jobs import COUNTING_VOCABULARY, document_token_counts
from specloom.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_table_rows
from tests.support import assert_same_rows, records, collect_sorted_tuples


def segmentations(text: str, scores: dict[str, float]):
    """Yield (score, piece lengths in reverse order, token count) for every segmentation of ``text``."""
    if not text:
        yield 0.0, (), 0
    for size in range(1, len(text) + 1):
        piece = text[-size:]
        if piece in scores or size == 1:
            piece_score, n_piece_tokens = (
                (scores[piece], 1)
                if piece in scores
                else (min(scores.values()) - 10, len(piece.encode()))
            )
            for score, sizes, count in segmentations(text[:-size], scores):
                yield score + piece_score, (size, *sizes), count + n_piece_tokens


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé", min_size=1, max_size=7)),
    st.sampled_from([3, 1000]),
)
def test_trie_finds_best_segmentation(scores, words, max_nodes):
    trie = PrefixTrie(UnigramModel(scores), max_nodes)
    assert [trie[word] for word in words] == [
        max(segmentations("▁" + word, scores))[2] for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(
        UnigramModel({"▁walk": -1.0, "ed": -1.0, "er": -1.0}, byte_fallback=False)
    )
    assert [trie[word] for word in ("walked", "walker", "walk", "walked", "walké")] == [
        2,
        2,
        1,
        2,
        2,
    ]
    assert trie.n_nodes == 1 + len("▁walked") + len("r") + len("é")


def sentencepiece_counts(rows: list[tuple]) -> list[tuple]:
    """Return reference counts from SentencePiece, using a unigram model built from the same pieces and scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    scores = UnigramModel.from_sentencepiece(COUNTING_VOCABULARY).scores
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    encoder = SentencePieceProcessor(model_proto=b"".join(pieces) + byte_fallback)
    doc_words = [(doc_id, (text or "").split()) for doc_id, text in rows]
    return [
        (doc_id, len(words), sum(len(encoder.encode(word)) for word in words))
        for doc_id, words in doc_words
    ]


def test_count_tokens_on_edge_cases_when_trie_reaches_node_limit(spark):
    result_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()),
        UnigramModel.from_sentencepiece(COUNTING_VOCABULARY),
        500,
    )
    assert_same_rows(
        collect_sorted_tuples(result_df), sentencepiece_counts(make_edge_case_rows())
    )


def test_empty_input(spark):
    assert records(count_tokens(make_documents_df(spark, []), UnigramModel({}))) == []


def test_document_token_counts_job_matches_sentencepiece(spark, sample_dir):
    expected = sentencepiece_counts(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_sorted_tuples(document_token_counts(spark, sample_dir)), expected
    )
