"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from specloom.llm.batches import CHUNK_BYTES
from specloom.llm.jobs import repeated_passages
from specloom.llm.repeats import find_repeats, remove_repeats
from specloom.llm.suffix_array import suffix_arrays
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def assert_suffix_arrays_sorted(texts: list[bytes]) -> None:
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
        offset += len(text)
    assert (
        suffix_arrays(
            np.frombuffer(b"".join(texts), np.uint8), np.array([*map(len, texts)])
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=40) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    assert_suffix_arrays_sorted(texts)


def test_suffix_arrays_of_highly_repetitive_texts():
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = bytes(n.bit_count() % 2 for n in range(1024))
    assert_suffix_arrays_sorted(
        [
            fibonacci[-1],
            thue_morse,
            b"\0" * 500,
            b"",
            b"abc" * 200 + b"ab",
            bytes(range(256))[::-1],
        ]
    )


def brute_force_repeats(rows: list[tuple], length: int) -> list[dict]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return results


def make_rows_with_repeats() -> list[tuple]:
    passage = generate_text("passage", 70)
    original = generate_text("original", 400)
    texts = [
        f"{generate_text(n, 5 + n)} {passage} {generate_text(-n, 40)}"
        for n in range(30)
    ]
    texts += [
        original,
        original,
        original[:700] + "#" + original[700:],
        original[300:1100],
    ]
    texts += [
        f"<{generate_text(size, 80)[:size]}{end}"
        for size in (198, 199, 200)
        for end in ">)"
    ]
    texts += [
        "ab" * 100,
        "cd" * 101,
        "é" * 300,
        generate_text("period", 9) * 12,
        generate_text("long period", 50) * 2,
    ]
    # The very long edge-case row is hashed in chunks, and this substring crosses a chunk boundary.
    texts.append(generate_text("long", 40_000)[CHUNK_BYTES - 1 :][:201])
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("max_variants", [256, 2])
def test_find_repeats_on_synthetic_repeats_and_edge_cases(spark, max_variants):
    result_df = find_repeats(
        make_documents_df(spark, make_rows_with_repeats()), max_variants=max_variants
    )
    assert_same_rows(
        records(result_df), brute_force_repeats(make_rows_with_repeats(), 200)
    )


@pytest.mark.parametrize("length", [1, 13])
def test_find_repeats_on_random_text_with_hot_key_splitting(spark, as_if_large, length):
    rng = Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randint(0, 150))) + chr(48 + n))
        for n in range(40)
    ]
    assert_same_rows(
        records(find_repeats(make_documents_df(spark, rows), length, 30)),
        brute_force_repeats(rows, length),
    )


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = generate_text("shared", 60)
    # The characters before the shared passage end in the same UTF-8 byte, and those after it start with the same byte.
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"cũ{shared}èd"),
        (3, shared),
        (4, None),
        (5, ""),
        (None, "clean"),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(cleaned_df.select("doc_id", "text")) == [
        (None, "clean"),
        (1, "ab"),
        (2, "cd"),
        (4, None),
        (5, ""),
    ]


def test_empty_input(spark):
    assert records(find_repeats(make_documents_df(spark, []))) == []


def test_repeated_passages_job_reports_digests(spark, sample_dir):
    expected = [
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_bytes"] - len(r["kept"]),
            len(r["spans"]),
            hashlib.sha256(r["kept"]).hexdigest(),
        )
        for r in brute_force_repeats(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(repeated_passages(spark, sample_dir)), expected
    )
