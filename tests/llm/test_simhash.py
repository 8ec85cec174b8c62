"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from specloom.llm.jobs import simhash_duplicates
from specloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    simhash_groups,
)
from specloom.operators.frames import create_small_dataframe
from tests.brute_force import components
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    results = []
    for group in components(
        (a, b)
        for a in indices
        for b in indices
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ):
        min_doc_id = min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        results += [
            (rows[index][0], fingerprints[index], min_doc_id) for index in group
        ]
    return results


def make_near_duplicate_rows() -> list[tuple]:
    words = generate_text("original", 1500).split()
    truncated_texts = [" ".join(words[: 1500 - 6 * step]) for step in range(25)]
    return [
        *enumerate(
            [
                generate_text(1, 90),
                *truncated_texts,
                generate_text(1, 90).upper(),
                generate_text(2, 90),
            ]
        ),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "text", ["", "one", "A b", "a b c d e", "a a a a a a b", "É\xa0é\x0bx\x1cy\r\nZ z"]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


def test_simhash_groups_on_near_duplicates_and_edge_cases(spark):
    groups = collect_sorted_tuples(
        simhash_groups(make_documents_df(spark, make_near_duplicate_rows()))
    )
    actual = [(doc_id, simhash % 2**64, group) for doc_id, simhash, group in groups]
    assert_same_rows(actual, brute_force_near_duplicates(make_near_duplicate_rows()))
    assert len({simhash for _, simhash, group in actual if group == 1}) > 3


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(4, 2048), (4, 60), (1, 3), (0, 1)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng = Random(0)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 7))
            for n in range(150)
        }
    signed_rows = [((simhash + 2**63) % 2**64 - 2**63,) for simhash in fingerprints]
    edges = collect_sorted_tuples(
        link_fingerprints(
            create_small_dataframe(spark, signed_rows, "fingerprint bigint"),
            max_distance,
            24,
            max_bucket,
        )
    )
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    actual = components((a % 2**64, b % 2**64) for a, b in edges)
    assert sorted(map(sorted, actual)) == sorted(map(sorted, components(similar_pairs)))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, as_if_large):
    docs_df = make_documents_df(spark, make_near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        (doc_id, simhash)
        for doc_id, simhash, min_doc_id in brute_force_near_duplicates(
            make_near_duplicate_rows()
        )
        if doc_id == min_doc_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_sorted_tuples(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id, _ in expected],
    )


def test_empty_input(spark):
    assert records(simhash_groups(make_documents_df(spark, []))) == []


def test_simhash_duplicates_job_formats_fingerprints_as_hex(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(simhash_duplicates(spark, sample_dir)) == sorted(
        (doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in expected
    )
