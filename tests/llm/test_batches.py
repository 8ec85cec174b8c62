"""Tests for the helpers that bound per-task memory usage."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from specloom.llm.arrays import SpanHasher, sliding_minimum, union_sets
from specloom.llm.batches import iter_chunks, rebatch_by_key
from tests.brute_force import components

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_keeps_groups_intact_and_exceeds_limit_only_for_single_key(
    keys, batch_size, max_rows
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key", max_rows)
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))
    assert all(len(set(batch)) == 1 or 0 < len(batch) <= max_rows for batch in batches)


def test_oversized_text_gets_separate_chunk():
    batch = pa.record_batch({"text": ["a", "b", "c" * 50, "", "d"]})
    assert [len(chunk) for chunk in iter_chunks([batch], limit=10)] == [2, 1, 2]


@hypothesis_settings
@given(st.lists(st.integers(0, 2), min_size=4, max_size=40), st.integers(1, 4))
def test_window_hashes_and_minima(symbols, width):
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    hashes = SpanHasher(np.array(symbols, np.uint8)).windows(width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert sliding_minimum(np.array(symbols), width).tolist() == [*map(min, windows)]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_sets_uses_smallest_member_as_root(pairs):
    roots = np.arange(20)
    union_sets(roots, *np.array(pairs).T)
    expected_roots = {
        member: min(group) for group in components(pairs) for member in group
    }
    assert roots.tolist() == [
        expected_roots.get(member, member) for member in range(20)
    ]
