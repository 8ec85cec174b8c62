"""Exact substring deduplication: remove long strings that occur more than once in a corpus, using suffix arrays.

A *window* is a string of ``min_length`` bytes. A corpus does not fit in one suffix array, so windows are partitioned
by content. The partition key, or *anchor*, is the window's minimizer: the smallest hash among its substrings of a
fixed, shorter length. Equal windows are thus colocated. Consecutive windows with the same anchor form a *segment*.

Identical segments are counted and shuffled once. The distinct segments (*variants*) of each anchor are then
suffix-sorted, and a window is a duplicate if it equals a neighbour in that order. An anchor with too many variants,
as at the boundary of a very common passage, is repartitioned using longer substrings, and finally the whole window.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    isnotnull,
    left,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from specloom.llm.arrays import (
    SpanHasher,
    concat_ranges,
    find_runs,
    find_runs_from_breaks,
    sliding_minimum,
)
from specloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    byte_lengths,
    iter_chunks,
    concat_bytes,
    to_list_array,
    map_batches,
    rebatch_by_key,
)
from specloom.llm.corpus import (
    DOC_TYPE,
    join_with_key_counts,
    doc_key,
    save,
    text_or_empty,
)
from specloom.llm.suffix_array import suffix_arrays
from specloom.operators.skew import HotKeys, max_broadcast_bytes
from specloom.session import get_shuffle_partitions

MIN_LENGTH = 200
MAX_VARIANTS = 256

_SORT_BATCH_BYTES = 2**19
_COMPARE_BATCH_WINDOWS = 2**12
_SLICE_BATCH_BYTES = 2**20

# These detect hot anchors with more than about 2,000 segments. They affect only partitioning, not the result.
_SAMPLE_FRACTION = 0.005
_FREQUENT_ANCHOR_THRESHOLD = 10

# An excerpt is a slice of a document that starts at byte offset ``base`` and represents ``copies`` occurrences.
_EXCERPT_SCHEMA = f"doc {DOC_TYPE}, base int, copies bigint, data binary"
_SEGMENT_SCHEMA = f"doc {DOC_TYPE}, base int, copies bigint, start int, stop int, anchor bigint, digest bigint, periodic boolean"
_SPANS_SCHEMA = "spans array<struct<start: bigint, stop: bigint>>"
_VARIANT_KEYS = ["anchor", "digest"]


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, the ``spans`` removed from its UTF-8 text, and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another position, even
    an overlapping one in the same document. Every occurrence is removed, including all copies of a duplicate row.
    ``spans`` lists the maximal removed ranges as ``start, stop``. Null texts and texts shorter than ``min_length``
    are unaffected. ``max_variants`` limits the segments per suffix array; it does not change the result.
    """
    texts = docs.select(
        doc_key(),
        text_or_empty().cast("binary").alias("data"),
        doc_key()["doc_id"].alias("payload"),
    )
    deduped = _remove_spans(texts, repeated_spans(texts, min_length, max_variants))
    return deduped.withColumnRenamed("payload", "doc_id")


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from ``text``, preserving all columns of ``docs``.

    A partially removed multi-byte character is removed entirely, and a document left with no characters is dropped.
    Texts that were already null or empty are unchanged.
    """
    # The text is carried in a separate binary column. The struct field only records whether it was null.
    row = struct("*").withField("text", left("text", lit(0)))
    texts = docs.select(
        doc_key(), text_or_empty().cast("binary").alias("data"), row.alias("payload")
    )
    deduped = _remove_spans(
        texts, repeated_spans(texts, min_length, max_variants), whole_characters=True
    )
    restored = col("payload").withField(
        "text", concat("payload.text", col("kept").cast("string"))
    )
    return (
        deduped.filter("n_bytes = 0 OR length(kept) > 0")
        .select(restored.alias("row"))
        .select("row.*")
    )


def repeated_spans(texts: DataFrame, min_length: int, max_variants: int) -> DataFrame:
    """Return possibly overlapping ``doc, start, stop`` spans that cover the duplicate windows of ``doc, data``.

    Segments are treated as identical if both their 64-bit anchors and their 64-bit digests match.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    excerpts = texts.selectExpr("doc", "0 AS base", "1L AS copies", "data")
    span_dfs = []
    for reach in _anchor_window_sizes(min_length):
        segments = save(
            _segments_with_shared_anchors(excerpts, min_length, reach), "stretches"
        )
        variants = save(_aggregate_variants(segments), "variants")
        duplicates = join_with_key_counts(
            segments,
            variants.filter("copies > 1"),
            _VARIANT_KEYS,
            ["doc", "start"],
            "left_semi",
        )
        unresolved = save(
            _fetch_variant_excerpts(_filter_unresolved_variants(variants), excerpts),
            "contested",
        )
        is_oversized = (col("n_variants") > max_variants) & lit(reach > 1)
        spans = duplicates.select("doc", "start", "stop").union(
            _sort_and_compare(unresolved.filter(~is_oversized), min_length)
        )
        span_dfs.append(save(spans, "spans"))
        excerpts = unresolved.filter(is_oversized).select(
            "doc", "base", "copies", "data"
        )
        if excerpts.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _anchor_window_sizes(min_length: int) -> list[int]:
    """Return the number of candidate anchor substrings per window (``reach``) for each partitioning pass."""
    return sorted(
        {max(1, 3 * min_length // 4), max(1, min_length // 16), 1}, reverse=True
    )


def _iter_blocks(
    batches: Batches, min_length: int
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, int]]:
    """Yield the rows, concatenated bytes, row sizes and byte offset of each block that contains a window.

    A very long excerpt is split into several blocks, which overlap so that each window lies in exactly one.
    """
    for chunk in iter_chunks(batches, "data"):
        data = concat_bytes(chunk["data"])
        sizes = byte_lengths(chunk["data"])
        if len(chunk) == 1:
            for block_offset in range(0, len(data) - min_length + 1, CHUNK_BYTES):
                block = data[block_offset : block_offset + CHUNK_BYTES + min_length - 1]
                yield chunk, block, np.array([len(block)]), block_offset
        elif sizes.max() >= min_length:
            yield chunk, data, sizes, 0


def _cut(batches: Batches, min_length: int, reach: int):
    """Split excerpts into segments of at most ``reach`` windows."""
    for chunk, data, sizes, block_offset in _iter_blocks(batches, min_length):
        hashes = SpanHasher(np.frombuffer(data, np.uint8)).windows(
            min_length - reach + 1
        )
        anchors = sliding_minimum(hashes, reach)

        offsets = np.cumsum(sizes) - sizes
        window_stops = offsets + np.maximum(sizes - min_length + 1, 0)
        boundaries = np.unique(
            np.concatenate([find_runs(anchors)[0], offsets, window_stops])
        )
        # Only periodic text has the same anchor for more than ``reach`` consecutive windows.
        n_parts = -(-np.diff(boundaries) // reach)
        starts = boundaries[:-1].repeat(n_parts) + reach * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        stops = np.append(starts[1:], boundaries[-1]) + min_length - 1
        row_indices = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts < window_stops[row_indices]
        starts, stops, row_indices = (
            starts[in_bounds],
            stops[in_bounds],
            row_indices[in_bounds],
        )

        digests = [
            xxh3_64_intdigest(data[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        # A segment can repeat within itself only if its anchor occurs twice.
        low_hashes = np.sort(hashes[hashes <= anchors[starts].max()])
        periodic = (
            low_hashes.searchsorted(anchors[starts], "right")
            - low_hashes.searchsorted(anchors[starts])
            > 1
        )
        shifts = (chunk["base"].to_numpy() + block_offset - offsets)[row_indices]
        source_cols = chunk.select(["doc", "base", "copies"]).take(row_indices).columns
        yield *source_cols, starts + shifts, stops + shifts, anchors[starts], np.array(
            digests, np.uint64
        ), periodic


def _segments_with_shared_anchors(
    excerpts: DataFrame, min_length: int, reach: int
) -> DataFrame:
    """Return the segments that may contain duplicates. Most have a unique anchor and are dropped unless periodic.

    An anchor that is frequent in a sample is known to be shared, so its segments can be salted across tasks.
    """
    sampled = map_batches(
        excerpts.sample(_SAMPLE_FRACTION, seed=0),
        _cut,
        _SEGMENT_SCHEMA,
        min_length,
        reach,
    )
    counts = (
        sampled.groupBy("anchor")
        .count()
        .filter(col("count") > _FREQUENT_ANCHOR_THRESHOLD)
    )
    hot_keys = HotKeys.from_counts(
        save(counts, "anchors"), ["anchor"], _FREQUENT_ANCHOR_THRESHOLD
    )

    segments = map_batches(excerpts, _cut, _SEGMENT_SCHEMA, min_length, reach)
    is_hot = lit(False)
    if hot_keys:
        segments = hot_keys.with_slices(segments, ["anchor"])
        is_hot = isnotnull("_slices")
    salted = segments.withColumn("salt", when(is_hot, F.hash("doc", "start"))).drop(
        "_slices"
    )
    counted = salted.withColumn(
        "n", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return counted.filter("n > 1 OR salt IS NOT NULL OR copies > 1 OR periodic").drop(
        "n", "salt", "periodic"
    )


def _aggregate_variants(segments: DataFrame) -> DataFrame:
    """Return the distinct segments, each with its total ``copies`` and one representative location, ``place``."""
    location = F.min(struct("doc", "base", "start", "stop")).alias("place")
    return segments.groupBy(*_VARIANT_KEYS).agg(
        count("*").alias("count"), F.sum("copies").alias("copies"), location
    )


def _filter_unresolved_variants(variants: DataFrame) -> DataFrame:
    """Keep the variants of anchors with at least one segment that is not already a known exact duplicate."""
    anchors = variants.groupBy("anchor").agg(
        count("*").alias("count"), F.min("copies").alias("rarest")
    )
    unresolved_anchors = save(anchors.filter("rarest = 1"), "anchors")
    unresolved = join_with_key_counts(
        variants.drop("count"), unresolved_anchors, ["anchor"], ["digest"], "inner"
    )
    return unresolved.withColumnRenamed("count", "n_variants")


def _fetch_variant_excerpts(variants: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Extract each variant as a separate excerpt, with its ``anchor`` and ``n_variants``."""
    request = struct("place.start", "place.stop", "copies", "anchor", "n_variants")
    requests = variants.groupBy("place.doc", "place.base").agg(
        collect_list(request).alias("requests")
    )
    joined = _join_array_table(excerpts.drop("copies"), requests, "requests", "inner")
    return map_batches(
        joined, _slice, f"{_EXCERPT_SCHEMA}, anchor bigint, n_variants bigint"
    )


def _join_array_table(
    texts: DataFrame, table: DataFrame, array_col: str, how: str
) -> DataFrame:
    """Join texts to a table of join keys and one array column. Broadcast it if small, to avoid shuffling text."""
    table = save(table, array_col)
    item_bytes = 8 * (len(table.schema[array_col].dataType.elementType) + 2)
    n_bytes = table.agg(zeroifnull(F.sum(80 + item_bytes * size(array_col)))).first()[0]
    can_broadcast = n_bytes <= max_broadcast_bytes(texts.sparkSession)
    return texts.join(
        table.hint("broadcast" if can_broadcast else "merge"),
        table.drop(array_col).columns,
        how,
    )


def _slice(batches: Batches):
    seen = set()
    for chunk in iter_chunks(batches, "data", _SLICE_BATCH_BYTES):
        # Deduplicate rows within the task; one copy is enough.
        keys = zip(
            *(column.to_pylist() for column in (*chunk["doc"].flatten(), chunk["base"]))
        )
        unseen = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(unseen)
        chunk = chunk.take(np.array(list(unseen.values()), int))
        data, sizes = concat_bytes(chunk["data"]), byte_lengths(chunk["data"])
        row_indices = np.arange(len(chunk)).repeat(
            chunk["requests"].value_lengths().to_numpy()
        )
        starts, stops, copies, anchors, n_variants = (
            chunk["requests"].flatten().flatten()
        )
        shifts = (np.cumsum(sizes) - sizes - chunk["base"].to_numpy())[row_indices]
        bounds = zip(
            (starts.to_numpy() + shifts).tolist(), (stops.to_numpy() + shifts).tolist()
        )
        yield chunk["doc"].take(row_indices), starts, copies, [
            data[slice(*bound)] for bound in bounds
        ], anchors, n_variants


def _sort_and_compare(unresolved: DataFrame, min_length: int) -> DataFrame:
    # Batched construction is cheapest when the suffix arrays are of similar size.
    partitioned = unresolved.repartition(
        get_shuffle_partitions(unresolved.sparkSession), "anchor"
    )
    ordered = partitioned.sortWithinPartitions("n_variants", "anchor")
    return map_batches(
        ordered, _equal_neighbours, f"doc {DOC_TYPE}, start int, stop int", min_length
    )


def _equal_neighbours(batches: Batches, min_length: int):
    """Build one suffix array per anchor, and yield the spans of windows that equal an adjacent entry."""
    for batch in rebatch_by_key(
        batches, "anchor", max(1, _SORT_BATCH_BYTES // (2 * min_length))
    ):
        data = concat_bytes(batch["data"])
        sizes = byte_lengths(batch["data"])
        offsets = np.cumsum(sizes) - sizes
        bytes_per_anchor = np.add.reduceat(
            sizes, find_runs(batch["anchor"].to_numpy())[0]
        )
        order = suffix_arrays(np.frombuffer(data, np.uint8), bytes_per_anchor)

        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets, sizes - min_length + 1)] = True
        duplicates = np.flatnonzero(
            _mark_equal_neighbours(data, order[is_window_start[order]], min_length)
        )
        if len(duplicates):
            row_indices = offsets.searchsorted(duplicates, "right") - 1
            run_starts, n_windows = find_runs_from_breaks(
                (np.diff(duplicates) > 1) | (np.diff(row_indices) > 0)
            )
            starts = (
                duplicates[run_starts]
                + (batch["base"].to_numpy() - offsets)[row_indices[run_starts]]
            )
            yield batch["doc"].take(
                row_indices[run_starts]
            ), starts, starts + n_windows + min_length - 1


def _mark_equal_neighbours(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_duplicate = np.zeros(len(data), bool)
    for batch_start in range(0, len(order), _COMPARE_BATCH_WINDOWS):
        starts = order[batch_start : batch_start + _COMPARE_BATCH_WINDOWS + 1]
        strings = windows[starts]
        matches = np.flatnonzero(strings[1:] == strings[:-1])
        is_duplicate[starts[matches]] = is_duplicate[starts[matches + 1]] = True
    return is_duplicate


def _remove_spans(
    texts: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Remove the spans from each ``doc, data, payload`` row and return ``payload, n_bytes, spans, kept``."""
    # collect_set holds at most a few spans per byte of a text, however many duplicates its row has.
    by_doc = spans.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    merged = map_batches(by_doc, _merge, f"doc {DOC_TYPE}, {_SPANS_SCHEMA}")
    joined = _join_array_table(texts, merged, "spans", "left").select(
        "payload", "data", "spans"
    )
    payload_ddl = texts.select("payload").schema.toNullable().toDDL()
    return map_batches(
        joined,
        _splice,
        f"{payload_ddl}, n_bytes bigint, {_SPANS_SCHEMA}, kept binary",
        whole_characters,
    )


def _merge(batches: Batches):
    """Merge each document's sorted spans where they are adjacent or overlap."""
    for batch in batches:
        row_indices = np.arange(len(batch)).repeat(
            batch["spans"].value_lengths().to_numpy()
        )
        starts, stops = (
            bound.to_numpy() for bound in batch["spans"].flatten().flatten()
        )
        # Put the row index in the high bits so that all documents can share one running maximum.
        running_max = np.maximum.accumulate(stops + (row_indices << 32))
        run_starts, _ = find_runs_from_breaks(
            (starts + (row_indices << 32))[1:] > running_max[:-1]
        )
        spans = pa.StructArray.from_arrays(
            [starts[run_starts], np.maximum.reduceat(stops, run_starts)],
            ["start", "stop"],
        )
        yield batch["doc"], to_list_array(spans, np.bincount(row_indices[run_starts]))


def _splice(batches: Batches, whole_characters: bool):
    for chunk in iter_chunks(batches, "data", _SLICE_BATCH_BYTES):
        spans, texts = chunk["spans"].fill_null([]), chunk["data"].to_pylist()
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            starts, stops = (bound.to_pylist() for bound in spans[row].values.flatten())
            parts = [
                texts[row][start:stop]
                for start, stop in zip([0, *stops], [*starts, None])
            ]
            texts[row] = b"".join(
                part.decode(errors="ignore").encode() if whole_characters else part
                for part in parts
            )
        yield chunk["payload"], byte_lengths(chunk["data"]), spans, texts
