"""Near-duplicate detection using SimHash and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference of their
distances to any pivot. Each fingerprint's distances to many pivots are precomputed, a candidate pair is pruned as
soon as one difference exceeds ``max_distance``, and the remaining pairs are verified by exact Hamming distance.

Each table covers one bucket of bounded size. Bucketing has no false negatives: close fingerprints match in at least
one of ``max_distance + 1`` blocks of bits. An oversized bucket is split in the same way on its remaining bits.
"""

import re
from functools import reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, min_by
from xxhash import xxh64_intdigest

from specloom.llm.arrays import (
    slice_by_size,
    concat_ranges,
    find_runs,
    mix64,
    union_sets,
)
from specloom.llm.batches import (
    Batches,
    iter_chunks,
    map_batches,
    iter_sections,
    rebatch_by_key,
)
from specloom.llm.corpus import (
    DOC_TYPE,
    doc_key,
    to_keyed_rows,
    save,
    text_or_empty,
    with_component_leaders,
)
from specloom.operators.skew import skew_join
from specloom.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
N_PIVOTS = 24
MAX_BUCKET = 2048

_HASH_SEED = 42
_WHITESPACE = re.compile(rb"\s")
# Shingle counts for this much text fit in 16 bits.
_BATCH_BYTES = 2**16
_FINGERPRINT_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**20


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Null, empty and blank texts
    have fingerprint zero and so are linked to each other. ``component_id`` is the smallest id in the connected
    component, with nulls ordered last.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the `simhash_groups`, preserving all columns."""
    leaders = save(
        _distinct_fingerprints(
            _compute_fingerprints(docs, shingle_words), max_distance
        ),
        "leaders",
    )
    leader_rows = to_keyed_rows(docs).join(
        leaders.filter("first = leader").select("first.doc", "n_rows"), "doc"
    )
    # Only rows with exact duplicates need the dropDuplicates aggregation.
    return (
        leader_rows.filter("n_rows = 1")
        .union(leader_rows.filter("n_rows > 1").dropDuplicates(["doc"]))
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in the XXH64 of more than half of its shingles, counting duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with too few words has one shorter shingle.
    """
    words, bit_counts, n_shingles = [], np.zeros(64, np.int64), 0
    for section in iter_sections(text, _WHITESPACE, _BATCH_BYTES):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + section.lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), _HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_pivots: int = N_PIVOTS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``source, target`` edges between distinct fingerprints, with the same components as all close pairs.

    Each task emits a spanning forest of its edges, so the edge count of a dense group is linear in its size.
    ``n_pivots`` and ``max_bucket`` affect only performance.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest", "64 AS width"
    )
    bucket_dfs = []
    while not bucket_dfs or not pending.isEmpty():
        sub_buckets = _split_buckets(pending, max_distance + 1)
        sizes = sub_buckets.groupBy("bucket").count().filter("count > 1")
        sub_buckets = save(
            skew_join(sub_buckets, sizes, ["bucket"], ["fingerprint"], "inner"),
            "buckets",
        )
        is_oversized = (col("count") > max_bucket) & (col("width") > max_distance)
        bucket_dfs.append(
            sub_buckets.filter(~is_oversized).select("bucket", "fingerprint")
        )
        pending = sub_buckets.filter(is_oversized)
    buckets = reduce(DataFrame.union, bucket_dfs).repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket"
    )
    ordered = buckets.sortWithinPartitions("bucket")
    return save(
        map_batches(
            ordered, _link, "source bigint, target bigint", max_distance, n_pivots
        ),
        "links",
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return skew_join(
        fingerprints,
        _distinct_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        ["doc"],
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    return save(
        map_batches(
            texts, _fingerprint, f"doc {DOC_TYPE}, fingerprint bigint", shingle_words
        ),
        "fingerprints",
    )


def _fingerprint(batches: Batches, shingle_words: int):
    for chunk in iter_chunks(batches, limit=2**22):
        fingerprints = [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        yield chunk["doc"], np.array(fingerprints, np.uint64)


def _distinct_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` with its ``first`` document, that document's ``n_rows``, and the group ``leader``."""
    sort_key = expr("struct(doc.doc_id IS NULL AS is_anonymous, doc)")
    doc_counts = fingerprints.groupBy("fingerprint", "doc").count()
    distinct = doc_counts.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), min_by("count", sort_key).alias("n_rows")
    )
    distinct = save(distinct, "distinct")
    return with_component_leaders(
        distinct.withColumn("node", col("fingerprint")),
        link_fingerprints(distinct, max_distance),
    )


def _split_buckets(buckets: DataFrame, n_blocks: int) -> DataFrame:
    """Explode each row into one sub-bucket per block of its unused bits, the low ``width`` bits of ``rest``."""
    blocks = buckets.withColumn("block", explode(lit(list(range(n_blocks)))))
    blocks = blocks.selectExpr(
        "*",
        f"int(width * block div {n_blocks}) AS low",
        f"int(width * (block + 1) div {n_blocks}) AS high",
    )
    # Shift in two steps, because a shift by 64 wraps around to a shift by 0.
    high_bits = "shiftrightunsigned(shiftrightunsigned(rest, high - 1), 1)"
    return blocks.selectExpr(
        "fingerprint",
        "xxhash64(bucket, block, shiftrightunsigned(shiftleft(rest, 64 - high), 64 - high + low)) AS bucket",
        f"shiftleft({high_bits}, low) | (rest & ~shiftleft(-1L, low)) AS rest",
        "width - high + low AS width",
    )


def _link(batches: Batches, max_distance: int, n_pivots: int):
    pivots = mix64(np.arange(1, n_pivots + 1, dtype=np.uint64))
    for batch in rebatch_by_key(batches, "bucket", _FINGERPRINT_BATCH_SIZE):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        _, sizes = find_runs(batch["bucket"].to_numpy())
        # Sort by bucket and first pivot distance, so the candidates that pass that pivot directly follow each row.
        sort_keys = (256 * np.arange(len(sizes))).repeat(sizes) + np.bitwise_count(
            fingerprints ^ pivots[0]
        )
        order = sort_keys.argsort()
        fingerprints = fingerprints[order]
        sort_keys = sort_keys[order]
        pivot_table = np.bitwise_count(fingerprints ^ pivots[1:, None]).astype(np.int8)
        rows = np.arange(len(fingerprints))
        n_candidates = (
            sort_keys.searchsorted(sort_keys + max_distance, "right") - rows - 1
        )

        values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        for part in slice_by_size(n_candidates, _PAIR_BATCH_SIZE):
            left = rows[part].repeat(n_candidates[part])
            right = concat_ranges(rows[part] + 1, n_candidates[part])
            for distances in pivot_table:
                candidates = np.flatnonzero(
                    np.abs(distances[left] - distances[right]) <= max_distance
                )
                left, right = left[candidates], right[candidates]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            union_sets(roots, nodes[left[is_match]], nodes[right[is_match]])
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield values[non_roots], values[roots[non_roots]]
