"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted, one on the target texts and one on the raw corpus. A document's importance
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking
the top ``k`` samples documents without replacement, in proportion to their weights.

Both models are fitted on deduplicated texts, so duplicates do not affect any document's weight.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    expr,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from specloom.llm.arrays import SpanHasher, mix64
from specloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_blocks,
    iter_chunks,
    count_features,
    map_batches,
)
from specloom.llm.characters import split_tokens
from specloom.llm.corpus import (
    DOC_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    save,
    broadcast_or_salted_join,
)
from specloom.operators.ordering import add_row_id
from specloom.operators.skew import max_broadcast_bytes

FEATURE_BITS = 16
PASSAGE_NGRAMS = 256

_N_FEATURES = 2**FEATURE_BITS
# Sentinel for a token that repeats the previous one, so that repetition is learned once rather than per word.
_REPEATED_TOKEN_HASH = np.uint64(1)
# Bin width for the threshold search, far finer than the sampling noise. Weights are bounded, so the bin count is too.
_THRESHOLD_STEP = 2**-6


def importance_resample(
    docs: DataFrame, target: DataFrame, k: int | DataFrame, seed: int = 0
) -> DataFrame:
    """Return each document's ``doc_id``, ``log_weight`` and a ``kept`` flag marking the ``k`` sampled rows.

    ``target`` contains example ``text`` from the target distribution. Features are token unigrams and bigrams, with
    case and punctuation preserved. Log weights of documents with more than 256 n-grams are normalized to that size,
    so that length alone does not dominate. Texts without tokens have a null weight and are never kept. If the target
    is empty, all other texts have equal weight. The sampling noise depends only on ``seed`` and each id and text.
    Duplicate rows tied at the cutoff are kept only until ``k`` is reached.

    ``k`` may also be the labels DataFrame from `target_from_labels`. The sample size is then the number of rows at
    or above the log weight threshold that best separates good from bad texts. If no text is labelled bad, all rows
    meet the threshold.
    """
    return _sample_documents(docs, target, k, seed).select(
        "doc.doc_id", "log_weight", "kept"
    )


def keep_resampled(
    docs: DataFrame, target: DataFrame, k: int | DataFrame, seed: int = 0
) -> DataFrame:
    """Filter ``docs`` to the documents selected by `importance_resample`, preserving all their columns and rows."""
    sampled_keys = save(
        _sample_documents(docs, target, k, seed).filter("kept").select("doc"), "kept"
    )
    return to_keyed_rows(docs).join(sampled_keys, "doc", "left_semi").select("row.*")


def target_from_labels(
    docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the texts labelled good in ``doc_id, quality``, and the ``doc_id, is_good`` labels used to fit ``k``.

    Label rows containing a null are ignored. A document with multiple labels is good only if all are 1. With no
    labels the target is empty, and every document with at least one token is sampled.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("every(int(quality) = 1) AS is_good"))
    doc_labels = save(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    good_ids = doc_labels.filter("is_good").select("doc_id")
    target = broadcast_or_salted_join(
        docs.select("doc_id", "text"),
        good_ids,
        16 * good_ids.count(),
        ["doc_id"],
        ["text"],
        "left_semi",
    )
    return target, doc_labels


def log_ratios(
    raw_probs: np.ndarray, target_counts: np.ndarray, n_target: int | np.ndarray
) -> np.ndarray:
    """Return log(target probability / raw probability) per n-gram, given its count among ``n_target`` target n-grams.

    The target model is smoothed towards the raw model, so that an n-gram without evidence is neutral.
    """
    return np.log((target_counts / raw_probs + _N_FEATURES) / (n_target + _N_FEATURES))


def hashed_ngrams(
    texts: Sequence[str], block_size: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's hashed unigram and bigram features, with the index of each feature's source text."""
    overlap = np.empty(0, np.uint64)
    for block in iter_blocks(texts, size=block_size):
        code_points, _, starts, ends, text_idx = split_tokens(block)
        n_overlap = len(overlap)
        tokens = np.append(overlap, SpanHasher(code_points).spans(starts, ends))
        text_idx = np.pad(text_idx, (n_overlap, 0))
        # Carry over two tokens: the last starts the next block's first bigram, and the other shows if it is a repeat.
        overlap = tokens[-2:].copy()
        bigram_starts = np.flatnonzero(text_idx[1:] == text_idx[:-1])
        tokens[
            bigram_starts[tokens[bigram_starts] == tokens[bigram_starts + 1]] + 1
        ] = _REPEATED_TOKEN_HASH
        bigram_starts = bigram_starts[max(n_overlap - 1, 0) :]
        bigrams = mix64(mix64(tokens[bigram_starts]) + tokens[bigram_starts + 1])
        features = np.concatenate([tokens[n_overlap:], bigrams]) >> (64 - FEATURE_BITS)
        yield features.astype(np.intp), np.concatenate(
            [text_idx[n_overlap:], text_idx[bigram_starts]]
        )


def _ngrams(texts: Sequence[str]) -> Iterator[np.ndarray]:
    return (features for features, _ in hashed_ngrams(texts))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``text``. Texts with a unique hash skip the shuffle if the duplicate hashes can be broadcast."""
    texts = docs.selectExpr("make_valid_utf8(nvl(text, '')) AS text")
    hash_counts = texts.groupBy(xxhash64("text").alias("hash")).count()
    duplicate_hashes = save(hash_counts.filter("count > 1").select("hash"), "repeated")
    if 16 * duplicate_hashes.count() > max_broadcast_bytes(docs.sparkSession):
        return texts.distinct()
    same_hash = xxhash64("text") == col("hash")
    unique, duplicates = (
        texts.join(broadcast(duplicate_hashes), same_hash, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.distinct())


def _fit_threshold(positives: DataFrame, negatives: DataFrame) -> float:
    """Return the ``log_weight`` threshold that misclassifies the fewest labelled texts, choosing the lowest on ties.

    The threshold is the midpoint between adjacent labelled texts, or infinite if they all fall on one side.
    """
    labelled = (
        positives.selectExpr("log_weight", "1 AS vote")
        .union(negatives.selectExpr("log_weight", "-1"))
        .dropna()
    )
    by_bin = labelled.groupBy(floor(col("log_weight") / _THRESHOLD_STEP).alias("step"))
    histogram = by_bin.agg(F.sum("vote").alias("surplus")).toArrow().sort_by("step")
    if not len(histogram):
        return -np.inf
    bin_centres = (histogram["step"].to_numpy() + 0.5) * _THRESHOLD_STEP
    thresholds = np.concatenate(
        [[-np.inf], (bin_centres[:-1] + bin_centres[1:]) / 2, [np.inf]]
    )
    added_errors = np.append(0, histogram["surplus"].to_numpy().cumsum())
    return float(thresholds[added_errors.argmin()])


def _sample_documents(
    docs: DataFrame, target: DataFrame, k: int | DataFrame, seed: int
) -> DataFrame:
    sc, target = docs.sparkSession.sparkContext, _distinct_texts(target)
    raw_counts, target_counts = (
        count_features(texts, _ngrams, _N_FEATURES)
        for texts in (_distinct_texts(docs), target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + _N_FEATURES)
    ratios = sc.broadcast(log_ratios(raw_probs, target_counts, target_counts.sum()))
    weights = save(
        map_batches(
            to_keyed_texts(docs), _weigh, f"doc {DOC_TYPE}, log_weight double", ratios
        ),
        "weights",
    )
    if isinstance(k, DataFrame):
        positives = map_batches(
            target,
            _weigh_left_out,
            "log_weight double",
            sc.broadcast((raw_probs, target_counts)),
        )
        negatives = (
            weights.select("doc.*", "log_weight")
            .distinct()
            .join(k.filter("NOT is_good"), "doc_id", "left_semi")
        )
        k = weights.filter(
            col("log_weight")
            >= _fit_threshold(positives, negatives.drop("doc_id").distinct())
        ).count()
    # Derive the noise from a hash so that it is deterministic across task retries.
    uniform = (shiftrightunsigned(xxhash64("doc", lit(seed)), 12) + 0.5) / 2.0**52
    perturbed = weights.withColumn("key", col("log_weight") - log(-log(uniform)))
    ranked = add_row_id(perturbed, "rank", [desc_nulls_last("key"), "doc"])
    return ranked.withColumn("kept", (col("rank") < k) & col("key").isNotNull())


def _weigh(batches: Batches, ratios: Broadcast):
    for chunk in iter_chunks(batches):
        counts, totals = np.zeros((2, len(chunk)))
        for features, text_idx in hashed_ngrams(chunk["text"].to_pylist()):
            counts += np.bincount(text_idx, minlength=len(chunk))
            totals += np.bincount(
                text_idx, ratios.value[features], minlength=len(chunk)
            )
        yield chunk["doc"], _normalize_by_passage_length(totals, counts)


def _weigh_left_out(batches: Batches, models: Broadcast):
    """Score each target text without its own counts, which would inflate its weight relative to unlabelled good text."""
    raw_probs, target_counts = models.value
    for chunk in iter_chunks(batches):
        text_feature_keys = np.empty(0, int)
        own_counts = np.empty(0)
        for features, text_idx in hashed_ngrams(chunk["text"].to_pylist()):
            new_keys = text_idx.astype(int) * _N_FEATURES + features
            text_feature_keys, inverse = np.unique(
                np.append(text_feature_keys, new_keys), return_inverse=True
            )
            own_counts = np.bincount(
                inverse, np.append(own_counts, np.ones(len(features)))
            )
        text_idx, features = np.divmod(text_feature_keys, _N_FEATURES)
        counts = np.bincount(text_idx, own_counts, minlength=len(chunk))
        ratios = log_ratios(
            raw_probs[features],
            target_counts[features] - own_counts,
            target_counts.sum() - counts[text_idx],
        )
        yield [
            _normalize_by_passage_length(
                np.bincount(text_idx, own_counts * ratios, minlength=len(chunk)), counts
            )
        ]


def _normalize_by_passage_length(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.ma.masked_where(
        counts == 0, totals / np.maximum(counts / PASSAGE_NGRAMS, 1)
    )
