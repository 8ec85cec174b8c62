"""Tests for importance resampling: weights, sampling, and agreement with held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from specloom.llm.jobs import quality_selection
from specloom.llm.quality import (
    FEATURE_BITS,
    importance_resample,
    keep_resampled,
    target_from_labels,
)
from specloom.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def ngrams(text: str) -> list:
    words = re.findall(r"\w+|[^\w\s]+", text)
    tokens = [
        "<ditto>" if word == prev_word else word
        for prev_word, word in zip([None, *words], words)
    ]
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_are_target_to_raw_log_likelihood_ratio(spark):
    target_texts = ["the cat sat. " * 2000, "the dog sat."]
    texts = [*target_texts, "BUY!! NOW!! " * 3000, "cat cat cat", "unseen"]
    raw_counts, target_counts = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (texts, target_texts)
    )
    n_features = 2**FEATURE_BITS

    def log_weight(text: str) -> float:
        raw_probs = {
            gram: (raw_counts[gram] + 1) / (raw_counts.total() + n_features)
            for gram in ngrams(text)
        }
        log_ratios = [
            math.log(
                (target_counts[g] + n_features * raw_probs[g])
                / (target_counts.total() + n_features)
                / raw_probs[g]
            )
            for g in ngrams(text)
        ]
        return sum(log_ratios) * min(1, 256 / len(log_ratios))

    docs_df = make_documents_df(spark, enumerate(texts))
    actual = collect_sorted_tuples(
        importance_resample(docs_df, docs_df.filter("doc_id < 2"), k=4)
    )
    assert_same_rows(
        actual, [(n, log_weight(text), n != 2) for n, text in enumerate(texts)]
    )


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    # Trailing whitespace makes the texts distinct, so that each one contributes to the models.
    bits_to_whitespace = str.maketrans("01", " \t")
    docs_df = make_documents_df(
        spark,
        [
            (
                n,
                ("wanted" if n % 2 else "other")
                + f"{n:b}".translate(bits_to_whitespace),
            )
            for n in range(40_000)
        ],
    )
    target_df = docs_df.filter("doc_id % 2 = 1")
    actual = collect_sorted_tuples(importance_resample(docs_df, target_df, k=1000))
    odds = math.exp(actual[1][1] - actual[0][1])
    sampled_ids = [doc_id for doc_id, _, is_sampled in actual if is_sampled]
    assert len(sampled_ids) == 1000 and 2 < odds < 4
    assert np.mean(np.array(sampled_ids) % 2) == pytest.approx(
        odds / (odds + 1), abs=0.04
    )
    assert (
        collect_sorted_tuples(
            importance_resample(docs_df.repartition(7), target_df, k=1000)
        )
        == actual
    )
    assert (
        collect_sorted_tuples(importance_resample(docs_df, target_df, k=1000, seed=1))
        != actual
    )


def test_keeps_edge_case_rows_unless_they_have_no_tokens(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    sampled_df = keep_resampled(docs_df, docs_df, k=100)
    assert sampled_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_sorted_tuples(sampled_df.select("doc_id", "text")),
        [row for row in make_edge_case_rows() if (row[1] or "").strip()],
    )


def test_edge_case_labels(spark, any_size):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 5)) for n in range(9)])
    rows = [(0, 1), (0, 1), (1, 1), (1, 0), (2, 0), (3, None), (None, 1), (99, 1)]
    labels_df = create_small_dataframe(spark, rows, "doc_id bigint, quality int")
    target_df, resolved_labels_df = target_from_labels(docs_df, labels_df)
    assert (
        collect_sorted_tuples(target_df.select("doc_id")),
        collect_sorted_tuples(resolved_labels_df),
    ) == ([(0,)], [(0, True), (1, False), (2, False)])
    for label_subset_df, expected_count in [
        (labels_df.limit(0), 9),
        (labels_df.filter("doc_id = 0"), 9),
        (labels_df.filter("doc_id = 2"), 0),
    ]:
        assert (
            keep_resampled(
                docs_df, *target_from_labels(docs_df, label_subset_df)
            ).count()
            == expected_count
        )


def test_duplicates_do_not_affect_weights(spark, any_size):
    def compute_weights(rows: list[tuple]) -> list[tuple]:
        docs_df = make_documents_df(spark, rows)
        return collect_sorted_tuples(
            importance_resample(docs_df, docs_df.filter("doc_id % 2 = 1"), k=1)
            .filter("doc_id < 6")
            .drop("kept")
        )

    rows = [(n, generate_text(n, 30)) for n in range(6)]
    assert_same_rows(
        compute_weights(rows + [(n, generate_text(1, 30)) for n in range(6, 36)]),
        compute_weights(rows),
    )


@pytest.mark.parametrize("copied", [1, 30], ids=["clean", "junk"])
def test_unlabelled_duplicates_match_original_selection_without_affecting_others(
    spark, copied
):
    # The spam texts are synthetic.
    texts = [generate_text(n, 80) for n in range(30)] + [
        "BUY!! NOW!! " * n for n in range(30, 40)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 30)) for n in range(40)], "doc_id bigint, quality int"
    )
    texts += [texts[copied]] * 30
    docs_df = make_documents_df(spark, enumerate(texts))
    sampled_df = keep_resampled(docs_df, *target_from_labels(docs_df, labels_df))
    assert collect_sorted_tuples(sampled_df.select("doc_id")) == [
        (n,) for n, text in enumerate(texts) if "BUY!!" not in text
    ]


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "text")])
    assert records(importance_resample(empty_df, docs_df, k=5)) == []
    assert collect_sorted_tuples(importance_resample(docs_df, empty_df, k=5)) == [
        (1, 0.0, True)
    ]


def test_job_agrees_with_held_out_labels(spark, larger_sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    labels_df.filter("doc_id % 3 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    predictions = dict(
        collect_sorted_tuples(
            quality_selection(spark, str(tmp_path)).select("doc_id", "kept")
        )
    )
    held_out = [
        row
        for row in read_table_rows(larger_sample_dir, "labels", "doc_id", "quality")
        if row[0] % 3 == 0
    ]
    assert (
        np.mean([predictions[doc_id] == bool(quality) for doc_id, quality in held_out])
        >= 0.95
    )
