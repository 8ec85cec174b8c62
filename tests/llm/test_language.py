"""Tests for language identification: the optimizer, calibration, and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from specloom.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from specloom.llm.jobs import document_languages
from specloom.llm.language import fit_language_model, identify_languages, ngram_counts
from specloom.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_tuples


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 30, lang), lang)
        for lang in SYLLABLES
        for n in range(1500 if lang == "en" else 40)
    ]
    rows += [
        (None, "xx"),
        ("123", "yy"),
        (generate_text(0, 30), None),
        *[rows[0]] * 500,
    ]
    return fit_language_model(make_labelled_df(spark, rows), sample_size=300)


def test_ngram_counts_normalize_word_separators():
    features, counts = ngram_counts("Ab, 12 ab!")
    assert (len(features), counts.sum()) == (12, 7 + 6 + 5 + 4)
    assert np.array_equal(features, ngram_counts("ab ab")[0])


def test_l1_zeroes_noise_weights_and_l2_shrinks_remaining_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    examples = [
        (np.array([label, 3 + rng.integers(200)]), np.ones(2), label)
        for label in labels
    ]
    unregularized, l1_only, elastic_net = (
        FtrlOptimizer(l1=l1, l2=l2).fit(examples, 203, 3)
        for l1, l2 in [(0, 0), (1.5, 0), (1.5, 50)]
    )
    assert np.count_nonzero(l1_only[3:]) == 0 < np.count_nonzero(unregularized[3:])
    assert l1_only[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert np.abs(elastic_net).max() < np.abs(l1_only).max()


def test_calibration_recovers_temperature_and_stays_finite_on_perfect_predictions():
    rng = np.random.default_rng(0)
    logits = 6 * rng.standard_normal((20_000, 3))
    labels = (rng.random((len(logits), 1)) > softmax(logits / 3).cumsum(axis=1)).sum(
        axis=1
    )
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.05)

    perfect_logits = np.tile([1.0, 0.0], (99, 1))
    assert softmax(perfect_logits / fit_temperature(perfect_logits, np.zeros(99, int)))[
        0, 0
    ] == pytest.approx(0.995)


def test_identifies_rare_languages_and_uses_full_text(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 8, lang))
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows.append(
        (
            30,
            generate_text(0, 300, "ru")[:4] * 3000 + " " + generate_text(1, 5000, "de"),
        )
    )
    predictions = collect_sorted_tuples(
        identify_languages(make_documents_df(spark, rows), model)
    )
    assert model.languages == sorted(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [*SYLLABLES] * 10 + ["de"]


def test_edge_case_rows(spark, model):
    predictions = collect_sorted_tuples(
        identify_languages(make_documents_df(spark, make_edge_case_rows()), model)
    )
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (None, 900, 901, 902, 903)
    ]


def test_empty_tables(spark, model):
    assert records(identify_languages(make_documents_df(spark, []), model)) == []
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0)]


def test_job_is_accurate_on_held_out_documents_without_data_leakage(
    spark, larger_sample_dir, tmp_path
):
    predictions = collect_sorted_tuples(document_languages(spark, larger_sample_dir))
    true_labels = dict(
        read_table_rows(larger_sample_dir, "documents", "doc_id", "lang")
    )
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(true_labels)
    ]
    is_correct, scores = zip(
        *(
            (lang == true_labels[n], score)
            for n, held_out, lang, score in predictions
            if held_out
        )
    )
    assert np.mean(is_correct) >= 0.98 and np.mean(scores) == pytest.approx(
        np.mean(is_correct), abs=0.03
    )

    docs_df = spark.read.parquet(f"{larger_sample_dir}/documents.parquet")
    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    corrupted_df = docs_df.withColumns(
        {
            name: expr(f"if({is_held_out}, 'spoiled', {name})")
            for name in ("lang", "text")
        }
    )
    corrupted_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = document_languages(spark, str(tmp_path)).filter("NOT held_out")
    assert_same_rows(
        collect_sorted_tuples(rerun_df), [row for row in predictions if not row[1]]
    )
