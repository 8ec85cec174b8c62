"""Test profiling and trend analysis on six observations against hand-calculated results."""

import math

import pytest

from specloom.jobs import analysis, audits
from specloom.schema import MEASURES
from tests.support import write_tables
from tests.worked.tables import day, assert_result_rows, table


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rows = table(
        "kaggle_row_id model_name provider context_window latency_sec benchmark_mmlu training_dataset_size observed_at",
        (1, "Fox", "Acme", 10, 1.0, 60.0, 2**53, day(3)),
        (2, " FOX", "acme", 10, 1.0, 60.0, 2**53, day(1)),
        (3, "Owl", "Acme", 100, 3.0, 60.0, 2**53 + 1, None),
        (4, "Elk", "Acme", 100, 5.0, 40.0, 2**53, None),
        (5, "GPT", "OpenAI", 15, 1.75, 90.0, 2**53, None),
        (6, None, "OpenAI", 0, math.inf, 99.0, 2**53, None),
    )
    rows_with_defaults = [dict.fromkeys(MEASURES, 1) | row for row in rows]
    return spark, write_tables(
        tmp_path_factory.mktemp("measures"), model_rows=rows_with_defaults
    )


def test_profiles_distinguish_large_integers(data):
    profiles_df = audits.profile_measures(*data)
    assert_result_rows(
        profiles_df.filter("measure = 'latency_sec'"),
        ("latency_sec", 6, 1, 1, 4, 1.0, 5.0, 2.35, math.sqrt(2.29)),
    )
    assert_result_rows(
        profiles_df.filter("measure = 'training_dataset_size'").select("n_distinct"),
        (2,),
    )


def test_deduplicates_observations(data):
    assert_result_rows(
        audits.collapse_repeated_observations(*data),
        (1, 2, day(1), day(3)),
        *[(row_id, 1, None, None) for row_id in range(3, 7)],
    )


def test_flags_outliers(spark, tmp_path):
    # One value of 18 and sixteen values of 1 give a mean of 2 and a population standard deviation of 4.
    rows = table(
        "kaggle_row_id model_name latency_sec",
        *[(row_id, "Fox", 1.0 if row_id else 18.0) for row_id in range(17)],
    )
    outliers_df = audits.outlying_observations(
        spark, write_tables(tmp_path, model_rows=rows)
    )
    assert_result_rows(outliers_df, (0, "latency_sec", "fox", 18.0, 2.0, 4.0))


def test_performance_and_density_by_context_window_bin(data):
    assert_result_rows(
        analysis.performance_by_context_window(*data),
        (8, 3, 2, 1.0, 1.675, 1.0, 70.0),
        (64, 2, 2, 4.0, 4.9, 1.0, 50.0),
    )
    assert_result_rows(
        analysis.scatter_density_grid(*data),
        (8, 1.0, 2, 2 / 3, 2 / 3),
        (8, 1.5, 1, 1 / 3, 1.0),
        (64, 3.0, 1, 0.5, 0.5),
        (64, 5.0, 1, 0.5, 1.0),
    )


def test_context_trends_by_provider(data):
    assert_result_rows(
        analysis.context_trends_by_provider(*data),
        ("acme", "latency_sec", 4, 3.0, -2.0, 3 / math.sqrt(11)),
        ("acme", "speed_tokens_per_sec", 4, 0.0, 1.0, None),
        ("acme", "benchmark_mmlu", 4, -10.0, 70.0, -1 / math.sqrt(3)),
        *[
            ("openai", measure, 1, None, None, None)
            for measure in ("latency_sec", "speed_tokens_per_sec", "benchmark_mmlu")
        ],
    )


def test_top_models_and_price_quality_frontier(data):
    assert_result_rows(
        analysis.top_models_per_provider(*data),
        ("acme", 1, "fox", 60.0, 10, 2),
        ("acme", 2, "owl", 60.0, 100, 1),
        ("acme", 3, "elk", 40.0, 100, 1),
        ("openai", 1, "gpt", 90.0, 15, 1),
    )
    assert_result_rows(
        analysis.price_quality_frontier(*data),
        (3, "Owl", "Acme", 1.0, 60.0, 100),
        (5, "GPT", "OpenAI", 1.0, 90.0, 15),
    )


def test_provider_openness_subtotals(data):
    assert_result_rows(
        analysis.provider_openness_subtotals(*data),
        ("provider", False, "acme", 4, 4, 0, 55.0),
        ("provider", True, "openai", 2, 2, 0, 7.5),
        ("access", False, None, 4, 4, 0, 55.0),
        ("access", True, None, 2, 2, 0, 7.5),
        ("total", None, None, 6, 6, 0, 12.5),
    )
