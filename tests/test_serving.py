"""Tests for listing and lookup queries with valid, invalid and omitted parameters."""

import json
import math
from random import Random

import pytest

from specloom.jobs import analysis, serving, serving_sql, storage
from specloom.operators.frames import create_small_dataframe
from specloom.plans import serving as serving_plans
from specloom.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    records,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        (0, "Acme", None),
        (1, "Acme", -1),
        (2, "Acme", 0),
        (3, "Acme", 8),
        (4, "Acme", 8),
        (5, " Acme", 9),
    ]
    archive_rows = [
        {
            "kaggle_row_id": n,
            "provider": provider,
            "context_window": context_window,
            "hf_repo_id": f"a/{n // 4} ",
            "hf_downloads": n,
        }
        for n, provider, context_window in rows
    ]
    return write_tables(tmp_path_factory.mktemp("serving"), archive_rows=archive_rows)


@pytest.mark.parametrize(
    ("parameters", "row_ids"),
    [
        ((None, None, None, None), [5, 3, 4, 2, 1, 0]),
        (("\tAcme ", None, None, "2"), [3, 4]),
        (("acme", None, None, None), []),
        ((" ", "0", "8", "-1"), [3, 4, 2]),
        ((None, "abc", "1e5", "abc"), [5, 3, 4, 2, 1, 0]),
        ((None, "9", "8", None), []),
        ((None, None, "9" * 30, None), [5, 3, 4, 2, 1]),
        (("Acme' OR '1'='1", "0 OR true", None, None), []),
    ],
)
def test_model_listing(spark, data_dir, parameters, row_ids):
    listing_df = serving.list_models(spark, data_dir, *parameters)
    assert collect_sorted_tuples(listing_df.select("pos", "kaggle_row_id")) == list(
        enumerate(row_ids, start=1)
    )


def test_repo_listing_filters_on_most_frequent_provider(spark, data_dir):
    def collect_listing(provider, limit):
        return collect_sorted_tuples(
            serving.list_repos(spark, data_dir, provider, limit).select(
                "pos", "hf_repo_id", "n_kaggle_rows"
            )
        )

    assert collect_listing(None, "1") == [(1, "a/1", 2)]
    assert collect_listing("Acme", "0") == [(1, "a/0", 4)]


def test_repo_detail(spark, data_dir):
    (document,) = records(serving.repo_detail(spark, data_dir, "\na/0"))
    assert [row["kaggle_row_id"] for row in document["kaggle_rows"]] == [3, 2, 1, 0]
    assert serving.repo_detail(spark, data_dir, "A/0").isEmpty()
    assert serving.repo_detail(spark, data_dir, " ").isEmpty()


def test_omitted_parameters_default_to_no_filter_and_limit_200(spark, tmp_path):
    archive_rows = [
        {
            "kaggle_row_id": n,
            "provider": "Acme",
            "context_window": n,
            "hf_repo_id": str(n),
        }
        for n in range(250)
    ]
    input_dir = write_tables(tmp_path, archive_rows=archive_rows)
    assert (
        serving.list_models(
            spark, input_dir, provider="Acme", max_context_window="68"
        ).count()
        == 69
    )
    assert (
        serving.list_models(spark, input_dir).count()
        == serving.list_repos(spark, input_dir).count()
        == 200
    )


def test_repo_detail_supports_optional_pagination(spark, tmp_path, any_size):
    archive_rows = [
        {"kaggle_row_id": n, "context_window": n % 7, "hf_repo_id": "big"}
        for n in range(4500)
    ]
    input_dir = write_tables(tmp_path, archive_rows=archive_rows)
    expected_ids = sorted(range(4500), key=lambda n: -(n % 7))

    def fetch_page(page: int | None) -> list[tuple]:
        return collect_sorted_tuples(
            serving.repo_detail(spark, input_dir, "big", page).select(
                "n_kaggle_rows", "kaggle_rows.kaggle_row_id"
            )
        )

    assert [fetch_page(page) for page in (None, 3, 4)] == [
        [(4500, expected_ids)],
        [(4500, expected_ids[4000:])],
        [(4500, [])],
    ]


def test_repo_document_has_empty_list_when_no_rows_match(spark, data_dir):
    repos_df = create_small_dataframe(spark, [("a/none",)], "hf_repo_id string")
    document_df = serving_plans.repo_document(
        repos_df, read_table(spark, data_dir, "archive_rows"), "a/none"
    )
    assert collect_sorted_tuples(document_df) == [("a/none", [])]


@pytest.mark.parametrize(
    "sizes",
    [[None, *range(12)], [None, 2, *[5] * 9, 8]],
    ids=["even", "one_common_size"],
)
def test_responses_spanning_two_pages_match_reference_sql(spark, tmp_path, sizes):
    rng = Random(0)
    archive_rows = [
        {
            "kaggle_row_id": n,
            "provider": rng.choice("AAAB"),
            "context_window": rng.choice(sizes),
        }
        for n in range(7000)
    ]
    requests = [
        {
            "endpoint": "models",
            "provider": provider,
            "max_context_window": str(max_context),
            "row_limit": limit,
        }
        for provider in ("", "A")
        for max_context in range(12)
        for limit in ("2000", "700")
    ]
    requests = [request | {"request_id": n} for n, request in enumerate(requests)]
    input_dir = write_tables(tmp_path, archive_rows=archive_rows, api_requests=requests)
    assert_matches_sql(
        serving.answer_model_requests(spark, input_dir),
        input_dir,
        serving_sql.MODEL_REQUEST_RESPONSES,
    )


def test_json_records_round_trip(spark, awkward_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    rows = generate_edge_case_tables()["archive_rows"]
    expected = {
        row["kaggle_row_id"]: {
            name: nullify_non_finite(row[name]) for name in serving_plans.LISTING_FIELDS
        }
        for row in rows
    }
    assert {
        row_id: json.loads(text)
        for row_id, text in collect_sorted_tuples(
            serving.rows_as_json_records(spark, awkward_dir)
        )
    } == expected


def test_adhoc_sql_binds_parameters_and_store_write_is_idempotent(
    spark, data_dir, tmp_path
):
    store_summary = collect_sorted_tuples(
        storage.store_tables(spark, data_dir, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(storage.store_tables(spark, data_dir, str(tmp_path)))
        == store_summary
    )

    def count_provider_rows(provider: str) -> list[tuple]:
        statement = "SELECT count(*) FROM llm_row WHERE provider = :provider"
        return collect_sorted_tuples(
            storage.adhoc_sql_over_store(
                spark, data_dir, f"{tmp_path}/store", statement, {"provider": provider}
            )
        )

    assert count_provider_rows("Acme") == [(5,)]
    assert count_provider_rows("x' OR '1'='1") == [(0,)]


def test_report_clears_charts_with_missing_columns(spark, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    counts_before = dict(
        collect_sorted_tuples(analysis.analysis_report(spark, awkward_dir, out_dir))
    )
    pruned_df = read_table(spark, awkward_dir, "archive_rows").drop(
        "latency_sec", "provider"
    )
    pruned_df.write.parquet(f"{tmp_path}/archive_rows.parquet")
    counts_after = dict(
        collect_sorted_tuples(analysis.analysis_report(spark, str(tmp_path), out_dir))
    )
    assert all(counts_before.values())
    assert counts_after == counts_before | {
        "context_vs_latency": 0,
        "context_histogram": 0,
        "correlations": 25,
    }
