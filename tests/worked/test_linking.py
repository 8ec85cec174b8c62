"""Test search and linking jobs on nine rows against hand-calculated results."""

import json

import pytest

from specloom import MatchRules
from specloom.jobs import audits, linking, search
from tests.support import write_tables
from tests.worked.tables import day, assert_result_rows, make_hit, table

LLAMA = "meta-llama/Llama-3"
LLAMA_30 = "meta-llama/Llama-30"
FOX_SEARCH_HITS = [make_hit("acme/Fox", 5), make_hit(None, 7)]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return spark, write_tables(
        tmp_path_factory.mktemp("linking"),
        model_rows=table(
            "kaggle_row_id model_name provider context_window",
            (1, " Llama-3", "Meta AI", 8),
            (2, "Fox", "Acme", 2),
            (3, "Fox", "Acme", 4),
            (4, "Fox", " ACME", 4),
            (5, "Owl", "Acme", 1),
            (6, "GPT", "OpenAI ", 16),
            (7, "llama-3", "Meta AI", 1),
            (8, "Elk", "Acme", None),
            (9, "Elk", "Acme", 1),
        ),
        search_hits=table(
            "kaggle_row_id hits",
            (
                1,
                [
                    make_hit("copy/Llama-3", 99),
                    make_hit("meta-llama/Other", 50),
                    make_hit(LLAMA, 5),
                    make_hit(f" {LLAMA_30} ", 9),
                ],
            ),
            (
                2,
                [
                    make_hit("acme/Fox-2", 5, 1),
                    make_hit("acme/Fox", 5, 2),
                    make_hit("acme/Fox", 1),
                ],
            ),
            (
                3,
                [
                    make_hit("acme/Fox", None),
                    make_hit("acme/Fox-2", 0, 0, 0),
                    make_hit(" ", 9),
                ],
            ),
            (4, [make_hit("acme/Fox", 5, 2, 1), make_hit("acme/Gone", 5, 2, 3)]),
            (5, [make_hit("acme/Owl")]),
            (6, [make_hit("acme/Fox", 5)]),
            (7, [make_hit("META-LLAMA/llama-3", 1)]),
            (9, [make_hit("acme/Mute")]),
        ),
        hub_catalog=table(
            "id downloads likes",
            ("copy/Llama-3", 99, 0),
            (LLAMA, 9, 1),
            (LLAMA_30, 9, 2),
            ("acme/Fox", 5, 0),
            ("acme/Fox-2", None, 0),
        ),
        metrics_cache=table(
            "hf_repo_id hf_status hf_likes hf_downloads",
            ("acme/Fox", "ok", 3, 0),
            ("acme/Gone", "http_429", None, None),
            ("acme/Mute", "ok", 1, None),
        ),
        repo_responses=table(
            "response_id hf_repo_id fetched_at status_code body",
            (1, LLAMA_30, day(2), 200, '{"downloads": 70}'),
            *[(2, LLAMA_30, day(1), 200, '{"downloads": 60}')] * 2,
            (3, "acme/Gone", day(3), 200, '{"downloads": 1}'),
            (4, "acme/Gone", day(2), 200, "{"),
        ),
        search_responses=table(
            "response_id search_text fetched_at status_code body",
            (1, "Fox Acme", day(1), 200, '[{"id": "old", "likes": "3"}]'),
            *[(2, "Fox Acme", day(2), 200, json.dumps(FOX_SEARCH_HITS))] * 2,
            (3, "Fox Acme", day(3), 200, '[{"id": "cut'),
            (
                4,
                "llama-3",
                day(1),
                200,
                json.dumps([make_hit("copy/Llama-3"), make_hit(LLAMA)]),
            ),
            (5, "Owl Acme", day(1), 429, "[]"),
        ),
        link_reviews=table(
            "kaggle_row_id hf_repo_id is_match",
            *[(2, "acme/Fox", is_match) for is_match in (True, True, False)],
            *[(3, "acme/Fox", is_match) for is_match in (True, False, None)],
            (4, "acme/Gone", False),
            (1, LLAMA, True),
        ),
    )


def test_links_rows_to_repos(data):
    expected_repo_ids = [
        LLAMA_30,
        "acme/Fox",
        "acme/Fox",
        "acme/Gone",
        "acme/Owl",
        None,
        None,
        None,
        "acme/Mute",
    ]
    assert_result_rows(
        linking.link_rows_to_repos(*data).select("kaggle_row_id", "hf_repo_id"),
        *enumerate(expected_repo_ids, start=1),
    )


def test_integration_uses_cache_with_fallback_to_earliest_response(data):
    assert_result_rows(
        linking.integrate_rows(*data).select("kaggle_row_id", "hf_downloads"),
        (1, 60),
        (2, 0),
        (3, 0),
    )


def test_linking_falls_back_to_next_candidate(data):
    assert_result_rows(
        linking.link_with_fallback(*data),
        *[
            (row_id, "acme/Fox", rank, 3, 0)
            for row_id, rank in [(2, 1), (3, 1), (4, 2)]
        ],
    )


def test_link_margins(data):
    assert_result_rows(
        audits.link_margins(*data),
        (1, 2, LLAMA_30, LLAMA, 4, "downloads"),
        (2, 2, "acme/Fox", "acme/Fox-2", 0, "likes"),
        (3, 2, "acme/Fox", "acme/Fox-2", 0, "position"),
        (4, 2, "acme/Gone", "acme/Fox", 0, "downloads_all_time"),
    )


def test_link_funnel_by_provider(data):
    assert_result_rows(
        audits.link_funnel_by_provider(*data),
        *[
            ("acme", outcome, 1, 1 / 6)
            for outcome in ("bad_status", "no_metrics", "no_hits", "no_downloads")
        ],
        ("acme", "integrated", 2, 1 / 3),
        ("meta ai", "integrated", 1, 0.5),
        ("meta ai", "none_eligible", 1, 0.5),
        ("openai", "closed_provider", 1, 1.0),
    )


def test_selection_bias(data):
    # Context windows are 2, 4, 8 for integrated rows and 1, 1, 1, 4, 16 for dropped rows. Their CDFs differ most at 1.
    assert_result_rows(
        audits.integration_selection_bias(*data).filter(
            "measure IN ('context_window', 'latency_sec')"
        ),
        ("context_window", 3, 5, 14 / 3, 4.6, 0.6),
        ("latency_sec", 0, 0, None, None, None),
    )


def test_link_precision_from_reviews(data):
    assert_result_rows(
        audits.link_precision_from_reviews(*data),
        ("acme", 5, 1, 1, 0.5),
        ("meta ai", 1, 0, 0, None),
    )


def test_hub_and_catalog_link_agreement(data):
    assert_result_rows(
        audits.link_agreement_by_provider(*data),
        ("acme", 2, 1, 2, 0, 0),
        ("meta ai", 1, 0, 0, 1, 0),
    )


def test_rows_lost_to_cached_failures(data):
    assert_result_rows(
        audits.rows_lost_to_cached_failures(*data),
        ("acme/Gone", "http_429", 1, day(3)),
        ("acme/Mute", "ok", 1, None),
    )


def test_summarizes_catalog_links_by_provider(data):
    summary_df = linking.linked_provider_summary(*data).select(
        "provider", "n_repos", "n_rows", "avg_context_window"
    )
    assert_result_rows(
        summary_df, ("Acme", 1, 2, 3.0), (" ACME", 1, 1, 4.0), ("Meta AI", 1, 2, 4.5)
    )


def test_plans_search_queries(data):
    assert_result_rows(
        search.plan_search_queries(*data),
        ("llama-3", 2, 1, True),
        ("Fox Acme", 2, 2, True),
        ("Fox ACME", 1, 4, False),
        ("Owl Acme", 1, 5, False),
        ("Elk Acme", 2, 8, False),
    )


def test_candidates_use_latest_valid_response(data):
    assert_result_rows(
        search.candidates_from_responses(*data).select(
            "kaggle_row_id", "candidates", "note"
        ),
        *[(row_id, [make_hit(LLAMA)], None) for row_id in (1, 7)],
        *[(row_id, FOX_SEARCH_HITS, None) for row_id in (2, 3)],
        *[(row_id, [], "no_response") for row_id in (4, 5, 8, 9)],
        (6, [], "closed_source_provider_skipped"),
    )


def test_parses_search_responses(data):
    assert_result_rows(
        search.parse_search_responses(*data).drop("search_text", "downloads_all_time"),
        (1, 1, "old", None, None),
        (2, 1, "acme/Fox", None, 5),
        (2, 2, None, None, 7),
        (4, 1, "copy/Llama-3", None, None),
        (4, 2, LLAMA, None, None),
    )


def test_catalog_search_returns_top_hits(data):
    assert_result_rows(
        search.search_catalog_top_hits(*data, MatchRules(hit_limit=2)),
        ("Fox Acme", 1, "acme/Fox", 0, 5),
        ("Fox Acme", 2, "acme/Fox-2", 0, None),
        ("llama-3", 1, "copy/Llama-3", 0, 99),
        ("llama-3", 2, LLAMA, 1, 9),
    )


def test_reports_official_hits_excluded_by_hit_limit(data):
    assert_result_rows(
        search.official_hits_lost_to_cut(*data, MatchRules(hit_limit=2)),
        ("llama-3", "meta ai", 2, 3, 1, 1, LLAMA_30),
    )


def test_popularity_ranks(data):
    assert_result_rows(
        search.rank_catalog_by_popularity(*data),
        ("copy/Llama-3", "copy", 1, 1),
        (LLAMA_30, "meta-llama", 2, 1),
        (LLAMA, "meta-llama", 3, 2),
        ("acme/Fox", "acme", 4, 1),
        ("acme/Fox-2", "acme", 5, 2),
    )


def test_provider_spellings(data):
    assert_result_rows(
        audits.provider_spellings(*data),
        ("Acme", 5, "acme", "Acme", False, []),
        (" ACME", 1, "acme", "Acme", False, []),
        ("Meta AI", 2, "meta ai", "Meta AI", False, ["meta-llama/"]),
        ("OpenAI ", 1, "openai", "OpenAI ", True, []),
    )
