"""Tests for predicate pushdown, column pruning and limit pushdown in query plans."""

import re
from itertools import product

import pytest

from specloom.plans.metrics import keep_usable_metrics, lookup_metrics, parse_metrics
from specloom.registry import JOBS
from specloom.sources.tables import read_table
from tests.expected_sql import EXAMPLE_REQUESTS
from tests.support import (
    get_query_plan,
    saved_tables,
    shuffled_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_model_listing_pushes_down_filters_without_shuffle(spark, sample_dir):
    plan = get_query_plan(
        JOBS["list_models"](spark, sample_dir, **EXAMPLE_REQUESTS["list_models"])
    )
    assert (
        "EqualTo(provider,Tessaquine Labs)" in plan
        and "GreaterThanOrEqual(context_window,200000)" in plan
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
        and "price_rating" not in plan
    )


def test_partial_rollup_prunes_unused_columns(spark, sample_dir):
    assert "price_rating" not in get_query_plan(
        JOBS["repo_correlations"](spark, sample_dir)
    )


def test_hit_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 50, Partial",
        get_query_plan(JOBS["search_catalog_top_hits"](spark, sample_dir)),
    )


def test_filtering_metrics_does_not_reparse_response_body(spark, sample_dir):
    usable_df = keep_usable_metrics(
        parse_metrics(read_table(spark, sample_dir, "repo_responses"))
    )
    assert get_query_plan(usable_df).count("regexp_replace(body") == 1


def test_earliest_response_lookup_prunes_body_and_uses_broadcast_join(
    spark, sample_dir
):
    with saved_tables(spark) as saved:
        metrics_df = lookup_metrics(
            *(
                read_table(spark, sample_dir, name)
                for name in ("metrics_cache", "repo_responses")
            )
        )
    assert saved.plans and not any("body" in plan for plan in saved.plans)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(metrics_df)


def test_only_selected_search_responses_are_parsed(spark, sample_dir):
    with saved_tables(spark) as saved:
        JOBS["candidates_from_responses"](spark, sample_dir)
    selection_plan, parsing_plan = (
        plan for plan in saved.plans if "search_responses" in plan
    )
    assert "regexp_replace" not in selection_plan
    assert parsing_plan.index("Left keys [1]: [response_id") < parsing_plan.index(
        "regexp_replace(body"
    )


@pytest.mark.parametrize("name", ["official_hits_lost_to_cut", "hub_relevance_search"])
def test_broad_searches_do_not_materialize_cartesian_product(
    spark, tmp_path, any_size, name
):
    # Each of the 30 synthetic search terms matches all 400 repo IDs.
    search_terms = [f"w{n:02}" for n in range(30)]
    rows = [
        {"kaggle_row_id": n, "model_name": term, "provider": "Meta"}
        for n, term in enumerate(search_terms)
    ]
    catalog = [
        {"id": f"meta-llama/{'-'.join(search_terms)}-{n}", "downloads": n}
        for n in range(400)
    ]
    data_dir = write_tables(
        tmp_path, model_rows=rows, hub_catalog=catalog, search_hits=[]
    )
    with saved_tables(spark) as saved:
        assert JOBS[name](spark, data_dir).count() == 30
    assert max(df.count() for df in saved.checkpoints) <= 2 * 51 * 30


def test_fuzzy_search_filters_repo_id_tokens_before_shuffle(spark, tmp_path):
    # The repo IDs and the misspelled model name are synthetic.
    repo_ids = [
        "acme/Quorvane-3",
        *[f"other/{''.join(letters)}-7b-chat" for letters in product("bcdf", repeat=4)],
    ]
    rows = [{"kaggle_row_id": 0, "model_name": "Qourvane-3", "provider": "Acme"}]
    data_dir = write_tables(
        tmp_path,
        model_rows=rows,
        hub_catalog=[{"id": repo} for repo in repo_ids],
        search_hits=[],
    )
    with shuffled_rows(spark) as shuffle_counts:
        assert collect_sorted_tuples(
            JOBS["hub_relevance_search"](spark, data_dir).select("hf_repo_id")
        ) == [("acme/Quorvane-3",)]
    assert 0 < shuffle_counts["hashes"] < len(repo_ids) and 0 < shuffle_counts[
        "remainder"
    ] < len(repo_ids)


def test_request_jobs_sort_only_requested_rows(spark, tmp_path):
    archive_rows = [
        {"kaggle_row_id": n, "provider": f"p{n % 50}", "hf_repo_id": str(n)}
        for n in range(500)
    ]
    requests = [
        {"request_id": n, "endpoint": endpoint, "provider": "p7"}
        for n, endpoint in enumerate(["repos", "models"])
    ]
    data_dir = write_tables(tmp_path, archive_rows=archive_rows, api_requests=requests)
    for job_name in ("answer_repo_requests", "answer_model_requests"):
        with saved_tables(spark) as saved:
            JOBS[job_name](spark, data_dir)
        assert (
            re.search(r"row_number\(\), 2000, Partial", saved.plans[-1])
            and saved.checkpoints[-1].count() == 10
        )
