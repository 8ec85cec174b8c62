"""Tests for fuzzy name matching jobs. All names and typos are synthetic."""

import re
from collections import Counter
from statistics import mean

import pytest

from specloom import MatchRules
from specloom.jobs import audits, search, search_sql, shared_sql
from tests import brute_force
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_fuzzy_name_suggestions_match_brute_force(spark, tmp_path):
    long_name = "Very " * 30 + "long-2"
    common_name_counts = {
        "Quorvane-3": 40,
        "Quorvale-3": 20,
        "Quorvate-3": 20,
        "Quorvane-4": 30,
        "Éa🦉": 10,
        "ab": 10,
        long_name: 10,
    }
    rare_names = [
        "quorvane-3\n",
        "Quorvaen-3",
        "Quorvaxe-3",
        "Quorvalte-3",
        "Quorvane-33",
        "Qrvne-3",
        "éa",
        "x",
        "",
        None,
    ]
    names = [
        *Counter(common_name_counts).elements(),
        *rare_names,
        *["Quorvan-3"] * 5,
        long_name[1:-2] + "2",
    ]
    data_dir = write_tables(
        tmp_path, model_rows=[{"model_name": name} for name in names]
    )

    counts = Counter(name.strip().lower() for name in names if name)
    expected = []
    for name, n_rows in counts.items():
        candidates = [
            (brute_force.levenshtein(name, other), -n_other, other)
            for other, n_other in counts.items()
            if n_other >= 10 * n_rows
            and re.findall("[0-9]", name) == re.findall("[0-9]", other)
        ]
        distance, negated_count, best_match = min(candidates, default=(3, 0, ""))
        expected += (
            [(name, n_rows, best_match, distance, -negated_count)]
            if distance <= 2
            else []
        )
    assert len(expected) == 6
    assert_same_rows(
        collect_sorted_tuples(audits.fuzzy_model_name_matches(spark, data_dir)),
        expected,
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_repo_clusters_match_connected_components(spark, sample_dir, tmp_path, source):
    rows = (
        run_sql(sample_dir, "FROM archive_rows").to_pylist()
        if source == "sample"
        else generate_edge_case_tables()["archive_rows"][:25]
    )
    rows += [
        {"model_name": "same", "hf_repo_id": "one"},
        {"model_name": "two", "hf_repo_id": "same"},
    ]
    edges = [
        ((row["model_name"] or "").strip().lower(), (row["hf_repo_id"] or "").strip())
        for row in rows
    ]
    expected = []
    for cluster in brute_force.components(
        (("name", name), ("repo", repo)) for name, repo in edges if name and repo
    ):
        repos = [node_id for node_type, node_id in cluster if node_type == "repo"]
        expected += [
            (repo, min(repos), len(repos), len(cluster) - len(repos)) for repo in repos
        ]
    assert_same_rows(
        collect_sorted_tuples(
            audits.model_repo_clusters(spark, write_tables(tmp_path, archive_rows=rows))
        ),
        expected,
    )


def test_catalog_search_applies_custom_match_rules(spark, tmp_path):
    catalog = [
        {"id": repo, "downloads": n}
        for n, repo in enumerate(["acme/Fox-1-small", "acme/Fox-1", "copier/Fox-1"])
    ]
    rows = [
        {"kaggle_row_id": n, "model_name": "FOX-1", "provider": name}
        for n, name in enumerate(["Acme", "aws", "Shut"])
    ]
    rules = MatchRules(
        ("shut",), (("acme", ("acme/",)),), family_pattern="fox-[0-9]", hit_limit=2
    )
    actual = records(
        search.candidates_from_catalog(
            spark,
            write_tables(tmp_path, model_rows=rows, hub_catalog=catalog),
            rules=rules,
        )
    )
    expected = {
        "Acme": ["acme/Fox-1"],
        "aws": ["copier/Fox-1", "acme/Fox-1"],
        "Shut": [],
    }
    assert {
        row["provider"]: [hit["id"] for hit in row["candidates"]] for row in actual
    } == expected


def test_fuzzy_search_links_name_variants_to_expected_repos(spark, tmp_path):
    downloads_by_repo = {
        "acme/Quorvane-3-base": 10,
        "acme/Quorvane-30-base": 99,
        "acme/Marrowen-3": 50,
        "x/FernDrevanth-2.5": 1,
    }
    downloads_by_repo |= {f"other/Filler{n}-{n % 5}": 1000 for n in range(60)}
    expected_links = {
        **dict.fromkeys(
            [
                "Quorvane-3",
                " QUORVANE 3\n",
                "Qourvane\u20113",
                'Quorvane-3 "preview" 🦉',
            ],
            "acme/Quorvane-3-base",
        ),
        "Quorvane-3 - "
        + " ".join(f"pad{n}" for n in range(300)): "acme/Quorvane-3-base",
        "Drevanth-2.5": "x/FernDrevanth-2.5",
        **dict.fromkeys(["Unheard-3", "🦉", "", None]),
    }
    rows = [
        {"kaggle_row_id": n, "model_name": name, "provider": "Absent Ltd"}
        for n, name in enumerate(expected_links)
    ]
    rows += [
        {"kaggle_row_id": -n, "model_name": "Quorvane-3", "provider": name}
        for n, name in enumerate(["aws", "Meta"], 1)
    ]
    catalog = [
        {"id": repo, "downloads": downloads}
        for repo, downloads in downloads_by_repo.items()
    ]
    data_dir = write_tables(
        tmp_path, model_rows=rows, hub_catalog=catalog, search_hits=[]
    )

    actual = collect_sorted_tuples(
        search.hub_relevance_search(spark, data_dir).select(
            "kaggle_row_id", "hf_repo_id"
        )
    )
    assert actual == [(-2, None), (-1, None), *enumerate(expected_links.values())]


def test_fuzzy_search_has_higher_recall_than_exact_search(spark, larger_sample_dir):
    confirmed_links = run_sql(
        larger_sample_dir,
        "SELECT kaggle_row_id, hf_repo_id FROM link_reviews WHERE is_match",
    ).to_pylist()

    def extract_pairs(candidate_records: list[dict]) -> set[tuple]:
        return {
            (record["kaggle_row_id"], hit["id"])
            for record in candidate_records
            for hit in record["candidates"]
        }

    confirmed_pairs = {tuple(link.values()) for link in confirmed_links}
    fuzzy_pairs = extract_pairs(
        records(search.hub_relevance_search(spark, larger_sample_dir))
    )
    exact_pairs = extract_pairs(
        run_sql(larger_sample_dir, search_sql.CATALOG_CANDIDATES).to_pylist()
    )
    assert len(fuzzy_pairs & confirmed_pairs) > len(exact_pairs & confirmed_pairs)
    assert len(fuzzy_pairs) < 1.25 * len(exact_pairs)


def test_fuzzy_search_meets_recall_and_agreement_thresholds_on_hub_hits(
    spark, larger_sample_dir
):
    results_by_id = {
        row["kaggle_row_id"]: row
        for row in records(search.hub_relevance_search(spark, larger_sample_dir))
    }
    hub_hits = run_sql(larger_sample_dir, shared_sql.eligible_hits()).to_pylist()
    recalled = [
        hit["hf_repo_id"]
        in {
            candidate["id"]
            for candidate in results_by_id[hit["kaggle_row_id"]]["candidates"]
        }
        for hit in hub_hits
    ]
    top_hit_matches = [
        hit["hf_repo_id"] == results_by_id[hit["kaggle_row_id"]]["hf_repo_id"]
        for hit in hub_hits
        if hit["choice"] == 1
    ]
    assert mean(recalled) >= 0.9 and mean(top_hit_matches) >= 0.75
