"""DuckDB reference query for the only modelling job that can be expressed in SQL."""

from specloom.jobs import shared_sql as sql

_RANKED = ("context_window", "hf_downloads", "hf_likes", "n_kaggle_rows")

RANK_CORRELATIONS = f"""
    WITH ranks AS (
        SELECT hf_repo_id, measure,
               rank() OVER (PARTITION BY measure ORDER BY value)
               + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS mean_rank
        FROM (SELECT hf_repo_id, unnest({list(_RANKED)}) AS measure, unnest([{", ".join(_RANKED)}]) AS value
              FROM ({sql.complete_repos(_RANKED)}))
    )
    SELECT a.measure AS col_a, b.measure AS col_b,
           {sql.correlation("a.mean_rank", "b.mean_rank")} AS rho, count(*) AS n_repos
    FROM ranks AS a JOIN ranks AS b USING (hf_repo_id) GROUP BY a.measure, b.measure
"""
