"""DuckDB reference queries for the analysis jobs."""

from specloom.jobs import shared_sql as sql
from specloom.schema import PERFORMANCE_MEASURES, STUDY_COLUMNS


def _z_score(name: str) -> str:
    return f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN {name} * 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}_z"""


NORMALIZED_REPOS = (
    f"SELECT *, {', '.join(map(_z_score, STUDY_COLUMNS))} FROM ({sql.repo_rollup()})"
)

REPO_CORRELATIONS = f"""
    WITH cells AS (SELECT hf_repo_id, {sql.unpivot_measures(STUDY_COLUMNS)} FROM ({sql.complete_repos()}))
    SELECT a.measure || '_z' AS col_a, b.measure || '_z' AS col_b,
           {sql.correlation("a.value", "b.value")} AS corr, count(*) AS n_repos
    FROM cells AS a JOIN cells AS b USING (hf_repo_id) GROUP BY a.measure, b.measure
"""

SCATTER_POINTS = f"""
    WITH points (chart, kaggle_row_id, hf_repo_id, x, y) AS (
        SELECT 'context_vs_latency', kaggle_row_id, NULL, context_window::DOUBLE, latency_sec FROM archive_rows
        UNION ALL
        SELECT 'context_vs_speed', kaggle_row_id, NULL, context_window, speed_tokens_per_sec FROM archive_rows
        UNION ALL
        SELECT 'context_vs_downloads', NULL, hf_repo_id, max(context_window), max(hf_downloads)
        FROM {sql.ARCHIVE_LINKS} GROUP BY hf_repo_id
    )
    SELECT *, CASE WHEN x > 0 THEN log10(x) END AS x_plot,
           CASE WHEN chart != 'context_vs_downloads' THEN y WHEN y > 0 THEN log10(y) END AS y_plot
    FROM points WHERE isfinite(x) AND isfinite(y)
"""

CONTEXT_HISTOGRAM = f"""
    WITH windows AS (
        SELECT {sql.strip("provider")} AS name, context_window::HUGEINT AS size FROM archive_rows WHERE size IS NOT NULL
    ), bins AS (
        SELECT *, unnest(range(25))::INT AS bin FROM (
            SELECT name AS provider, min(size) AS low, max(size) - min(size) AS span
            FROM windows GROUP BY name ORDER BY count(*) DESC, name NULLS FIRST LIMIT 8)
    )
    SELECT provider, bin,
           if(span = 0, low::DOUBLE - 0.5 + bin / 25, low + span * bin / 25) AS lo,
           if(span = 0, low::DOUBLE - 0.5 + (bin + 1) / 25, low + span * (bin + 1) / 25) AS hi,
           count(*) FILTER (bin = if(span = 0, 12, least(25 * (size - low) // span, 24))) AS n
    FROM bins JOIN windows ON name IS NOT DISTINCT FROM provider
    GROUP BY provider, bin, low, span
"""

REPORT_SIZES = f"""
    SELECT artifact, count(chart) AS n_rows
    FROM (VALUES ('context_vs_latency'), ('context_vs_speed'), ('context_vs_downloads')) AS charts (artifact)
    LEFT JOIN ({SCATTER_POINTS}) ON chart = artifact GROUP BY artifact
    UNION ALL SELECT 'context_histogram', count(*) FROM ({CONTEXT_HISTOGRAM})
    UNION ALL SELECT 'correlations', count(*) FROM ({REPO_CORRELATIONS})
    UNION ALL SELECT 'normalized_repos', count(*) FROM ({NORMALIZED_REPOS})
"""

PERFORMANCE_BY_BAND = f"""
    SELECT {sql.CONTEXT_BAND} AS context_band, count(*) AS n_rows,
           count(DISTINCT nullif({sql.normal("model_name")}, '')) AS n_models,
           median({sql.finite_or_null("latency_sec")}) AS median_latency_sec,
           quantile_cont({sql.finite_or_null("latency_sec")}, 0.95) AS p95_latency_sec,
           median({sql.finite_or_null("speed_tokens_per_sec")}) AS median_speed,
           avg({sql.finite_or_null("benchmark_mmlu")}) AS avg_benchmark_mmlu
    FROM model_rows WHERE context_window > 0 GROUP BY context_band
"""

CONTEXT_TRENDS = f"""
    SELECT provider, measure, count(*) AS n_rows,
           CASE WHEN min(x) < max(x) THEN regr_slope(value, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(value, x) END AS intercept,
           {sql.correlation("x", "value")} AS corr
    FROM (SELECT {sql.normal("provider")} AS provider, log10(context_window) AS x, {sql.unpivot_measures(PERFORMANCE_MEASURES)}
          FROM model_rows WHERE context_window > 0)
    WHERE value IS NOT NULL GROUP BY provider, measure
"""

LATENCY_DENSITY = f"""
    SELECT *, n / sum(n) OVER band AS band_share,
           sum(n) OVER (band ORDER BY latency_from) / sum(n) OVER band AS cumulative_share
    FROM (SELECT {sql.CONTEXT_BAND} AS context_band, floor(latency_sec * 2) / 2 + 0.0 AS latency_from, count(*) AS n
          FROM model_rows WHERE context_window > 0 AND isfinite(latency_sec) GROUP BY ALL)
    WINDOW band AS (PARTITION BY context_band)
"""

BEST_MODELS = f"""
    SELECT provider,
           row_number() OVER (PARTITION BY provider ORDER BY best_mmlu DESC, n_rows DESC, model_name)::INT AS pos,
           model_name, best_mmlu, context_window, n_rows
    FROM (SELECT {sql.normal("provider")} AS provider, {sql.normal("model_name")} AS model_name, count(*) AS n_rows,
                 max({sql.finite_or_null("benchmark_mmlu")}) AS best_mmlu, max(context_window) AS context_window
          FROM model_rows GROUP BY 1, 2)
    WHERE provider != '' AND model_name != '' AND best_mmlu IS NOT NULL
    QUALIFY pos <= 3
"""

PARETO_OPTIMAL_OFFERS = """
    WITH offers AS (
        SELECT *, price_per_million_tokens AS price, benchmark_mmlu AS score, context_window AS size FROM model_rows
        WHERE isfinite(price) AND isfinite(score) AND price > 0 AND score > 0 AND size > 0
    )
    SELECT kaggle_row_id, model_name, provider, price_per_million_tokens, benchmark_mmlu, context_window
    FROM offers AS own
    WHERE NOT EXISTS (SELECT 1 FROM offers AS rival
                      WHERE rival.price <= own.price AND rival.score >= own.score AND rival.size >= own.size
                        AND (rival.price < own.price OR rival.score > own.score OR rival.size > own.size))
"""

OPENNESS_SUBTOTALS = f"""
    SELECT CASE grouping(is_closed, provider) WHEN 0 THEN 'provider' WHEN 1 THEN 'access' ELSE 'total' END AS level,
           is_closed, provider, count(*) AS n_rows, count(*) FILTER (open_source = 1) AS n_open,
           count(*) FILTER (open_source = 0) AS n_not_open, median(context_window::DOUBLE) AS median_context_window
    FROM (SELECT {sql.normal("provider")} AS provider, {sql.normal("provider")} IN {sql.CLOSED_PROVIDERS} AS is_closed,
                 open_source, context_window
          FROM model_rows)
    GROUP BY ROLLUP (is_closed, provider) HAVING n_rows > 0
"""
