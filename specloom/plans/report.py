"""Write the study's report artifacts."""

import logging

from pyspark.sql import DataFrame

from specloom.operators.frames import create_small_dataframe
from specloom.plans.charts import CHARTS, NORMALIZED_TABLE, chart_tables, normalize
from specloom.sources.formats import write_csv, write_parquet

log = logging.getLogger(__name__)


def write_report(rows: DataFrame, repos: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the chart tables (Parquet) and normalized table (CSV). Return each ``artifact`` and its ``n_rows``.

    A chart with missing input columns is written as an empty table, so no stale output remains from an earlier run.
    """
    spark = rows.sparkSession
    charts = chart_tables(rows, repos)
    row_counts = {}
    for name in CHARTS:
        if name not in charts:
            log.warning("Skipping the chart %s, whose columns are absent", name)
            charts[name] = create_small_dataframe(spark, [], "chart string")
        row_counts[name] = write_parquet(charts[name], f"{output_dir}/{name}")
    row_counts[NORMALIZED_TABLE] = write_csv(
        normalize(repos), f"{output_dir}/{NORMALIZED_TABLE}"
    )
    return create_small_dataframe(
        spark, row_counts.items(), "artifact string, n_rows bigint"
    )
