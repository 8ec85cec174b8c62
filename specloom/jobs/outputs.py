"""Output directory layout. Jobs that share an output directory can read each other's results."""

from pyspark.sql import DataFrame, SparkSession

from specloom.plans.incremental import MetricsCache
from specloom.sources.formats import write_json
from specloom.sources.tables import read_table_or_empty
from specloom.workspace import new_scratch_path

SHEET_CHECKS = "sheet_checks"
BAD_LINES = "bad_lines"
CLEAN = "clean"
CANDIDATES = "candidates"
MAPPING = "mapping"
METRICS_CACHE = "metrics_cache"
ROW_LEVEL = "row_level"
REPO_LEVEL = "repo_level"
REPORT = "report"
STORE = "store"

# Directory for the intermediate Parquet tables passed between stages. Two of them are not exported.
TABLES = "tables"
CLASSIFIED_LINES = "classified_lines"
LINKED_METRICS = "linked_metrics"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path in the cluster's shared directory."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def open_metrics_cache(
    spark: SparkSession, data_dir: str, output_dir: str
) -> MetricsCache:
    """Open the cache in ``output_dir``. A new cache is initialized from the ``metrics_cache`` input table, if any."""
    cache = MetricsCache(spark, f"{output_dir}/{METRICS_CACHE}")
    cache.start_from(read_table_or_empty(spark, data_dir, "metrics_cache"))
    return cache


def write_candidates(records: DataFrame, output_dir: str) -> None:
    """Overwrite the candidate records. Output is gzipped because every row for a model repeats the same hit list."""
    write_json(records, f"{output_dir}/{CANDIDATES}", gzip=True)
