"""Jobs that ingest uploaded CSV sheets and legacy keyed JSON files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from specloom.jobs import outputs
from specloom.jobs.outputs import resolve_output_dir
from specloom.operators.frames import coerce_numeric
from specloom.plans import keyed_files, sheets
from specloom.schema import CLEAN_ROW, MEASURES
from specloom.sources.formats import materialize_parquet, write_csv, write_json
from specloom.sources.tables import read_table
from specloom.sources.uploads import read_sheet_lines
from specloom.workspace import materialize

log = logging.getLogger(__name__)


def check_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each uploaded sheet to catch malformed uploads before cleaning.

    ``is_ok`` is true if a sheet has all 15 expected headers and no lines with malformed quoting or too many fields.
    """
    lines = read_table(spark, data_dir, "sheet_lines")
    return sheets.check_sheets(
        sheets.classify_lines(lines), sheets.sheet_headers(lines)
    )


def preview_sheet_rows(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the raw cells of the first ``n`` uploaded records, in file order."""
    return sheets.preview(read_table(spark, data_dir, "sheet_lines"), n)


def audit_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per sheet and measure, cells that cleaning would set to null and cells that fail a strict integer cast."""
    return sheets.audit_cells(read_table(spark, data_dir, "sheet_lines", spread=True))


def clean_model_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded sheets into the typed clean table, assigning zero-based row ids in file order.

    Overwrites ``clean`` (CSV) and ``bad_lines`` (JSON Lines, with file name, line number and reason).
    """
    output_dir = resolve_output_dir(spark, out_dir)
    lines = read_table(spark, data_dir, "sheet_lines", spread=True)
    records, bad_lines = sheets.clean_models(materialize(sheets.classify_lines(lines)))
    clean_rows = records.select(*CLEAN_ROW)
    write_json(bad_lines, f"{output_dir}/{outputs.BAD_LINES}")
    write_csv(clean_rows, f"{output_dir}/{outputs.CLEAN}")
    return clean_rows


def land_sheet_files(
    spark: SparkSession, uploads_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a directory of raw CSV uploads into typed records using each file's header. Quoted cells may span lines.

    Overwrites ``landed_records`` (Parquet) and ``bad_records`` (JSON Lines), both keyed by file name and position.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    lines = read_sheet_lines(spark, uploads_dir)
    records, bad_records = (
        df.withColumn("file_name", substring_index("file_name", "/", -1))
        for df in sheets.clean_with_record_numbers(lines)
    )
    write_json(bad_records, f"{output_dir}/bad_records")
    return materialize_parquet(
        coerce_numeric(records, MEASURES), f"{output_dir}/landed_records"
    )


def import_candidate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import legacy JSON files keyed by row id into a single typed table of candidate records.

    Overwrites ``imported_candidates`` (Parquet). Corrupt files are listed in ``unreadable_candidate_files``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    records, unreadable = keyed_files.read_candidates(
        read_table(spark, data_dir, "keyed_files", spread=True)
    )
    _report_unreadable(unreadable, f"{output_dir}/unreadable_candidate_files")
    return materialize_parquet(records, f"{output_dir}/imported_candidates")


def import_metrics_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge legacy JSON cache files, deduplicating by repository and keeping the entry from the first file.

    Overwrites ``imported_metrics`` (Parquet). Corrupt files are listed in ``unreadable_metrics_files``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    metrics, unreadable = keyed_files.read_metrics_cache(
        read_table(spark, data_dir, "keyed_files", spread=True)
    )
    _report_unreadable(unreadable, f"{output_dir}/unreadable_metrics_files")
    return materialize_parquet(metrics, f"{output_dir}/imported_metrics")


def _report_unreadable(files: DataFrame, path: str) -> None:
    if n_files := write_json(files, path):
        log.warning("%d files could not be read; they are listed in %s", n_files, path)
