"""Parse lines of uploaded CSV sheets into typed records, using each sheet's own header."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from specloom.functions.csv_lines import split_fields
from specloom.functions.numbers import is_number, is_whole_number
from specloom.functions.text import strip
from specloom.operators.frames import (
    coerce_numeric,
    missing_markers_to_null,
    with_computed,
)
from specloom.operators.ordering import add_group_row_number, add_row_id, top_k
from specloom.operators.skew import broadcast_if_small, skew_join
from specloom.schema import MEASURES, ROW_ID, SHEET_HEADERS, SHEET_RECORD
from specloom.workspace import materialize

LINE_KEY = ("file_name", "line_no")
BAD_LINE = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
}

_IS_RECORD = "kind = 'record'"
_IS_BAD = "kind IN ('no_header', 'broken_quoting', 'too_many_fields')"


class CleanedSheets(NamedTuple):
    """Typed records with their source file and line number, plus the rejected lines."""

    records: DataFrame
    bad_lines: DataFrame


def sheet_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, ``column_names`` and expected column indices (``places``, -1 if missing)."""
    first_lines = lines.groupBy("file_name").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    first_lines = broadcast_if_small(first_lines.select("file_name", "first.*"))
    text = regexp_replace("line_text", r"\A\x{FEFF}", "")
    names = coalesce(when(text != "", transform(split_fields(text), strip)), array())
    indices = transform(
        lit(list(SHEET_HEADERS)),
        lambda header: array_position("column_names", header) - 1,
    )
    headers = first_lines.select(
        "file_name", col("line_no").alias("header_line"), names.alias("column_names")
    )
    return headers.withColumn("places", indices.cast("array<int>"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``cells`` and label its ``kind``: header, empty, record, or a rejection reason."""
    return _classify(lines, sheet_headers(lines))


def _classify(lines: DataFrame, headers: DataFrame) -> DataFrame:
    headers = headers.withColumn("n_columns", size("column_names")).drop("column_names")
    joined = skew_join(lines, headers, ["file_name"], spread_by=["line_no"])
    kind = (
        when(col("line_no") == col("header_line"), "header")
        .when(col("line_text") == "", "empty")
        .when(col("n_columns") == 0, "no_header")
        .when(isnull("cells"), "broken_quoting")
        .when(size("cells") > col("n_columns"), "too_many_fields")
        .otherwise("record")
    )
    return with_computed(joined, cells=split_fields(col("line_text"))).withColumn(
        "kind", kind
    )


def check_sheets(classified: DataFrame, headers: DataFrame) -> DataFrame:
    """Report each file's record count, bad line count, columns and missing expected columns."""
    counts = classified.groupBy("file_name").agg(
        count_if(expr(_IS_RECORD)).alias("n_rows"),
        count_if(expr(_IS_BAD)).alias("n_bad_lines"),
    )
    missing = array_except(lit(list(SHEET_HEADERS)), "column_names")
    return counts.join(headers, "file_name").select(
        "file_name",
        "n_rows",
        "n_bad_lines",
        size("column_names").alias("n_columns"),
        "column_names",
        missing.alias("missing_columns"),
        ((size(missing) == 0) & (col("n_bad_lines") == 0)).alias("is_ok"),
    )


def clean_lines(classified: DataFrame) -> CleanedSheets:
    """Split classified lines into typed records and bad lines. Records keep their row id, if present."""
    bad_lines = (
        classified.filter(_IS_BAD).withColumnRenamed("kind", "reason").select(*BAD_LINE)
    )
    return CleanedSheets(
        coerce_numeric(_record_cells(classified), SHEET_RECORD), bad_lines
    )


def clean_models(classified: DataFrame, first_id: int = 0) -> CleanedSheets:
    """Clean classified lines and assign deterministic row ids, ordered by file name and line number."""
    data_lines = classified.filter(f"{_IS_RECORD} OR {_IS_BAD}")
    data_lines = data_lines.withColumn(
        "line_text", when(expr(_IS_BAD), col("line_text"))
    )
    # Sort bad lines last, so both outputs share one materialization without leaving gaps in the record ids.
    return clean_lines(
        add_row_id(data_lines, ROW_ID, [expr(_IS_BAD), *LINE_KEY], first_id)
    )


def clean_with_record_numbers(lines: DataFrame) -> CleanedSheets:
    """Clean the sheets and number the records within each one as ``record_no``. Bad records are numbered too."""
    headers = sheet_headers(lines)
    joined = skew_join(
        lines,
        headers.select("file_name", "header_line"),
        ["file_name"],
        spread_by=["line_no"],
    )
    data_lines = joined.filter(
        "line_no != header_line AND line_text IS DISTINCT FROM ''"
    ).drop("header_line")
    # Number lines before splitting, as raw lines are much smaller than parsed cells. The header becomes line 0.
    numbered = add_group_row_number(
        data_lines, "place", ["file_name"], ["line_no"], start=1
    )
    numbered = materialize(numbered.withColumn("line_no", col("place")).drop("place"))
    cleaned = clean_lines(
        _classify(numbered, headers.withColumn("header_line", lit(0)))
    )
    return CleanedSheets(
        *(df.withColumnRenamed("line_no", "record_no") for df in cleaned)
    )


def preview(lines: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` records in file order, as raw ``cells``."""
    return top_k(
        classify_lines(lines).filter(_IS_RECORD).select(*LINE_KEY, "cells"), LINE_KEY, n
    )


def audit_cells(lines: DataFrame) -> DataFrame:
    """Count missing, integer, fractional and non-numeric cells per file and measure."""
    cells = _record_cells(classify_lines(lines)).unpivot(
        "file_name", list(MEASURES), "measure", "cell"
    )
    kind = (
        when(isnull("cell"), "missing")
        .when(~is_number(col("cell")), "other")
        .when(is_whole_number(col("cell")), "whole")
        .otherwise("fraction")
    )
    counts = cells.groupBy("file_name", "measure", kind.alias("kind")).count()
    totals = [
        F.sum(when(col("kind") == name, col("count")).otherwise(0)).alias(f"n_{name}")
        for name in ("missing", "whole", "fraction", "other")
    ]
    return (
        counts.groupBy("file_name", "measure")
        .agg(*totals)
        .withColumn("integer_cast_ok", col("n_fraction") == 0)
    )


def _record_cells(classified: DataFrame) -> DataFrame:
    """Return records with one string column per expected header, null where absent or marked as missing."""
    keys = [name for name in (ROW_ID, *LINE_KEY) if name in classified.columns]
    cells = [
        f"get(cells, places[{index}]) AS {name}"
        for index, name in enumerate(SHEET_HEADERS.values())
    ]
    return missing_markers_to_null(
        classified.filter(_IS_RECORD).selectExpr(*keys, *cells), SHEET_HEADERS.values()
    )
