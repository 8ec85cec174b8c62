"""Raw file ingestion: one row per record for CSV sheets, and one row per file for keyed JSON."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from specloom.functions.csv_lines import is_complete_record, has_unclosed_quote
from specloom.operators.ordering import (
    collect_list_ordered,
    max_before,
    sum_before,
    with_running_aggregates,
)
from specloom.operators.skew import HotKeys, broadcast_if_small, skew_join
from specloom.sources.files import require_path
from specloom.sources.tables import read_table_or_empty, get_table_path
from specloom.workspace import materialize


def ingest_files(spark: SparkSession, path: str, kind: str, data_dir: str) -> None:
    """Append ``sheets``, ``candidates`` or ``metrics`` files to their input table, skipping those already ingested.

    A large sheet is written as several part files. Every line includes ``header_text``, which Parquet stores about
    once per part file, so that a stream can process each part file independently.
    """
    table_name = "sheet_lines" if kind == "sheets" else "keyed_files"
    rows = (
        _with_headers(read_sheet_lines(spark, path))
        if kind == "sheets"
        else read_keyed_files(spark, path, kind)
    )
    ingested_files = (
        read_table_or_empty(spark, data_dir, table_name).select("file_name").distinct()
    )
    new_rows = skew_join(
        rows, ingested_files, ["file_name"], spread_by=rows.columns, how="left_anti"
    )
    new_rows.write.mode("append").parquet(get_table_path(data_dir, table_name))


def read_sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV files from a file path, directory or glob pattern as a ``sheet_lines`` table.

    Large files are read in parallel. Each split numbers its own lines, offset by the line count of earlier splits.
    Lines end in LF or CRLF. A record with multiline quoted fields becomes one row, numbered by its first line.
    """
    lines = materialize(
        spark.read.text(require_path(spark, path), lineSep="\n").select(
            _decoded_file_path(),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - col("last_serial")).alias("shift")
    )
    lines_with_offsets = lines.join(broadcast_if_small(offsets), ["file_name", "split"])
    numbered_lines = lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )
    if not lines.filter(has_unclosed_quote(col("line_text"))).isEmpty():
        numbered_lines = _merge_multiline_records(numbered_lines)
    return materialize(
        numbered_lines.withColumn("line_text", _strip_carriage_return(col("line_text")))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row.

    Lines after a quote that is never properly closed remain separate rows, so they are not lost.
    """
    record_lines = broadcast_if_small(_find_multiline_record_lines(lines))
    join_keys = ["file_name", "line_no"]
    grouped_lines = lines.join(record_lines, join_keys).groupBy(
        "file_name", "record_start"
    )
    merged_records = grouped_lines.agg(
        array_join(collect_list_ordered("line_text", "line_no"), "\n")
    )
    return lines.join(record_lines, join_keys, "left_anti").union(merged_records)


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``record_start`` for each line of a properly closed multiline record.

    Only lines containing a quote can open or close a field. Their quote state flags are computed before the
    shuffle, so the line text is never shuffled.
    """
    text, quote = col("line_text"), lit('"')
    quote_flags = lines.filter(text.contains(quote)).select(
        "file_name",
        "line_no",
        has_unclosed_quote(text).alias("open_from_outside"),
        has_unclosed_quote(concat(quote, text)).alias("open_from_inside"),
        is_complete_record(concat(quote, _strip_carriage_return(text))).alias(
            "can_close"
        ),
    )
    end_lines = _with_record_starts(materialize(quote_flags)).filter(
        "is_inside AND can_close"
    )
    return end_lines.selectExpr(
        "file_name",
        "explode(sequence(record_start, line_no)) AS line_no",
        "record_start",
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``is_inside`` (the line begins inside a quoted field) and ``record_start`` (its record's first line).

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state therefore depends only
    on the last reset and the number of toggles since, both of which running aggregates can compute across tasks.
    """
    hot_keys = HotKeys.of(lines, ["file_name"])
    open_from_outside = col("open_from_outside")
    open_from_inside = col("open_from_inside")
    toggles = (open_from_outside & ~open_from_inside).cast("int")
    reset_state = struct(
        "line_no", (open_from_outside.cast("int") + col("n_flips")).alias("parity")
    )
    is_inside = (zeroifnull("last_fixed.parity") + col("n_flips")) % 2 == 1
    aggregates = {
        "n_flips": sum_before(toggles),
        "last_fixed": max_before(
            when(open_from_outside == open_from_inside, reset_state)
        ),
        "last_start": max_before(when(~is_inside, col("line_no"))),
    }
    for name, aggregate in aggregates.items():
        lines = with_running_aggregates(
            lines, ["file_name"], ["line_no"], {name: aggregate}, hot_keys
        )
    record_start = when(is_inside, col("last_start")).otherwise(col("line_no"))
    return lines.withColumns(
        {"is_inside": is_inside, "record_start": record_start}
    ).drop(*aggregates)


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _with_headers(lines: DataFrame) -> DataFrame:
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS header_text"
    )
    return skew_join(lines, headers, ["file_name"], spread_by=["line_no"])


def read_keyed_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read JSON files, each containing one ``candidates`` or ``metrics`` object, as a ``keyed_files`` table."""
    files = spark.read.text(require_path(spark, path), wholetext=True)
    return files.select(
        _decoded_file_path(),
        lit(kind).alias("file_kind"),
        col("value").alias("file_text"),
    )


def _decoded_file_path() -> Column:
    """Decode Spark's percent-encoded file path. Plus signs are literal and must not be decoded as spaces."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
