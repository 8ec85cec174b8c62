"""Streaming jobs for sheets, model rows and search hits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnotnull, isnull, when, zeroifnull

from specloom.functions.matching import select_best_candidate, is_excluded
from specloom.functions.times import is_later_by, utc_day
from specloom.jobs.outputs import resolve_output_dir
from specloom.operators.frames import within_range_of
from specloom.operators.grouping import group_means
from specloom.operators.skew import skew_join
from specloom.plans.linking import attach_candidates
from specloom.plans.metrics import is_usable
from specloom.plans.sheets import BAD_LINE, classify_lines, clean_lines
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import REPO_ID, ROW_ID, SHEET_RECORD, SUMMARY_MEASURES
from specloom.sources.batch_table import BatchTable
from specloom.sources.tables import read_table, read_table_or_empty, stream_table
from specloom.streaming.runner import run_stream, upsert_stream
from specloom.workspace import materialize

ENRICHED_LINK_SCHEMA = {
    ROW_ID: "bigint",
    REPO_ID: "string",
    "hf_status": "string",
    "hf_likes": "bigint",
    "hf_downloads": "bigint",
    "state": "string",
}
SEARCH_DEADLINE = timedelta(hours=1)


def stream_clean_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean sheets as they are uploaded and quarantine their bad lines.

    A sheet added by ``ingest_files`` may span multiple micro-batches, since every part file includes its header.
    Any other sheet must arrive in a single micro-batch; otherwise the stream fails to avoid parsing it incorrectly.
    """
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/stream_clean_sheets"
    records = BatchTable(
        spark,
        f"{stream_dir}/table",
        {"file_name": "string", "line_no": "bigint", **SHEET_RECORD},
    )
    bad_lines = BatchTable(spark, f"{stream_dir}/bad_lines", BAD_LINE)
    processed_sheets = BatchTable(
        spark, f"{stream_dir}/sheets", {"file_name": "string"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sheets = materialize(batch_df.select("file_name", "header_text").distinct())
        single_batch_sheets = sheets.filter(isnull("header_text"))
        previous_sheets = processed_sheets.read(
            batch_id - 1, where=within_range_of(single_batch_sheets, "file_name")
        )
        if repeated_sheet := single_batch_sheets.join(
            previous_sheets, "file_name", "left_semi"
        ).first():
            raise ValueError(
                f"More lines of {repeated_sheet.file_name} arrived after its header was chosen"
            )
        processed_sheets.write(single_batch_sheets, batch_id)

        headers = sheets.dropna().selectExpr(
            "file_name", "1L AS line_no", "header_text AS line_text"
        )
        cleaned = clean_lines(
            materialize(
                classify_lines(batch_df.drop("header_text").unionByName(headers))
            )
        )
        bad_lines.write(cleaned.bad_lines, batch_id)
        records.write(cleaned.records, batch_id)

    run_stream(
        stream_table(
            spark, data_dir, "sheet_lines", files_per_batch, header_text="string"
        ),
        stream_dir,
        process_batch,
    )
    return records.read()


def stream_link_and_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Link each row to a repository as its hits arrive, and label its metrics as ready, unusable or pending."""
    stream_dir = f"{resolve_output_dir(spark, out_dir)}/stream_link_and_enrich"
    table = BatchTable(spark, f"{stream_dir}/table", ENRICHED_LINK_SCHEMA)
    rows = read_table(spark, data_dir, "model_rows")
    cache = read_table_or_empty(spark, data_dir, "metrics_cache")
    metrics_state = (
        when(isnull("hf_status"), "pending")
        .when(is_usable(), "ready")
        .otherwise("unusable")
    )

    def process_batch(hits: DataFrame, batch_id: int) -> None:
        # Row ids increase over time, so filtering on the batch's id range lets the scan skip nearly all older rows.
        rows_with_candidates = attach_candidates(
            rows.filter(within_range_of(hits, ROW_ID)), hits, rules, "inner"
        )
        links = rows_with_candidates.select(
            ROW_ID, select_best_candidate("eligible").alias(REPO_ID)
        )
        enriched = skew_join(
            materialize(links).dropna(), cache, [REPO_ID], spread_by=[ROW_ID]
        )
        table.write(enriched.withColumn("state", metrics_state), batch_id)

    run_stream(
        stream_table(spark, data_dir, "search_hits", files_per_batch),
        stream_dir,
        process_batch,
    )
    return table.read()


def stream_provider_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the provider summary per UTC day. Late rows update the day on which they were observed."""
    rows = stream_table(spark, data_dir, "model_rows", files_per_batch).filter(
        isnotnull("observed_at")
    )
    summary = group_means(
        rows, [utc_day("observed_at").alias("day"), "provider"], SUMMARY_MEASURES
    )
    return upsert_stream(
        summary,
        ["day", "provider"],
        f"{resolve_output_dir(spark, out_dir)}/stream_provider_summary",
    )


def stream_rows_awaiting_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each row from a non-excluded provider was searched within an hour of being observed.

    A row is first written with ``on_time`` false, then upserted when its search result arrives. A stream-stream
    outer join would need a watermark, and would drop late rows and delay emitting unmatched ones.
    """
    rows = stream_table(spark, data_dir, "model_rows", files_per_batch)
    observations = rows.filter(
        isnotnull("observed_at") & ~is_excluded("provider", rules)
    )
    searches = stream_table(spark, data_dir, "search_hits", files_per_batch).select(
        ROW_ID, "fetched_at", zeroifnull(array_size("hits")).alias("n_hits")
    )
    events = observations.select(ROW_ID, "observed_at").unionByName(
        searches, allowMissingColumns=True
    )
    merged = events.groupBy(ROW_ID).agg(
        *[F.max(name).alias(name) for name in ("observed_at", "fetched_at", "n_hits")]
    )

    is_overdue = is_later_by("fetched_at", "observed_at", SEARCH_DEADLINE)
    is_on_time = ((col("fetched_at") >= col("observed_at")) & ~is_overdue).eqNullSafe(
        True
    )
    timeliness = merged.filter(isnotnull("observed_at")).select(
        ROW_ID,
        "observed_at",
        *[when(is_on_time, col(name)).alias(name) for name in ("fetched_at", "n_hits")],
        is_on_time.alias("on_time"),
    )
    return upsert_stream(
        timeliness,
        [ROW_ID],
        f"{resolve_output_dir(spark, out_dir)}/stream_rows_awaiting_search",
    )
