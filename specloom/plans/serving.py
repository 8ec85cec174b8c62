"""Queries that serve individual requests from the row-level and repository-level tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    contains,
    count,
    desc,
    desc_nulls_last,
    flatten,
    lit,
    struct,
)

from specloom.functions.parameters import (
    MAX_LIMIT,
    parse_integer_parameter,
    parse_limit_parameter,
    parse_text_parameter,
)
from specloom.functions.text import strip
from specloom.operators.frames import (
    drop_blank_keys,
    filter_optional,
    nans_to_null,
    select_existing,
    to_json_records,
)
from specloom.operators.grouping import group_means
from specloom.operators.ordering import (
    add_row_id,
    collect_list_ordered,
    paginate,
    top_k,
)
from specloom.operators.skew import HotKeys, skew_join
from specloom.plans.repos import ROW_COUNT, roll_up
from specloom.schema import (
    METRICS_SCHEMA,
    REPO_ID,
    REPO_KEY,
    ROW_ID,
    ROW_IDENTITY_SCHEMA,
    SUMMARY_MEASURES,
)
from specloom.workspace import materialize

DETAIL_FIELDS = (*ROW_IDENTITY_SCHEMA, *SUMMARY_MEASURES, "benchmark_chatbot_arena")
LISTING_FIELDS = (*DETAIL_FIELDS, *METRICS_SCHEMA)


def row_order() -> list[Column]:
    """Return the sort order for model rows in responses."""
    return [desc_nulls_last("context_window"), asc(ROW_ID)]


def repo_order() -> list[Column]:
    """Return the sort order for repositories in responses."""
    return [desc_nulls_last("hf_downloads"), asc(REPO_ID)]


def model_listing(
    rows: DataFrame,
    provider: str | None = None,
    min_context_window: str | int | None = None,
    max_context_window: str | int | None = None,
    limit: str | int | None = None,
) -> DataFrame:
    """The rows with the largest context windows. A blank provider or a malformed bound is no filter."""
    filtered = filter_optional(
        select_existing(rows, LISTING_FIELDS),
        equals={"provider": parse_text_parameter(provider)},
        ranges={
            "context_window": (
                parse_integer_parameter(min_context_window),
                parse_integer_parameter(max_context_window),
            )
        },
    )
    return nans_to_null(top_k(filtered, row_order(), parse_limit_parameter(limit)))


def repo_listing(
    repos: DataFrame, provider: str | None = None, limit: str | int | None = None
) -> DataFrame:
    """Return the most downloaded repositories. A blank provider is ignored."""
    filtered = filter_optional(
        repos, equals={"provider": parse_text_parameter(provider)}
    )
    return top_k(filtered, repo_order(), parse_limit_parameter(limit))


def repo_listing_from_rows(
    rows: DataFrame, provider: str | None = None, limit: str | int | None = None
) -> DataFrame:
    """Build ``repo_listing`` without a stored roll-up, computing medians only for the selected repositories."""
    ranking_cols = (
        ["hf_downloads", "provider"]
        if parse_text_parameter(provider)
        else ["hf_downloads"]
    )
    # Safe to broadcast: at most MAX_LIMIT ids.
    top_ids = broadcast(
        materialize(
            repo_listing(roll_up(rows, ranking_cols), provider, limit).select(REPO_ID)
        )
    )
    return repo_listing(
        roll_up(drop_blank_keys(rows, REPO_ID).join(top_ids, REPO_ID, "left_semi")),
        provider,
        limit,
    )


def rows_of_repo(rows: DataFrame, repo_id: str | None) -> DataFrame:
    """Return the rows whose repository id equals ``repo_id`` after trimming both."""
    target_id = lit(parse_text_parameter(repo_id)).cast("string")
    if REPO_KEY in rows.columns:
        return rows.filter(col(REPO_KEY) == target_id)
    # The first predicate is logically redundant, but can be pushed down to the file scan.
    return rows.filter(contains(REPO_ID, target_id) & (strip(REPO_ID) == target_id))


def detail_pages(rows: DataFrame, page_size: int = MAX_LIMIT) -> DataFrame:
    """Paginate each repository's rows in serving order, with 1-based page numbers."""
    linked = nans_to_null(
        drop_blank_keys(rows, REPO_ID).select(REPO_ID, *DETAIL_FIELDS)
    )
    hot_keys = HotKeys.of(linked, [REPO_ID])
    pages = paginate(
        linked, [REPO_ID], row_order(), struct(*DETAIL_FIELDS), page_size, hot_keys
    )
    row_counts = linked.groupBy(REPO_ID).agg(count("*").alias(ROW_COUNT))
    pages_with_counts = skew_join(
        pages, row_counts, [REPO_ID], spread_by=["page"], hot=hot_keys
    )
    return pages_with_counts.selectExpr(
        REPO_ID, "int(page + 1) AS page", ROW_COUNT, "items AS kaggle_rows"
    )


def repo_document(
    repos: DataFrame,
    rows: DataFrame,
    repo_id: str | None,
    page: int | None = None,
    page_size: int = MAX_LIMIT,
) -> DataFrame:
    """Return a repository's roll-up with its rows nested in serving order, or no rows if the id is unknown.

    Sorting and pagination are distributed, and the final step only concatenates pages. All pages are included
    unless a 1-based ``page`` is given. Use ``page`` to read documents that exceed Spark's 2 GB row size limit.
    """
    repo_rows = nans_to_null(
        rows_of_repo(rows, repo_id).select(
            strip(REPO_ID).alias(REPO_ID), *DETAIL_FIELDS
        )
    )
    pages = paginate(
        repo_rows, [REPO_ID], row_order(), struct(*DETAIL_FIELDS), page_size
    )
    pages = pages if page is None else pages.filter(col("page") == page - 1)
    nested = pages.groupBy(REPO_ID).agg(
        flatten(collect_list_ordered("items", "page")).alias("kaggle_rows")
    )
    document = repos.filter(col(REPO_ID) == parse_text_parameter(repo_id)).join(
        nested, REPO_ID, "left"
    )
    return document.withColumn("kaggle_rows", coalesce("kaggle_rows", array()))


def summarize_providers(
    rows: DataFrame, measures: Iterable[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Compute each provider's row count and measure means, with its rank by row count as ``pos``."""
    means = group_means(rows, ["provider"], measures)
    ranked = add_row_id(
        means, "pos", [desc("n_rows"), asc_nulls_first("provider")], start=1
    )
    return ranked.withColumn("pos", col("pos").cast("int"))


def listing_records(rows: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the model listing format."""
    return to_json_records(rows.select(*LISTING_FIELDS), ROW_ID)
