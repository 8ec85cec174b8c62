"""Compute responses for a whole request log in one job, without joining requests to every matching row.

A scope is either one provider or all providers. Each response is a contiguous range of its scope's sorted
rows, with offsets derived from row counts alone. Only rows near a requested range are then sorted, and
each response is sliced from the one or two pages that contain it.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from specloom.functions.aggregates import max_by_weight
from specloom.functions.parameters import (
    BIGINT_OVERFLOW_VALUE,
    MAX_LIMIT,
    WIDE_INTEGER_TYPE,
    parse_integer_column,
    parse_limit_column,
)
from specloom.functions.text import normalize_text, strip
from specloom.operators.ordering import (
    add_group_row_number,
    collect_list_ordered,
    max_before,
    sum_before,
    top_n_per_key,
    with_running_aggregates,
)
from specloom.operators.skew import broadcast_if_small, skew_join
from specloom.plans.repos import ROW_COUNT
from specloom.plans.serving import repo_order, row_order, summarize_providers
from specloom.schema import REPO_ID, REPO_KEY, ROW_ID
from specloom.workspace import materialize

# A blank provider parameter selects all providers, so the empty string can serve as that scope's key.
ALL_PROVIDERS = ""

ENDPOINTS = ("models", "repos", "repo", "providers/summary")
PARAMETERS = (
    "provider",
    "min_context_window",
    "max_context_window",
    "row_limit",
    REPO_ID,
)

# Tie-break order for bounds and rows with the same context window size.
_UPPER, _ROWS, _LOWER = range(3)


def _expand_provider_scopes(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Explode each row into the all-providers scope and its own provider's scope, keeping only requested scopes."""
    scopes = array_distinct(
        array(lit(ALL_PROVIDERS), coalesce("provider", lit(ALL_PROVIDERS)))
    )
    scoped_rows = df.withColumn("scope", explode(scopes)).drop("provider")
    return skew_join(
        scoped_rows,
        broadcast_if_small(requests.select("scope").distinct()),
        ["scope"],
        [key],
        "left_semi",
    )


def _listing_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(col("endpoint") == endpoint).withColumns(
        {
            "scope": normalize_text("provider", lower=False),
            "applied_limit": parse_limit_column("row_limit"),
        }
    )


def answer_model_listings(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the result row ids for each request to the ``models`` endpoint."""
    model_requests = _listing_requests(requests, "models")
    scoped_rows = _expand_provider_scopes(
        rows.select("provider", "context_window", ROW_ID), model_requests, ROW_ID
    )
    offsets = _count_rows_before_bounds(model_requests, scoped_rows)
    start, stop = (
        F.max(when(col("side") == side, col("rows_before")))
        for side in (_UPPER, _LOWER)
    )
    bounds = offsets.filter(col("side") != _ROWS).groupBy(
        "request_id", "scope", "applied_limit"
    )
    capped_stop = least(stop, start + col("applied_limit"))
    ranges = materialize(bounds.agg(start.alias("start"), capped_stop.alias("stop")))

    first_page, last_page = (
        expr(f"({offset}) div {MAX_LIMIT}") for offset in ("start", "stop - 1")
    )
    requested_pages = ranges.filter("start < stop").withColumn(
        "page", explode(sequence(first_page, last_page))
    )
    pages = _build_candidate_pages(offsets, scoped_rows)
    begin = greatest("start", col("page") * MAX_LIMIT)
    page_slice = F.slice(
        "items",
        array_position("places", begin).cast("int"),
        (col("stop") - begin).cast("int"),
    )
    responses = (
        skew_join(requested_pages, pages, ["scope", "page"], ["request_id"], "inner")
        .groupBy("request_id", "applied_limit")
        .agg(flatten(collect_list_ordered(page_slice, "page")).alias("kaggle_row_ids"))
    )
    empty = ranges.filter("start >= stop").select(
        "request_id", "applied_limit", array().cast("array<bigint>")
    )
    return responses.union(empty)


def _count_rows_before_bounds(requests: DataFrame, scoped_rows: DataFrame) -> DataFrame:
    """Compute the offset (``rows_before``) of each request bound and context window size within its scope.

    A response always starts at the first row of some size, so each size's count is capped at ``MAX_LIMIT``.
    """
    low = parse_integer_column("min_context_window")
    high = parse_integer_column("max_context_window")
    unbounded = lit(str(BIGINT_OVERFLOW_VALUE)).cast(WIDE_INTEGER_TYPE)
    # Null sizes sort last, so only requests with neither bound include rows without a context window.
    upper = struct(coalesce(high, unbounded).alias("size"), lit(_UPPER).alias("side"))
    lower = struct(
        coalesce(low, when(high.isNotNull(), -unbounded)).alias("size"),
        lit(_LOWER).alias("side"),
    )
    bounds = requests.select(
        "scope", "request_id", "applied_limit", inline(array(upper, lower))
    )
    size_counts = scoped_rows.groupBy(
        "scope", col("context_window").cast(WIDE_INTEGER_TYPE).alias("size")
    ).agg(lit(_ROWS).alias("side"), least(count("*"), lit(MAX_LIMIT)).alias("count"))
    merged = materialize(bounds.unionByName(size_counts, allowMissingColumns=True))
    return materialize(
        with_running_aggregates(
            merged, ["scope"], _size_desc_order(), {"rows_before": sum_before("count")}
        )
    )


def _build_candidate_pages(offsets: DataFrame, scoped_rows: DataFrame) -> DataFrame:
    """Collect row ids and offsets (``places``) per scope and ``page``, skipping sizes that no request can reach."""
    max_stop = {
        "reach": max_before(
            when(col("side") == _UPPER, col("rows_before") + col("applied_limit"))
        )
    }
    sizes = with_running_aggregates(
        offsets, ["scope"], _size_desc_order(), max_stop
    ).filter(f"side = {_ROWS} AND rows_before < reach")
    # Wrap the join key in a struct to make the join null-safe.
    sizes = sizes.selectExpr(
        "struct(scope, try_cast(size AS bigint) AS context_window) AS size",
        "rows_before",
    )
    keyed_rows = scoped_rows.select(
        struct("scope", "context_window").alias("size"), ROW_ID
    )
    candidates = skew_join(keyed_rows, materialize(sizes), ["size"], [ROW_ID], "inner")
    ranked = top_n_per_key(candidates, ["size"], [ROW_ID], MAX_LIMIT)
    ranked = ranked.selectExpr("size.scope", "rows_before + pos - 1 AS place", ROW_ID)
    pages = ranked.groupBy("scope", expr(f"place div {MAX_LIMIT} AS page"))
    pages = pages.agg(sort_array(collect_list(struct("place", ROW_ID))).alias("rows"))
    return pages.selectExpr(
        "scope", "page", "rows.place AS places", f"rows.{ROW_ID} AS items"
    )


def _size_desc_order() -> list[Column | str]:
    return [desc_nulls_last("size"), "side", "request_id"]


def answer_repo_calls(requests: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the status and repository ids for each ``repos`` or ``repo`` request. Scans ``repos`` more than once."""
    listing_requests = _listing_requests(requests, "repos")
    scoped_repos = _expand_provider_scopes(
        repos.select(REPO_ID, "provider", "hf_downloads"), listing_requests, REPO_ID
    )
    top_repos = top_n_per_key(scoped_repos, ["scope"], repo_order(), MAX_LIMIT)
    ids_by_scope = top_repos.groupBy("scope").agg(
        collect_list_ordered(REPO_ID, "pos").alias("ids")
    )
    listings = skew_join(
        listing_requests, ids_by_scope, ["scope"], spread_by=["request_id"]
    ).select(
        "request_id",
        lit(200).alias("status"),
        "applied_limit",
        coalesce(F.slice("ids", 1, "applied_limit"), array()).alias("hf_repo_ids"),
    )

    detail_requests = requests.filter("endpoint = 'repo'").select(
        "request_id", strip(REPO_ID).alias(REPO_ID)
    )
    repo_lookup = repos.select(REPO_ID, array(REPO_ID).alias("ids"))
    details = skew_join(
        detail_requests, repo_lookup, [REPO_ID], spread_by=["request_id"]
    ).select(
        "request_id",
        when(isnull("ids"), 404).otherwise(200).alias("status"),
        coalesce("ids", array()).alias("hf_repo_ids"),
    )
    return listings.unionByName(details, allowMissingColumns=True)


def answer_all(requests: DataFrame, rows: DataFrame, repos: DataFrame) -> DataFrame:
    """Return each distinct request's response records, numbered by ``pos``, or one row with ``pos`` 0 if empty."""
    params = [normalize_text(name, lower=False).alias(name) for name in PARAMETERS]
    deduped = requests.filter(col("endpoint").isin(*ENDPOINTS)).groupBy(
        "endpoint", *params
    )
    deduped = materialize(
        deduped.agg(
            F.min("request_id").alias("request_id"), count("*").alias("n_requests")
        )
    )
    rows = rows.select(ROW_ID, REPO_ID, "provider", "context_window")
    repo_records = repos.select(
        REPO_ID, "provider", "context_window", col(ROW_COUNT).alias("n_rows")
    )
    repo_responses = materialize(answer_repo_calls(deduped, repos))

    details = _join_listed_records(
        repo_responses.filter("applied_limit IS NULL"),
        "hf_repo_ids",
        repo_records,
        REPO_ID,
    )
    details = materialize(
        details.select("request_id", col(REPO_ID).alias(REPO_KEY), "n_rows")
    )
    keyed_rows = rows.withColumn(REPO_KEY, strip(REPO_ID))
    repo_rows = materialize(
        skew_join(
            keyed_rows,
            details.select(REPO_KEY).distinct(),
            [REPO_KEY],
            [ROW_ID],
            "left_semi",
        )
    )
    repo_rows = materialize(
        add_group_row_number(repo_rows, "pos", [REPO_KEY], row_order(), start=1)
    )

    providers = summarize_providers(rows, ["context_window"]).withColumnRenamed(
        "avg_context_window", "context_window"
    )
    providers = materialize(providers.withColumn("endpoint", lit("providers/summary")))

    responses = [
        _join_listed_records(
            materialize(answer_model_listings(deduped, rows)),
            "kaggle_row_ids",
            rows,
            ROW_ID,
        ),
        _join_listed_records(
            repo_responses.filter("applied_limit IS NOT NULL"),
            "hf_repo_ids",
            repo_records,
            REPO_ID,
        ),
        skew_join(repo_rows, details, [REPO_KEY], [ROW_ID], "inner"),
        skew_join(
            providers,
            deduped.select("endpoint", "request_id"),
            ["endpoint"],
            ["pos"],
            "inner",
        ),
    ]
    records = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), responses)
    )
    metadata = deduped.join(repo_responses, "request_id", "left").select(
        "request_id", "n_requests", "status"
    )
    non_empty_responses = skew_join(records, metadata, ["request_id"], ["pos"], "inner")
    empty_responses = metadata.join(
        records.filter("pos = 1"), "request_id", "left_anti"
    )
    return non_empty_responses.unionByName(
        empty_responses, allowMissingColumns=True
    ).selectExpr(
        "request_id",
        "nvl(pos, 0) AS pos",
        "n_requests",
        "nvl(status, 200) AS status",
        ROW_ID,
        REPO_ID,
        "provider",
        "context_window",
        "n_rows",
    )


def _join_listed_records(
    responses: DataFrame, ids_col: str, records: DataFrame, join_key: str
) -> DataFrame:
    """Explode each response's ``ids_col`` and join it to ``records``, keeping the 1-based position as ``pos``."""
    ids = responses.select(
        "request_id", posexplode(ids_col).alias("pos", join_key)
    ).withColumn("pos", col("pos") + 1)
    return skew_join(ids, records, [join_key], ["request_id"], "inner")


def parameter_outcomes(requests: DataFrame) -> DataFrame:
    """Count listing requests by endpoint, numeric parameter and ``outcome``: absent, applied, capped or ignored."""

    def build_outcome(name: str, outcome: Column) -> Column:
        outcome = when(isnull(name), "absent").otherwise(outcome.otherwise("ignored"))
        return struct(
            lit(name).alias("parameter"),
            outcome.alias("outcome"),
            col(name).alias("sent"),
        )

    limit = parse_integer_column("row_limit")
    outcomes = [
        build_outcome(
            "row_limit", when(limit > MAX_LIMIT, "capped").when(limit > 0, "applied")
        )
    ]
    for bound in ("min_context_window", "max_context_window"):
        outcomes.append(
            build_outcome(
                bound, when(parse_integer_column(bound).isNotNull(), "applied")
            )
        )
    return (
        requests.select("endpoint", inline(array(*outcomes)))
        .filter(
            "endpoint = 'models' OR (endpoint = 'repos' AND parameter = 'row_limit')"
        )
        .groupBy("endpoint", "parameter", "outcome", "sent")
        .count()
        .groupBy("endpoint", "parameter", "outcome")
        .agg(
            F.sum("count").alias("n_requests"),
            max_by_weight("sent", "count").alias("usual_value"),
        )
    )
