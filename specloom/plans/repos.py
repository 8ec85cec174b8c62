"""Aggregate model rows into the repository-level table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from specloom.functions.aggregates import first_non_null
from specloom.functions.numbers import finite_or_null
from specloom.operators.frames import drop_blank_keys
from specloom.operators.grouping import Mode, Quantile, rollup_by_key
from specloom.schema import MEDIAN_MEASURES, REPO_ID, REPO_LEVEL_SCHEMA, ROW_ID

ROW_COUNT = "n_kaggle_rows"


def roll_up(
    rows: DataFrame, columns: Iterable[str] = tuple(REPO_LEVEL_SCHEMA)
) -> DataFrame:
    """Aggregate by trimmed, non-blank repository id: most frequent provider, first status, maxima and exact medians.

    Medians are expensive, so request only the ``columns`` you need. Columns missing from ``rows`` are skipped.
    """
    available = {*rows.columns, ROW_COUNT} - {REPO_ID}
    aggregations = {name: _aggregate_for(name) for name in columns if name in available}
    return rollup_by_key(drop_blank_keys(rows, REPO_ID), [REPO_ID], aggregations)


def _aggregate_for(name: str) -> Column | Quantile | Mode:
    if name in MEDIAN_MEASURES:
        return Quantile(name)
    if name == "provider":
        return Mode(name)
    if name == "hf_status":
        return first_non_null(name, ROW_ID)
    if name == ROW_COUNT:
        return count("*")
    return F.max(name)


def roll_up_approximately(rows: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute row counts and approximate medians per repository in one pass, with bounded memory per group."""
    accuracy = int(1 / rank_error)
    medians = [
        percentile_approx(finite_or_null(name), 0.5, accuracy)
        .cast("double")
        .alias(name)
        for name in MEDIAN_MEASURES
    ]
    return (
        drop_blank_keys(rows, REPO_ID)
        .groupBy(REPO_ID)
        .agg(count("*").alias(ROW_COUNT), *medians)
    )
