"""Readers for legacy JSON files that contain a single object keyed by row id or repository id."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, posexplode, struct

from specloom.functions.hub_answers import fill_null_hits
from specloom.functions.strict_json import parse_strict
from specloom.schema import CANDIDATE_RECORD_SCHEMA, METRICS_SCHEMA, REPO_ID, to_ddl
from specloom.workspace import materialize


class ImportedFiles(NamedTuple):
    """Parsed entries, and the names of files that could not be parsed as a single JSON object."""

    entries: DataFrame
    unreadable: DataFrame


def read_candidates(files: DataFrame) -> ImportedFiles:
    """Parse candidate files into one record per file and key."""
    entries, unreadable = _read_entries(files, "candidates", CANDIDATE_RECORD_SCHEMA)
    records = entries.select("file_name", "entry_key", "value.*")
    return ImportedFiles(
        records.withColumn("candidates", fill_null_hits(col("candidates"))), unreadable
    )


def read_metrics_cache(files: DataFrame) -> ImportedFiles:
    """Parse metrics cache files and deduplicate the entries by repository id.

    Keeps the whole entry from the first file by name. ``n_files`` counts the files that contain the id.
    """
    entries, unreadable = _read_entries(
        files,
        "metrics",
        {name: dtype for name, dtype in METRICS_SCHEMA.items() if name != REPO_ID},
    )
    deduplicated = entries.groupBy(col("entry_key").alias(REPO_ID)).agg(
        F.min(struct("file_name", "value")).alias("first"), count("*").alias("n_files")
    )
    return ImportedFiles(
        deduplicated.select(REPO_ID, "first.value.*", "first.file_name", "n_files"),
        unreadable,
    )


def _read_entries(
    files: DataFrame, file_kind: str, entry_schema: Mapping[str, str]
) -> ImportedFiles:
    content = parse_strict(
        col("file_text"), f"map<string, struct<{to_ddl(entry_schema)}>>"
    )
    parsed = materialize(
        files.filter(col("file_kind") == file_kind).select(
            "file_name", content.alias("entries")
        )
    )
    exploded = parsed.select("file_name", posexplode("entries").alias("place", "entry"))
    last_per_key = exploded.groupBy(
        "file_name", col("entry.key").alias("entry_key")
    ).agg(max_by("entry.value", "place").alias("value"))
    return ImportedFiles(
        last_per_key, parsed.filter(isnull("entries")).select("file_name")
    )
