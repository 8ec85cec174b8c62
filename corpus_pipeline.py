"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the columns of ``docs``, including any extra columns.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from specloom.llm.corpus import save
from specloom.llm.decontamination import drop_contaminated
from specloom.llm.packing import packing_manifest
from specloom.llm.quality import keep_resampled, target_from_labels
from specloom.llm.repeats import remove_repeats
from specloom.llm.simhash import drop_near_duplicates
from specloom.sources.tables import read_table_with_inferred_schema


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by similarity to those labelled good. Null and blank texts are dropped."""
    return keep_resampled(
        docs,
        *target_from_labels(
            docs, read_table_with_inferred_schema(spark, sf_dir, "labels")
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and recompute ``n_chars``. Documents left empty are dropped."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a sequence. A null or empty text counts as one token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to shared storage and read back for the next stage."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
