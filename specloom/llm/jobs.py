"""Job entry points that each run one operator, with production settings, on the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, lpad

from specloom.llm.decontamination import find_contamination
from specloom.llm.embeddings import cluster_embeddings
from specloom.llm.language import fit_language_model, identify_languages
from specloom.llm.licenses import scan_licenses, load_standard_templates
from specloom.llm.packing import PACKING_TOKENIZER, packing_manifest
from specloom.llm.quality import importance_resample, target_from_labels
from specloom.llm.repeats import find_repeats
from specloom.llm.simhash import simhash_groups
from specloom.llm.token_counts import UnigramModel, count_tokens
from specloom.llm.urls import ALLOW, BLOCK, filter_urls, build_rule_table
from specloom.operators.frames import ensure_min_partitions
from specloom.sources.tables import read_table_with_inferred_schema

COUNTING_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_table_with_inferred_schema(spark, data_dir, "benchmark"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by matching standard license notices."""
    return scan_licenses(
        read_table_with_inferred_schema(spark, data_dir, "documents"),
        load_standard_templates(spark),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near duplicates."""
    groups = simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into 4,096-token sequences and list each piece with a checksum of its token ids."""
    return packing_manifest(_read_documents(spark, data_dir), tokenizer_path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rule matching its URL or an alias."""
    return filter_urls(
        read_table_with_inferred_schema(spark, data_dir, "pages"),
        build_rule_table(spark, URL_RULES),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95 and keep the first of each cluster."""
    return cluster_embeddings(
        read_table_with_inferred_schema(spark, data_dir, "embeddings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by dropping all repeated 200-byte substrings, with a digest of the rest."""
    return find_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str = COUNTING_VOCABULARY
) -> DataFrame:
    """Count words and tokens per document, tokenizing with a unigram model built from a SentencePiece vocabulary."""
    return count_tokens(
        _read_documents(spark, data_dir),
        UnigramModel.from_sentencepiece(vocabulary_path),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents similar to those labelled good. A threshold fitted on the labels sets the sample size."""
    docs = _read_documents(spark, data_dir)
    return importance_resample(
        docs,
        *target_from_labels(
            docs, read_table_with_inferred_schema(spark, data_dir, "labels")
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table_with_inferred_schema(spark, data_dir, "documents")
    )
