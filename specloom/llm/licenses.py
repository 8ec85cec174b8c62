"""License scanning with MinHash LSH over sliding windows, using only native Spark expressions.

Templates range from three words to several pages, and a short template has low similarity to a long window. Each
template therefore gets a *scale*, a power of two at least 1.25 times its length, and is matched against windows of
twice that size with 50% overlap. Every occurrence then fits entirely in some window, which gives a lower bound on
their Jaccard similarity. The number of bands is derived from that bound. Shingles that appear in no template cannot
contribute to containment, so they are filtered out of the windows. This can only increase the similarity, and it
avoids computing a signature for nearly all windows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from specloom.llm.corpus import to_keyed_texts, save, broadcast_or_salted_join
from specloom.llm.license_texts import STANDARD_NOTICES
from specloom.operators.frames import create_small_dataframe, with_computed
from specloom.operators.skew import skew_join

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-4
ROWS_PER_BAND = 2

_INSERTION_SLACK_FACTOR = 1.25


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the notices of common licenses as ``license, family, text`` rows."""
    return create_small_dataframe(
        spark, STANDARD_NOTICES, "license string, family string, text string"
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's ``doc_id``, best-matching ``license`` with its ``containment``, and all ``licenses``.

    A template matches if a single window contains at least ``min_containment`` of its distinct word shingles,
    ignoring case and punctuation. LSH misses such a window with probability at most ``miss_rate``, and every
    candidate is verified exactly. Versions of a license have nearly identical text, so only the best matches within
    a ``family`` are listed. Tied matches are all listed, and the first by name is reported as ``license``.

    Unmatched documents, including null and empty texts, get nulls and an empty list. Templates with a null license
    or fewer than ``shingle_words`` words are ignored. A null family defaults to the license name.
    """
    template_index = save(_build_template_index(templates, shingle_words), "templates")
    # In the worst case, all remaining positions in a window contain shingles from other templates.
    min_shared = ceil(size("wanted") * min_containment - 1e-9)
    similarity = min_shared / (2 * col("scale") + size("wanted") - min_shared)
    row_bytes = size("wanted") * 32 + octet_length(concat("license", "family"))
    min_similarity, n_templates, n_bytes = template_index.agg(
        F.min(similarity), count("*"), F.sum(row_bytes)
    ).first()
    n_bands = compute_num_bands(min_similarity or 0.5, miss_rate)
    n_bytes = n_bytes or 0

    vocabulary = template_index.select(
        "scale", explode("wanted").alias("shingle"), min_shared.alias("needed")
    )
    vocabulary = vocabulary.groupBy("shingle", "scale").agg(
        F.min("needed").alias("needed")
    )
    shingles = _explode_shingles(to_keyed_texts(docs), shingle_words)
    windows = save(
        _build_windows(
            broadcast_or_salted_join(
                shingles, vocabulary, n_bytes, ["shingle"], ["doc"], "inner"
            )
        ),
        "windows",
    )

    # Deduplicate windows so that a notice shared by many documents is looked up and verified only once.
    distinct_windows = save(windows.select("scale", "held").distinct(), "contents")
    template_bands = template_index.select(
        "template", _explode_bands("wanted", n_bands)
    )
    window_bands = distinct_windows.select(
        "scale", "held", _explode_bands("held", n_bands)
    )
    band_matches = broadcast_or_salted_join(
        window_bands,
        template_bands,
        32 * n_bands * n_templates,
        ["band"],
        ["held"],
        "inner",
    )
    candidates = band_matches.select("held", "template").distinct()
    verified = broadcast_or_salted_join(
        candidates, template_index, n_bytes, ["template"], ["held"], "inner"
    )
    n_shared = size(array_intersect("held", "wanted"))
    verified = verified.filter(n_shared >= min_shared).withColumn(
        "containment", n_shared / size("wanted")
    )
    matches = skew_join(
        windows,
        verified.drop("wanted", "template"),
        ["scale", "held"],
        ["doc"],
        "inner",
    )
    return _aggregate_by_document(docs, matches)


def compute_num_bands(
    similarity: float, miss_rate: float, rows_per_band: int = ROWS_PER_BAND
) -> int:
    """Return the LSH band count that limits the false negative rate to ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per ``position`` and hashed ``shingle``, preserving the other columns."""
    # Padding both ends with a space guarantees that the first and last elements of the split are empty.
    padded = lower(concat(lit(" "), "text", lit(" ")))
    tokenized = with_computed(texts, words=split(padded, r"[^\p{L}\p{N}]+")).drop(
        "text"
    )
    tokenized = tokenized.filter(size("words") >= shingle_words + 2)
    exploded = tokenized.withColumn(
        "position", explode(sequence(lit(1), size("words") - shingle_words - 1))
    )
    shingle = xxhash64(
        *(get("words", col("position") + offset) for offset in range(shingle_words))
    )
    return exploded.withColumn("shingle", shingle).drop("words")


def _build_template_index(templates: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per ``template`` with its ``license``, ``family``, shingle set (``wanted``) and ``scale``."""
    keyed_templates = templates.dropna(subset="license").selectExpr(
        "xxhash64(license, family, text) AS template",
        "license",
        "nvl(family, license) AS family",
        "text",
    )
    scale = F.pow(2, ceil(log2(_INSERTION_SLACK_FACTOR * F.max("position")))).cast(
        "int"
    )
    by_template = _explode_shingles(keyed_templates, shingle_words).groupBy(
        "template", "license", "family"
    )
    return by_template.agg(collect_set("shingle").alias("wanted"), scale.alias("scale"))


def _build_windows(shingles: DataFrame) -> DataFrame:
    """Return ``doc``, ``scale`` and sorted shingles (``held``) for windows with enough shingles to match a template."""
    exploded = shingles.selectExpr(
        "*", "explode(array(position div scale, position div scale + 1)) AS window"
    )
    windows = exploded.groupBy("doc", "scale", "window").agg(
        sort_array(collect_set("shingle")).alias("held"),
        F.min("needed").alias("needed"),
    )
    return windows.filter("size(held) >= needed").select("doc", "scale", "held")


def _explode_bands(shingles_col: str, n_bands: int) -> Column:
    """Explode into one row per LSH ``band``, a hash of the band number, the scale and the band's MinHash values."""

    def minhash(band: Column, row: int) -> Column:
        return array_min(
            transform(shingles_col, lambda shingle: xxhash64(band, lit(row), shingle))
        )

    def hash_band(band: Column) -> Column:
        return xxhash64(
            band, "scale", *(minhash(band, row) for row in range(ROWS_PER_BAND))
        )

    return explode(transform(sequence(lit(1), lit(n_bands)), hash_band)).alias("band")


def _aggregate_by_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    best_matches = matches.groupBy("doc", "family", "license").agg(
        F.max("containment").alias("containment")
    )
    ranked = expr(
        "sort_array(collect_list(struct(-containment, license, containment, family))) AS found"
    )
    best_per_family = "filter(found, own -> NOT exists(found, x -> x.family = own.family AND x.containment > own.containment))"
    doc_matches = (
        to_keyed_texts(docs)
        .select("doc")
        .join(best_matches.groupBy("doc").agg(ranked), "doc", "left")
    )
    return doc_matches.selectExpr(
        "doc.doc_id",
        "found[0].license AS license",
        "found[0].containment AS containment",
        f"nvl(array_distinct({best_per_family}.license), array()) AS licenses",
    )
