"""An exact "text contains every term" join, implemented as an equi-join on n-grams.

A text that contains a term also contains every n-gram of that term. Each query is therefore indexed by one
n-gram, its anchor, which acts as a blocking key: the query is checked only against texts containing it. The
anchor is the n-gram shared with the fewest other queries, which limits candidates per text as both sides grow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    forall,
    length,
    lit,
    lower,
    min_by,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from specloom.operators.frames import with_computed
from specloom.operators.skew import HotKeys, skew_join, max_broadcast_bytes, total_bytes
from specloom.workspace import materialize

# Frequency penalty by n-gram width, in UTF-8 bytes. Each term uses the first width that fits its length. Short
# n-grams are penalized because they match more texts by chance, and each width in use adds a pass over the texts.
NGRAM_PENALTIES = {8: 1, 4: 4, 2: 1_000, 1: 100_000}


def match_all_terms(
    queries: DataFrame, documents: DataFrame, text_col: str
) -> DataFrame:
    """Join each distinct ``terms`` in ``queries`` to the documents whose lowercased ``text_col`` contains every term.

    ``terms`` must come from ``normalize_query_terms``; a null or empty value matches nothing. Returns ``terms``
    and the document columns.
    """
    anchors = materialize(
        _choose_anchors(queries.select("terms").filter("terms != ''").distinct())
    )
    sizes = dict(anchors.groupBy(length("_piece")).agg(total_bytes(anchors)).collect())

    # Short anchors are rare, so they can usually be broadcast even when the long ones cannot.
    max_bytes = max_broadcast_bytes(queries.sparkSession)
    broadcast_widths = [
        w
        for w in sizes
        if sum(size for size in sizes.values() if size <= sizes[w]) <= max_bytes
    ]
    shuffle_widths = [w for w in sizes if w not in broadcast_widths]

    texts = with_computed(documents, _text=lower(text_col).cast("binary"))
    is_broadcastable = length("_piece").isin(broadcast_widths)
    pairs = _pair_by_broadcast(
        texts, anchors.filter(is_broadcastable), broadcast_widths
    )
    if shuffle_widths:
        pairs = pairs.unionByName(
            _pair_by_shuffle(texts, anchors.filter(~is_broadcastable), shuffle_widths)
        )

    has_all_terms = forall(
        split("terms", " "), lambda term: col("_text").cast("string").contains(term)
    )
    return (
        with_computed(pairs, _is_match=has_all_terms)
        .filter("_is_match")
        .select("terms", *documents.columns)
    )


def _pair_by_broadcast(
    texts: DataFrame, anchors: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Pair each text with the queries whose anchor it contains. ``anchors`` must be small enough to broadcast."""
    is_first_occurrence = "NOT contains(substr(_text, 1, _start + _width - 2), _piece)"
    pairs = _text_ngrams(texts, widths).join(broadcast(anchors), "_piece")
    return (
        with_computed(pairs, _is_new=expr(is_first_occurrence))
        .filter("_is_new")
        .select("terms", *texts.columns)
    )


def _pair_by_shuffle(
    texts: DataFrame, anchors: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Pair each text with the queries whose anchor it contains, using a shuffle join for any number of anchors.

    The n-grams are shuffled with only the text's hash, and the full text is joined back afterwards.
    """
    hashed = with_computed(texts, _text_hash=xxhash64("_text"))
    hot_keys = HotKeys.of(
        hashed, ["_piece"], expand=lambda sample: _text_ngrams(sample, widths)
    )
    pairs = skew_join(
        _text_ngrams(hashed, widths),
        anchors.hint("merge"),
        ["_piece"],
        ["_text_hash"],
        "inner",
        hot_keys,
    )
    # Queries are keyed by their rarest n-gram, so each text has few candidates. The pairs are never materialized.
    return (
        pairs.select("terms", "_text_hash")
        .distinct()
        .join(hashed, "_text_hash")
        .select("terms", *texts.columns)
    )


def _choose_anchors(queries: DataFrame) -> DataFrame:
    terms = materialize(queries).withColumn(
        "_text", explode(split("terms", " ").cast("array<binary>"))
    )
    width_cases = [
        when(
            length("_text") >= width,
            expr(f"struct({width} AS _width, {penalty} AS penalty)"),
        )
        for width, penalty in NGRAM_PENALTIES.items()
    ]
    ngrams = _explode_ngrams(
        terms.withColumn("cut", coalesce(*width_cases)).select(
            "terms", "_text", "cut.*"
        )
    )
    ngrams_with_counts = skew_join(
        ngrams, ngrams.groupBy("_piece").count(), ["_piece"], spread_by=["terms"]
    )
    anchor_cost = struct(col("count") * col("penalty"), "penalty", "_piece")
    return ngrams_with_counts.groupBy("terms").agg(
        min_by("_piece", anchor_cost).alias("_piece")
    )


def _text_ngrams(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    return _explode_ngrams(
        documents.withColumn("_width", explode(lit(list(widths)).cast("array<int>")))
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``_text`` into one row per n-gram (``_piece``) of length ``_width``, with its position (``_start``)."""
    last_start = length("_text") - col("_width") + 1
    starts = df.filter(last_start >= 1).withColumn(
        "_start", explode(sequence(lit(1), last_start))
    )
    return starts.withColumn("_piece", substr("_text", "_start", "_width"))
