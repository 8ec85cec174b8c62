"""Fuzzy catalog search that tolerates typos, extra tokens and punctuation differences in model names.

Names and repository ids are compared by their features: word unigrams and bigrams. An id's relevance
is the percentage of the name's feature weight that it matches, with rare and early features weighted
highest. The relevance threshold is calibrated against the hub's own search results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    log1p,
    percentile,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from specloom.functions.matching import is_excluded
from specloom.functions.text import strip, words
from specloom.operators.edit_distance import best_matches, close_matches
from specloom.operators.frames import ensure_min_partitions, with_computed
from specloom.operators.ordering import collect_list_ordered, top_n_per_key
from specloom.operators.skew import prefilter_by_join_key, skew_join
from specloom.plans.candidates import (
    MODEL_KEY,
    NOTE_CLOSED,
    catalog_hit,
    hit_order,
    screen_hits,
    spread_to_rows,
)
from specloom.plans.linking import with_link
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import ROW_ID
from specloom.workspace import materialize

# Minimum relevance for a hit, as a percentage of the name's total feature weight.
LOWEST_THRESHOLD = 50
# The threshold is lowered until this fraction of queries matches at least one of their hub results.
TARGET_COVERAGE = 0.995
# A hit must reach this fraction of its query's top score, so weak matches don't dilute strong ones.
NEAR_BEST = 0.9

# Only spell-check words of 4+ letters. Digits must match exactly, and shorter words match almost anything in two edits.
CORRECTABLE_WORD = r"\A\p{L}{4,}\z"


def relevant_candidates(
    rows: DataFrame,
    catalog: DataFrame,
    hub_hits: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one candidate record per model row, with hits ranked by relevance and the linked ``hf_repo_id``."""
    documents = materialize(catalog.withColumn("features", _id_features()))
    doc_freqs = materialize(
        documents.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    models = materialize(
        _with_queries(rows.select(*MODEL_KEY).distinct(), doc_freqs, rules)
    )
    feature_weights = _weighted_features(
        models.select("query").dropna().distinct(), doc_freqs, documents.count()
    )
    probes = materialize(_build_probes(feature_weights))
    hashed_docs = with_computed(
        documents, hashes=transform("features", lambda feature: xxhash64(feature))
    )

    threshold = learn_threshold(
        _score_pairs(_returned_ids(rows, hub_hits, models), probes, hashed_docs)
    )
    scored = _search(probes, hashed_docs).filter(col("relevance") >= threshold)
    top_hits = top_n_per_key(
        scored, ["query"], [desc("relevance"), *hit_order()], rules.hit_limit
    )
    top_hits = top_hits.withColumn(
        "best", F.max("relevance").over(Window.partitionBy("query"))
    )
    hits = top_hits.filter(col("relevance") >= NEAR_BEST * col("best"))

    hits_by_query = hits.groupBy("query").agg(
        collect_list_ordered(catalog_hit(), "pos").alias("hits")
    )
    candidates = screen_hits(
        skew_join(models, hits_by_query, ["query"], spread_by=MODEL_KEY), rules
    ).drop("hits")
    linked = with_link(
        candidates.withColumn("note", when(isnull("query"), NOTE_CLOSED)), rules
    )
    return spread_to_rows(rows, materialize(linked))


def _build_probes(feature_weights: DataFrame) -> DataFrame:
    """Return each ``feature`` to look up per ``query``, with all the query's ``shares`` and its ``later`` probes."""
    query_window = Window.partitionBy("query")
    least_informative_first = query_window.orderBy(
        try_divide("share", "count"), "feature"
    )
    following = least_informative_first.rowsBetween(1, Window.unboundedFollowing)
    # Skip lookups for common, low-weight features whose combined weight cannot reach the threshold.
    return (
        feature_weights.filter("count > 0")
        .withColumn(
            "shares",
            collect_list(struct(xxhash64("feature").alias("hash"), "share")).over(
                query_window
            ),
        )
        .withColumn("reachable", F.sum("share").over(least_informative_first))
        .filter(F.round("reachable", 6) >= LOWEST_THRESHOLD)
        .select(
            "query",
            "feature",
            "shares",
            collect_list(xxhash64("feature")).over(following).alias("later"),
        )
    )


def _with_relevance(pairs: DataFrame) -> DataFrame:
    matched_features = F.filter(
        "shares", lambda item: array_contains("hashes", item["hash"])
    )
    score = aggregate(
        matched_features["share"], lit(0.0), lambda acc, share: acc + share
    )
    return with_computed(pairs, relevance=F.round(score, 6)).filter(
        col("relevance") >= LOWEST_THRESHOLD
    )


def _search(probes: DataFrame, documents: DataFrame) -> DataFrame:
    """Match each ``query`` to every catalog row that meets the minimum ``relevance``.

    Each posting carries all feature hashes of its id, so a pair is scored in the join stage and kept only for its
    last matching probe. No deduplication is needed, and pairs can be filtered before they are shuffled.
    Most features appear in no query, so their postings are filtered out before the join.
    """
    postings = prefilter_by_join_key(
        documents.withColumn("feature", explode("features")), probes, "feature"
    )
    pairs = skew_join(postings, probes.hint("merge"), ["feature"], ["id"], "inner")
    scored = _with_relevance(pairs.filter(~arrays_overlap("hashes", "later")))
    return scored.select(
        "query", "relevance", *documents.drop("features", "hashes").columns
    )


def _score_pairs(
    pairs: DataFrame, probes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Score the given ``query, id_hash`` pairs and keep those that meet the minimum ``relevance``."""
    features = documents.select(xxhash64("id").alias("id_hash"), "hashes")
    pairs_with_features = skew_join(
        materialize(pairs), features, ["id_hash"], ["query"], "inner"
    )
    queries = probes.filter("size(later) = 0").select("query", "shares")
    return _with_relevance(
        skew_join(pairs_with_features, queries, ["query"], ["id_hash"], "inner")
    )


def learn_threshold(scored_hub_hits: DataFrame) -> int:
    """Return the highest threshold at which nearly every query still matches one of its hub results."""
    max_scores = scored_hub_hits.groupBy("query").agg(
        floor(F.max("relevance")).alias("relevance")
    )
    threshold = max_scores.agg(
        floor(percentile("relevance", 1 - TARGET_COVERAGE))
    ).first()[0]
    return max(threshold or 0, LOWEST_THRESHOLD)


def _features(tokens: Column) -> Column:
    """Extract unigrams and bigrams, each with its start position as ``place``."""

    def build_ngrams(token: Column, index: Column) -> Column:
        bigram = concat_ws(" ", token, get(tokens, index + 1))
        return array(
            *[
                struct(feature.alias("feature"), index.alias("place"))
                for feature in (token, bigram)
            ]
        )

    return flatten(transform(tokens, build_ngrams))


def _id_features() -> Column:
    """Extract an id's features, both as written and with camel case such as ``CodeLlama`` split into words."""
    split_camel_case = regexp_replace("id", r"(?<=\p{Ll})(?=\p{Lu})", " ")
    tokenizations = transform(array_distinct(array("id", split_camel_case)), words)
    return array_distinct(
        flatten(transform(tokenizations, lambda tokens: _features(tokens)["feature"]))
    )


def _with_queries(
    models: DataFrame, doc_freqs: DataFrame, rules: MatchRules
) -> DataFrame:
    """Add ``query``: the tokenized name, with out-of-vocabulary words corrected to the closest catalog word."""
    name_tokens = posexplode_outer(words("model_name")).alias("place", "text")
    tokens = materialize(models.select("*", name_tokens))
    vocabulary = doc_freqs.toDF("text", "weight")
    unknown_tokens = (
        tokens.groupBy("text")
        .agg(count("*").alias("weight"))
        .join(vocabulary, "text", "left_anti")
    )
    probes, targets = (
        ensure_min_partitions(
            df.filter(col("text").rlike(CORRECTABLE_WORD))
        ).withColumn("block", lit(""))
        for df in (materialize(unknown_tokens), vocabulary)
    )
    matches = close_matches(probes, targets, few_probes=True)
    corrections = best_matches(matches).selectExpr("probe.text", "target.text AS meant")
    corrected = skew_join(tokens, corrections, ["text"], spread_by=MODEL_KEY)
    query = array_join(collect_list_ordered(coalesce("meant", "text"), "place"), " ")
    return corrected.groupBy(*MODEL_KEY).agg(
        when(~is_excluded("provider", rules), query).alias("query")
    )


def _returned_ids(rows: DataFrame, hub_hits: DataFrame, models: DataFrame) -> DataFrame:
    """Return the distinct ``query, id_hash`` pairs from the hub's search results for each query's rows."""
    hashed = hub_hits.select(
        ROW_ID,
        transform("hits.id", lambda repo: xxhash64(strip(repo))).alias("id_hashes"),
    )
    rows_with_hits = spread_to_rows(rows, models).join(hashed, ROW_ID)
    return (
        rows_with_hits.select("query", explode("id_hashes").alias("id_hash"))
        .dropna()
        .distinct()
    )


def _weighted_features(
    queries: DataFrame, doc_freqs: DataFrame, n_documents: int
) -> DataFrame:
    """Compute each query feature's document frequency (``count``) and percentage of the query weight (``share``)."""
    features = with_computed(queries, words=split("query", " ")).select(
        "query", inline(_features(col("words")))
    )
    features = materialize(
        features.groupBy("query", "feature").agg(F.min("place").alias("place"))
    )
    feature_counts = skew_join(
        features, doc_freqs, ["feature"], spread_by=["query"]
    ).fillna(0, ["count"])
    # Keep unseen unigrams, which lower every id's score. Unseen bigrams add no information beyond their words.
    informative = feature_counts.filter(
        (col("count") > 0) | ~col("feature").contains(" ")
    )
    weight = log1p((n_documents + 1) / (col("count") + 1)) * F.pow(0.5, "place")
    return informative.withColumn(
        "share", 100 * weight / F.sum(weight).over(Window.partitionBy("query"))
    )
