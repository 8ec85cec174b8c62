"""Predictive models trained with Spark ML. Every row is scored; one in five is held out from training."""

from collections.abc import Mapping

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    contains,
    count,
    exp,
    isnotnull,
    isnull,
    length,
    lit,
    ln,
    log1p,
    lower,
    posexplode,
    size,
    stddev_pop,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from specloom.functions.aggregates import varies
from specloom.functions.matching import get_namespace_prefixes
from specloom.functions.numbers import finite_or_null
from specloom.functions.text import extract_namespace, strip, words
from specloom.operators.frames import (
    complete_cases,
    drop_blank_keys,
    non_finite_to_null,
    with_computed,
)
from specloom.plans.repos import roll_up
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import MEASURES, PERFORMANCE_MEASURES, REPO_ID, ROW_ID
from specloom.workspace import materialize

HOLD_OUT_EVERY = 5

# Training fails if the model has not converged within this many iterations.
MAX_ITERATIONS = 500

# Measures that span orders of magnitude and are log-transformed before fitting a linear model.
SKEWED_MEASURES = (
    "context_window",
    "speed_tokens_per_sec",
    "latency_sec",
    "price_per_million_tokens",
    "training_dataset_size",
    "energy_efficiency",
)
# Expected predictors of downloads. Downloads are noisy, so the other measures are regularized more strongly.
POPULARITY_MEASURES = ("context_window", "benchmark_mmlu", "open_source")


def is_held_out(row_id_col: str) -> Column:
    """Return whether a row is in the holdout set used for model evaluation."""
    return (col(row_id_col) % HOLD_OUT_EVERY == 0).alias("is_held_out")


def download_predictions(linked: DataFrame) -> DataFrame:
    """Return each repository's ``log_downloads`` and the value ``predicted`` from its aggregated measures."""
    first_row_ids = (
        drop_blank_keys(linked, REPO_ID)
        .groupBy(REPO_ID)
        .agg(F.min(ROW_ID).alias("first_row_id"))
    )
    repos = materialize(
        roll_up(linked, [*MEASURES, "hf_downloads"]).join(first_row_ids, REPO_ID)
    )
    valid_repos = complete_cases(repos, [*PERFORMANCE_MEASURES, "open_source"])
    valid_repos = valid_repos.filter("context_window > 0 AND hf_downloads >= 0")
    examples = valid_repos.select(
        REPO_ID,
        is_held_out("first_row_id"),
        log1p("hf_downloads").alias("label"),
        *MEASURES,
    )
    priors = {name: 1.0 if name in POPULARITY_MEASURES else 0.05 for name in MEASURES}
    predictions = _with_ridge_predictions(
        examples, LinearRegression(solver="normal", standardization=False), priors
    )
    return predictions.select(
        REPO_ID, "is_held_out", col("label").alias("log_downloads"), "predicted"
    )


def impute_score(rows: DataFrame) -> DataFrame:
    """Predict each row's MMLU score from its other measures and impute missing scores with the prediction."""
    feature_cols = [name for name in MEASURES if name != "benchmark_mmlu"]
    examples = rows.select(
        ROW_ID,
        is_held_out(ROW_ID),
        finite_or_null("benchmark_mmlu").alias("label"),
        *feature_cols,
    )
    # This estimator fits in a single pass, whereas LinearRegression takes a second pass for its training summary.
    estimator = GeneralizedLinearRegression()
    # The arena rating is the strongest predictor, so rows without it get separate coefficients.
    return _with_ridge_predictions(
        examples,
        estimator,
        dict.fromkeys(feature_cols, 1.0),
        switch="benchmark_chatbot_arena",
    ).select(
        ROW_ID,
        "is_held_out",
        isnull("label").alias("was_missing"),
        "predicted",
        coalesce("label", "predicted").alias("filled_mmlu"),
    )


def _with_ridge_predictions(
    examples: DataFrame,
    estimator: LinearRegression | GeneralizedLinearRegression,
    priors: Mapping[str, float],
    switch: str | None = None,
) -> DataFrame:
    """Fit a ridge regression of ``label`` on the nullable measures in ``priors`` and add a ``predicted`` column.

    A smaller prior regularizes a measure more strongly, unless the estimator re-standardizes the
    features. If ``switch`` names a measure, rows where it is null get separate coefficients.
    """
    train_filter = "NOT is_held_out AND label IS NOT NULL"
    log_transforms = {name: ln(name) for name in SKEWED_MEASURES if name in priors}
    examples = non_finite_to_null(examples).withColumns(log_transforms)
    label_stats = [count("*"), avg("label"), when(varies("label"), stddev_pop("label"))]
    feature_stats = [array(*map(agg_func, priors)) for agg_func in (avg, stddev_pop)]
    stats = examples.filter(train_filter).agg(*label_stats, *feature_stats).first()
    n_rows, label_mean, label_stddev, means, stddevs = stats
    if not (label_stddev and any(stddevs)):
        return examples.withColumn("predicted", lit(label_mean).cast("double"))

    # Impute missing values with the mean, and clip z-scores to limit the effect of outliers on predictions.
    scaled_features = {
        f"{name}_score": F.expr(
            f"least(greatest(coalesce(({name} - {mean}D) / {stddev}D, 0), -4), 4) * {prior}D"
        )
        for (name, prior), mean, stddev in zip(
            priors.items(), means, stddevs, strict=True
        )
        if stddev
    }
    features = array(*scaled_features)
    if switch:
        interaction_terms = when(isnull(switch), array_append(features, 1.0))
        features = concat(
            features,
            interaction_terms.otherwise(lit([0.0] * (len(scaled_features) + 1))),
        )
    scaled = examples.withColumns(scaled_features).withColumn("features", features)

    # The L2 penalty has the weight of two rows, so it stabilizes small datasets and is negligible on large ones.
    ridge = estimator.setRegParam(2 * label_stddev / n_rows)
    return scaled.withColumn(
        "predicted", _fit_linear_term(ridge, scaled.filter(train_filter))
    )


def _fit_linear_term(estimator: Predictor, training_data: DataFrame) -> Column:
    """Fit on the array column ``features`` and return the linear predictor as an expression, avoiding a scoring UDF."""
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector(col("features")))
    )
    if (
        isinstance(estimator, LogisticRegression)
        and model.summary.totalIterations >= estimator.getMaxIter()
    ):
        raise RuntimeError(
            f"The logistic regression did not converge in {estimator.getMaxIter()} iterations"
        )
    terms = zip_with(
        "features",
        lit(model.coefficients.toArray().tolist()),
        lambda value, weight: value * weight,
    )
    return aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)


def link_features(
    rows: DataFrame, hits: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Build the match classifier's ``features`` for each distinct pair of model row and hit id."""
    rows_with_hits = with_computed(
        rows.join(hits, ROW_ID),
        most=array_max("hits.downloads"),
        name_words=words("model_name"),
        provider_words=words("provider"),
        prefixes=transform(get_namespace_prefixes("provider", rules), lower),
    )
    exploded_hits = rows_with_hits.select("*", posexplode("hits").alias("place", "hit"))
    pairs = with_computed(exploded_hits, hf_repo_id=strip("hit.id")).filter(
        col(REPO_ID) != ""
    )
    pairs = pairs.withColumn("id_text", lower(REPO_ID)).withColumn(
        "owner", extract_namespace("id_text")
    )

    def compute_word_match_ratio(words_col: str, text_col: str) -> Column:
        return try_divide(
            size(F.filter(words_col, lambda word: contains(text_col, word))),
            size(words_col),
        )

    dash = lit("-")
    feature_exprs = {
        "in_own_namespace": array_contains("prefixes", concat("owner", lit("/"))),
        "provider_in_owner": compute_word_match_ratio("provider_words", "owner"),
        "provider_is_blank": size("provider_words") == 0,
        "name_words_in_id": compute_word_match_ratio("name_words", "id_text"),
        "whole_name_in_id": contains(
            concat("id_text", dash), concat(array_join("name_words", "-"), dash)
        ),
        "name_is_blank": size("name_words") == 0,
        # Copies tend to be published as <copier>/<owner>_<name>.
        "looks_like_copy": contains("id_text", lit("_")),
        "log_id_length": ln(length("id_text")),
        "download_share": try_divide(log1p("hit.downloads"), log1p("most")),
        "earliness": 1 / (col("place") + 1),
    }
    numeric_features = pairs.select(
        ROW_ID,
        REPO_ID,
        *[expr.cast("double").alias(name) for name, expr in feature_exprs.items()],
    )
    features = array(*[zeroifnull(F.max(name)) for name in feature_exprs])
    return numeric_features.groupBy(ROW_ID, REPO_ID).agg(features.alias("features"))


def link_scores(
    rows: DataFrame,
    hits: DataFrame,
    reviews: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each hit's match probability using logistic regression trained on manual review labels."""
    pairs = materialize(link_features(rows, hits, rules))
    labels = reviews.filter(~is_held_out(ROW_ID) & isnotnull("is_match")).select(
        ROW_ID,
        strip(REPO_ID).alias(REPO_ID),
        col("is_match").cast("double").alias("label"),
    )
    examples = materialize(
        labels.groupBy(*labels.columns).count().join(pairs, [ROW_ID, REPO_ID])
    )
    n_labels, n_matches = examples.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
    ).first()

    if n_matches in (0, n_labels):
        score = lit((n_matches + 1) / (n_labels + 2))
    else:
        estimator = LogisticRegression(
            weightCol="count", regParam=1 / n_labels, maxIter=MAX_ITERATIONS, tol=1e-6
        )
        score = 1 / (1 + exp(-_fit_linear_term(estimator, examples)))
    return pairs.select(ROW_ID, REPO_ID, is_held_out(ROW_ID), score.alias("score"))
