"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from specloom.llm.arrays import find_runs
from specloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_chunks,
    count_features,
    to_list_array,
    map_batches,
    rebatch_by_key,
)
from specloom.llm.characters import (
    IDEOGRAPH,
    to_code_points,
    classify_code_points,
    to_lower_case,
)
from specloom.llm.corpus import to_keyed_texts, save
from specloom.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from specloom.operators.frames import create_small_dataframe

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4
SAMPLE_SIZE = 8000
MAX_LANGUAGES = 256

_ROWS_PER_SHARD = 2000
_CALIBRATION_FRACTION = 0.2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``rows`` maps each feature to its row in ``weights``; row 0 is all zeros."""

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the temperature-scaled logit of each language for a TF-IDF vector."""
        return (values @ self.weights[self.rows[features]]).astype(
            np.float64
        ) / self.temperature

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(*compute_tf_idf(text, self.idf)))
        return self.languages[probabilities.argmax()], probabilities.max()


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a classifier on the ``text, lang`` rows with a non-null language and at least one letter.

    Document frequencies are computed over all such rows. The weights are fitted on a hash-based sample of up to
    roughly ``sample_size`` distinct texts, with an equal quota per language. Shards of the sample are fitted in
    parallel and their weights averaged. A fifth of the sample is held out to calibrate the temperature.
    """
    spark = labelled.sparkSession
    texts = labelled.selectExpr("make_valid_utf8(text) AS text", "string(lang) AS lang")
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = sorted(
        texts.groupBy("lang")
        .agg(count_distinct(xxhash64("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    doc_frequencies = count_features(
        texts, _iter_distinct_features, 2**FEATURE_BITS + 1
    )
    idf = (np.log((doc_frequencies[-1] + 1) / (doc_frequencies[:-1] + 1)) + 1).astype(
        np.float32
    )
    fractions = [
        (lang, label, sample_size / len(lang_counts) / count)
        for label, (lang, count) in enumerate(lang_counts)
    ]
    sample = _sample_by_language(
        texts,
        create_small_dataframe(
            spark, fractions, "lang string, label int, share double"
        ),
        idf,
    )

    # A language with very few texts needs all of them for training.
    calibration_labels = [
        label
        for label, (_, count) in enumerate(lang_counts)
        if count * _CALIBRATION_FRACTION >= 2
    ]
    is_held_out = (pmod("position", lit(100)) < 100 * _CALIBRATION_FRACTION) & col(
        "label"
    ).isin(calibration_labels)
    languages = [lang for lang, _ in lang_counts]
    model = LanguageModel(
        languages,
        idf,
        *_fit_weights(sample.filter(~is_held_out), len(languages), optimizer),
    )
    broadcast_model = spark.sparkContext.broadcast(model)
    scored = map_batches(
        sample.filter(is_held_out),
        _logits,
        "label int, logits array<double>",
        broadcast_model,
    )
    scored = sorted(scored.collect())
    temperature = fit_temperature(
        np.array([row.logits for row in scored]),
        np.array([row.label for row in scored]),
    )
    return replace(model, temperature=temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each document's full text, returning ``doc_id``, ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    texts = to_keyed_texts(docs).select("doc.doc_id", "text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts,
        _predict,
        "doc_id bigint, lang_pred string, score double",
        broadcast_model,
    )


def ngram_counts(
    text: str, block_size: int = CHUNK_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts. Separators between words collapse to one space."""
    if len(text) > block_size:
        counts = sum(
            np.bincount(features, minlength=2**FEATURE_BITS)
            for features in _iter_ngrams(text, block_size)
        )
        return np.flatnonzero(counts), counts[counts > 0]
    features = np.sort(np.concatenate([*_iter_ngrams(text, block_size)]))
    run_starts, counts = find_runs(features)
    return features[run_starts].astype(np.intp), counts


def compute_tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalized TF-IDF values, using sublinear term frequency."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _iter_ngrams(text: str, block_size: int) -> Iterator[np.ndarray]:
    """Yield the hashed n-grams that end in each block of characters."""
    # A space is only kept before a letter. The trailing "a" is a lookahead sentinel and is never part of an n-gram.
    padded = f" {text} a"
    symbols = np.empty(0, np.uint32)
    for start in range(0, len(padded) - 1, block_size):
        code_points = to_code_points(padded[start : start + block_size + 1])
        is_letter = classify_code_points(code_points) >= IDEOGRAPH
        new_symbols = np.where(is_letter, to_lower_case(code_points), ord(" "))[:-1][
            is_letter[:-1] | is_letter[1:]
        ]
        overlap = symbols[1 - MAX_NGRAM_LENGTH :]
        symbols = np.concatenate([overlap, new_symbols])
        hashes = [symbols * _HASH_MULTIPLIER]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + symbols[offset:]) * _HASH_MULTIPLIER)
        new_ngrams = [
            ngrams[max(len(overlap) - offset, 0) :]
            for offset, ngrams in enumerate(hashes)
        ]
        yield np.concatenate(new_ngrams) >> (32 - FEATURE_BITS)


def _iter_distinct_features(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield each text's distinct features, plus one sentinel feature per text for counting documents."""
    yield np.concatenate(
        [
            *(ngram_counts(text)[0] for text in texts),
            np.full(len(texts), 2**FEATURE_BITS),
        ]
    )


def _sample_by_language(
    texts: DataFrame, fractions: DataFrame, idf: np.ndarray
) -> DataFrame:
    """Return TF-IDF vectors for a sample stratified by language. ``position`` gives a reproducible random order."""
    uniform = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    sample = (
        texts.join(broadcast(fractions), "lang")
        .filter(uniform < col("share"))
        .select("label", "text")
        .distinct()
    )
    sample = sample.withColumn("position", xxhash64("label", "text"))
    schema = "position bigint, label int, features array<int>, values array<float>"
    return save(
        map_batches(
            sample, _vectorize, schema, texts.sparkSession.sparkContext.broadcast(idf)
        ),
        "sample",
    )


def _vectorize(batches: Batches, idf: Broadcast):
    for chunk in iter_chunks(batches):
        features, values = zip(
            *(compute_tf_idf(text, idf.value) for text in chunk["text"].to_pylist())
        )
        list_arrays = (
            to_list_array(np.concatenate(parts), [len(part) for part in parts])
            for parts in (features, values)
        )
        yield chunk["position"], chunk["label"], *list_arrays


def _fit_weights(
    sample: DataFrame, n_languages: int, optimizer: FtrlOptimizer
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each shard, average the results and return the model's ``rows`` and ``weights``."""
    n_shards = max(1, ceil(sample.count() / _ROWS_PER_SHARD))
    shards = sample.withColumn("shard", pmod(xxhash64("position"), lit(n_shards)))
    shards = shards.repartitionByRange(n_shards, "shard").sortWithinPartitions(
        "shard", "position"
    )
    shard_weights = map_batches(
        shards,
        _fit_shards,
        "feature int, label int, weight float",
        n_languages,
        optimizer,
    )
    mean_weights = (
        shard_weights.groupBy("feature", "label")
        .agg(F.sum("weight") / n_shards)
        .toArrow()
    )
    features, labels, values = (column.to_numpy() for column in mean_weights.columns)

    active_features = np.unique(features)
    rows = np.zeros(2**FEATURE_BITS, np.int32)
    rows[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.zeros((len(active_features) + 1, n_languages), np.float32)
    weights[rows[features], labels] = values
    return rows, weights


def _fit_shards(batches: Batches, n_languages: int, optimizer: FtrlOptimizer):
    for shard in rebatch_by_key(batches, "shard", max_rows=1):
        # Reindex so that the optimizer only keeps state for features present in this shard.
        features = shard["features"].flatten().to_numpy()
        is_active = np.zeros(2**FEATURE_BITS, bool)
        is_active[features] = True
        active_features = np.flatnonzero(is_active)
        features = (is_active.cumsum(dtype=np.int32) - 1)[features]
        offsets = np.cumsum(shard["features"].value_lengths().to_numpy())[:-1]
        values = shard["values"].flatten().to_numpy()
        examples = zip(
            np.split(features, offsets),
            np.split(values, offsets),
            shard["label"].to_numpy(),
        )
        weights = optimizer.fit(examples, len(active_features), n_languages)
        rows, labels = weights.nonzero()
        yield active_features[rows], labels, weights[rows, labels]


def _logits(batches: Batches, model: Broadcast):
    for batch in batches:
        vectors = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("features", "values")
            )
        )
        yield batch["label"], [model.value.logits(*vector) for vector in vectors]


def _predict(batches: Batches, model: Broadcast):
    for chunk in iter_chunks(batches, limit=2**22):
        yield chunk["doc_id"], *zip(
            *map(model.value.predict, chunk["text"].to_pylist())
        )
