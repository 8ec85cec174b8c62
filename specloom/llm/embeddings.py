"""Near-duplicate detection for embeddings using Euclidean p-stable locality-sensitive hashing (LSH).

For unit vectors, cosine similarity determines Euclidean distance. Each hash table projects the normalized vectors
onto random Gaussian directions and quantizes the results. Vectors in the same bucket are candidate pairs, which are
verified by exact cosine similarity.

Only ids are shuffled per table. Vectors are joined in only for buckets with several members, and buckets with
identical members are deduplicated across tables. Large buckets are split into tiles and verified across many tasks,
which emit link counts and a spanning forest instead of pairs. Dense clusters skip pairwise comparison: vectors within
half the threshold angle of a centroid form a *clique*, whose members are all linked and only need to be compared
with non-members.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from specloom.llm.arrays import find_runs, union_sets
from specloom.llm.batches import Batches, map_batches, rebatch_by_key
from specloom.llm.corpus import join_with_key_counts, save, with_component_leaders
from specloom.llm.stable_hash import StableHash, snap_to_grid, unit_vectors
from specloom.operators.frames import create_small_dataframe
from specloom.operators.ordering import collect_list_ordered
from specloom.operators.skew import skew_join
from specloom.session import get_shuffle_partitions

MIN_COSINE = 0.95
MISS_RATE = 0.001
TILE_SIZE = 512

_HASH_BATCH_SIZE = 128
_VERIFY_BATCH_SIZE = 2048
# At most this many of the largest buckets seed a clique. Any remaining dense clusters are compared pairwise.
_MAX_CLIQUES = 1024
# Upper bound on the floating-point error of a computed cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows of ``vec_id, embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Pairs below ``min_cosine`` are never linked. A pair at the threshold is missed with probability ``miss_rate``,
    more similar pairs far less often, and identical vectors never. Vectors that are null, empty or zero, or contain a
    null or non-finite element, are never linked; nor are vectors of different dimensions. Duplicate rows are linked to
    each other. A null id is never ``kept``. Each task compares two tiles of about ``tile_size`` vectors at a time.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    is_valid = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    digest = f"CASE WHEN {is_valid} THEN struct(xxhash64(embedding) AS high, xxhash64(0, embedding) AS low) END"
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", f"{digest} AS digest"
    )
    deduped = rows.dropna(subset="digest").groupBy("digest")
    deduped = deduped.agg(
        *map(
            expr, ["min(vec_id) first", "count(*) copies", "first(embedding) embedding"]
        )
    )
    deduped = save(deduped.withColumn("node", monotonically_increasing_id()), "vectors")

    hasher = StableHash.design(deduped.count(), min_cosine, miss_rate, seed)
    cells = map_batches(
        deduped.select("node", "embedding"),
        _hash,
        "node long, table short, bucket long",
        hasher,
    )
    cells = save(cells, "cells")
    cliques = _find_cliques(deduped, cells.filter("table = 0"), min_cosine, tile_size)
    jobs = _jobs(
        _get_bucket_members(cells, cliques),
        deduped.select("node", "copies", "embedding"),
        tile_size,
    )
    links = map_batches(
        jobs, _check, "node bigint, root bigint, n bigint", hasher, min_cosine
    )
    links = save(links.union(_build_intra_clique_links(cliques)), "links")
    edges = links.filter("node != root").selectExpr("node AS source", "root AS target")
    nodes = with_component_leaders(deduped.drop("embedding"), edges)
    nodes = nodes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")

    ids = save(rows.drop("embedding"), "ids")
    valid_rows = skew_join(
        ids.dropna(subset="digest"), nodes, ["digest"], spread_by=["vec_id"]
    )
    valid_rows = valid_rows.selectExpr(
        "vec_id", "copies - 1 + nvl(n, 0) AS n_links", "leader AS component_id"
    )
    invalid_rows = ids.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return valid_rows.union(invalid_rows).withColumn(
        "kept", expr("nvl(vec_id = component_id, false)")
    )


def _find_cliques(
    vectors: DataFrame, cells: DataFrame, min_cosine: float, hot_bucket_threshold: int
) -> DataFrame:
    """Return ``node, copies, clique`` for the vectors close to the centroid of a hot bucket."""
    spark = vectors.sparkSession
    schema = "node bigint, copies bigint, clique int"
    bucket_sizes = (
        cells.groupBy("bucket").count().filter(col("count") > hot_bucket_threshold)
    )
    hot_buckets = (
        bucket_sizes.orderBy(desc("count"), "bucket")
        .select("bucket")
        .take(_MAX_CLIQUES)
    )
    if not hot_buckets:
        return create_small_dataframe(spark, [], schema)
    seeds = create_small_dataframe(
        spark,
        enumerate(bucket for (bucket,) in hot_buckets),
        "clique int, bucket bigint",
    )
    seed_vectors = (
        cells.join(broadcast(seeds), "bucket")
        .join(vectors, "node")
        .select("clique", "embedding")
    )
    sums = map_batches(
        seed_vectors, _sum_directions, "clique int, axis int, value double"
    ).groupBy("clique", "axis")
    centres = (
        sums.agg(F.sum("value").alias("value"))
        .groupBy("clique")
        .agg(collect_list_ordered("value", "axis"))
    )
    centres = spark.sparkContext.broadcast(
        {clique: np.array(centre) for clique, centre in sorted(centres.collect())}
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    candidates = vectors.select("node", "copies", "embedding")
    return save(
        map_batches(candidates, _join_cliques, schema, centres, half_angle_cosine),
        "cliques",
    )


def _build_intra_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return cliques.join(broadcast(totals), "clique").selectExpr(
        "node", "root", "total - copies AS n"
    )


def _get_bucket_members(cells: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return ``node, table, clique`` per ``bucket`` member, skipping singletons and duplicates of earlier buckets."""
    buckets = cells.groupBy("bucket").agg(
        F.min("table").alias("table"),
        count("*").alias("count"),
        bit_xor(xxhash64("node")).alias("company"),
    )
    deduped = (
        buckets.filter("count > 1")
        .groupBy("count", "company")
        .agg(min_by("bucket", "table").alias("bucket"))
    )
    members = join_with_key_counts(
        cells, save(deduped.drop("company"), "buckets"), ["bucket"], ["node"], "inner"
    )
    return save(members.join(cliques.drop("copies"), "node", "left"), "members")


def _jobs(members: DataFrame, vectors: DataFrame, tile_size: int) -> DataFrame:
    """Partition and sort the vectors by ``job``, a pair of tiles from one bucket. ``is_second`` marks the second tile.

    The bucket's largest clique (``main``) gets its own tiles, numbered last, which are not paired with each other.
    """
    clique_sizes = members.groupBy("bucket", "count", "clique").agg(
        count("clique").alias("n")
    )
    buckets = clique_sizes.groupBy("bucket", "count").agg(
        F.max(struct("n", "clique")).alias("main")
    )
    buckets = save(buckets.filter("main.n < count"), "buckets")
    joined = join_with_key_counts(
        members.drop("count"), buckets, ["bucket"], ["node"], "inner"
    ).join(vectors, "node")

    n_other_tiles, n_main_tiles = (
        expr(f"ceil({size} / {tile_size})") for size in ("(count - main.n)", "main.n")
    )
    is_main = col("clique") == col("main.clique")
    node_hash = xxhash64("node")
    tile = when(is_main, n_other_tiles + pmod(node_hash, n_main_tiles)).otherwise(
        pmod(node_hash, n_other_tiles)
    )
    n_tile_pairs = when(is_main, n_other_tiles).otherwise(n_other_tiles + n_main_tiles)
    paired = joined.withColumn("own", tile).withColumn(
        "other", explode(sequence(lit(0), n_tile_pairs - 1))
    )
    jobs = paired.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS job",
        "own = other AS is_diagonal",
        "own > other AS is_second",
        "nvl(clique, ~node) AS clique",
        "table",
        *vectors.columns,
    )
    return jobs.repartition(
        get_shuffle_partitions(vectors.sparkSession), "job"
    ).sortWithinPartitions("job", "node")


def _split_by_dimension(batches: Batches) -> Batches:
    """Split each batch into sub-batches with the same embedding dimension."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        yield from (
            batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
        )


def _iter_matrices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield mini-batches of rows together with their embedding matrices."""
    for batch in _split_by_dimension(batches):
        for start in range(0, len(batch), _HASH_BATCH_SIZE):
            rows = batch[start : start + _HASH_BATCH_SIZE]
            yield rows, _to_scaled_matrix(rows["embedding"])


def _hash(batches: Batches, hasher: StableHash):
    for rows, vectors in _iter_matrices(batches):
        tables = np.tile(np.arange(hasher.n_tables), len(rows))
        yield rows["node"].to_numpy().repeat(hasher.n_tables), tables, hasher.buckets(
            vectors
        ).ravel()


def _sum_directions(batches: Batches):
    for rows, vectors in _iter_matrices(batches):
        cliques, clique_indices = np.unique(
            rows["clique"].to_numpy(), return_inverse=True
        )
        sums = np.zeros((len(cliques), vectors.shape[1]))
        np.add.at(sums, clique_indices, snap_to_grid(unit_vectors(vectors)))
        yield cliques.repeat(sums.shape[1]), np.tile(
            np.arange(sums.shape[1]), len(cliques)
        ), sums.ravel()


def _join_cliques(batches: Batches, centres: Broadcast, min_cosine: float):
    """Assign each vector to its first matching centroid, so a cluster spanning several buckets forms one clique."""
    for rows, vectors in _iter_matrices(batches):
        candidates = {
            clique: centre
            for clique, centre in centres.value.items()
            if len(centre) == vectors.shape[1]
        }
        if candidates:
            is_similar = (
                unit_vectors(vectors)
                @ unit_vectors(np.array(list(candidates.values()))).T
                >= min_cosine
            )
            in_clique = is_similar.any(axis=1)
            yield *rows.filter(in_clique).columns[:2], np.array(list(candidates))[
                is_similar[in_clique].argmax(axis=1)
            ]


def _check(batches: Batches, hasher: StableHash, min_cosine: float):
    for batch in _split_by_dimension(
        rebatch_by_key(batches, "job", _VERIFY_BATCH_SIZE)
    ):
        normalized = unit_vectors(_to_scaled_matrix(batch["embedding"]))
        links = []
        for start, size in zip(*find_runs(batch["job"].to_numpy())):
            # Most buckets contain only false positives, which one small matrix product rules out.
            job_vectors = normalized[start : start + size]
            if (
                np.count_nonzero(
                    job_vectors @ job_vectors.T >= min_cosine - _ROUNDING_TOLERANCE
                )
                > size
            ):
                links.append(_verify_job(batch.slice(start, size), hasher, min_cosine))
        if links:
            yield np.hstack(links)


def _verify_job(
    job: pa.RecordBatch, hasher: StableHash, min_cosine: float
) -> np.ndarray:
    """Return the job's linked nodes, their union-find roots, and the number of rows newly linked to each."""
    vectors = _to_scaled_matrix(job["embedding"])
    is_second = job["is_second"].to_numpy(zero_copy_only=False)
    is_diagonal = job["is_diagonal"][0].as_py()
    rows = np.flatnonzero(~is_second)
    columns = np.flatnonzero(is_second | is_diagonal)
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        >= min_cosine
    )
    cliques = job["clique"].to_numpy()
    is_similar &= cliques[rows, None] != cliques[columns]
    left, right = np.nonzero(np.triu(is_similar, 1) if is_diagonal else is_similar)
    left, right = rows[left], columns[right]

    # Count each pair only in the first hash table where it collides.
    for earlier_buckets in hasher.buckets(vectors).T[: job["table"][0].as_py()]:
        is_new = earlier_buckets[left] != earlier_buckets[right]
        left, right = left[is_new], right[is_new]

    nodes = job["node"].to_numpy()
    copies = job["copies"].to_numpy()
    roots = np.arange(len(job))
    n_links = np.zeros(len(job), np.int64)
    union_sets(roots, left, right)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    return np.array([nodes, nodes[roots], n_links])[:, n_links > 0]


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
