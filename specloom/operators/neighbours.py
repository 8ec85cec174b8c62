"""Exact k-nearest-neighbour search in up to five dimensions, using only equi-joins.

Points are sorted along a Z-order curve and split into equal-sized segments. A point's own segment gives
an upper bound on its k-th neighbour distance, which is its search radius. Each segment forms up to two
leaves of a bounding-box tree. The search descends that tree, visiting only boxes closer than the radius,
and takes at most k candidates per leaf. Heavily duplicated points have radius 0 and skip the traversal.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    getbit,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from specloom.operators.frames import with_computed
from specloom.operators.ordering import add_row_id, top_n_per_key
from specloom.operators.skew import skew_join, max_broadcast_bytes
from specloom.session import get_shuffle_partitions
from specloom.workspace import materialize

FAN_OUT = 16

# Longer segments need more distance computations per point, but give a tighter radius and fewer leaves to visit.
SEGMENT_LENGTH = 128


def nearest_neighbours(
    points: DataFrame, key: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, excluding itself, as ``key, pos, neighbor_id, distance``.

    Coordinates must be finite.
    """
    axes = [f"x{index}" for index in range(len(coordinates))]
    points = points.select(
        key, *[col(name).cast("double") for name in coordinates]
    ).toDF("id", *axes)
    indexed = add_row_id(
        points.withColumn("curve", _z_order(points, axes)),
        "place",
        ["curve", *axes, "id"],
    )
    members = collect_list(struct("id", *axes))
    indexed = _with_leaves(indexed, max(SEGMENT_LENGTH, 4 * k), members)

    # Index 0 is the point itself. The radius is infinite if the last segment has too few points.
    radius = expr(
        f"coalesce(get(sort_array(transform(members, other -> {_distance(axes)})), {k}), double('inf'))"
    )
    closest = _closest_members(axes, k)
    local_knn = with_computed(indexed, radius=radius).select(
        "id", *axes, "leaf", "radius", closest.alias("closest")
    )
    local_knn = materialize(local_knn)
    leaves = materialize(
        local_knn.groupBy(col("leaf").alias("node")).agg(
            members.alias("members"), *_bounding_box(axes)
        )
    )

    candidate_leaves = _leaves_within_radius(
        local_knn.filter("radius > 0").drop("closest"), leaves, axes
    )
    cross_segment_leaves = candidate_leaves.filter("node div 2 != leaf div 2")
    candidates = skew_join(
        cross_segment_leaves,
        leaves.select("node", "members"),
        ["node"],
        ["id"],
        "inner",
    )
    pairs = local_knn.select("id", inline("closest")).unionByName(
        candidates.select("id", inline(closest))
    )
    nearest = top_n_per_key(pairs, ["id"], ["distance", "neighbor_id"], k)
    return nearest.select(col("id").alias(key), "pos", "neighbor_id", "distance")


def _with_leaves(points: DataFrame, segment_length: int, members: Column) -> DataFrame:
    """Add the ``members`` of each point's segment and its ``leaf`` ID, either ``2 * segment`` or ``2 * segment + 1``.

    Segments are split at the highest differing Z-order bit. A box spanning that boundary would overlap many others.
    """
    points = points.withColumn("stretch", expr(f"place div {segment_length}"))
    # Computing distances costs far more than the data size suggests, so AQE must not coalesce these partitions.
    points = points.repartition(get_shuffle_partitions(points.sparkSession), "stretch")
    segment_window = Window.partitionBy("stretch")
    differing_bits = (
        F.min("curve")
        .over(segment_window)
        .bitwiseXOR(F.max("curve").over(segment_window))
    )
    split_bit = getbit("curve", length(F.bin(differing_bits)) - 1)
    return points.withColumns(
        {
            "leaf": 2 * col("stretch") + split_bit,
            "members": members.over(segment_window),
        }
    )


def _closest_members(axes: Sequence[str], k: int) -> Column:
    """Return ``distance`` and ``neighbor_id`` for the ``k`` nearest other ``members`` within the point's ``radius``."""
    within_radius = (
        f"filter(members, other -> {_distance(axes)} <= radius AND other.id != id)"
    )
    pairs = f"transform({within_radius}, other -> struct({_distance(axes)} AS distance, other.id AS neighbor_id))"
    return F.slice(sort_array(expr(pairs)), 1, max(k, 0))


def _leaves_within_radius(
    points: DataFrame, leaves: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Pair each point with every leaf ``node`` whose bounding box is closer than the point's ``radius``."""
    bound_cols = [f"{side}_{axis}" for axis in axes for side in ("lo", "hi")]
    boxes = leaves.select("node", *bound_cols)
    n_boxes = leaves.agg(zeroifnull(F.max("node") + 1)).first()[0]
    max_broadcast_boxes = max_broadcast_bytes(points.sparkSession) // (
        16 * len(boxes.columns)
    )
    levels = []
    while n_boxes > FAN_OUT or not levels:
        children = collect_list(struct("node", *bound_cols)).alias("children")
        parents = boxes.groupBy(expr(f"node div {FAN_OUT}").alias("node"))
        parents = materialize(parents.agg(children, *_bounding_box(axes, "lo_", "hi_")))
        level = parents.select("node", "children")
        levels.append(broadcast(level) if n_boxes <= max_broadcast_boxes else level)
        boxes = parents.drop("children")
        n_boxes = ceil(n_boxes / FAN_OUT)

    box_distance = _norm(
        [
            f"greatest(child.lo_{axis} - {axis}, {axis} - child.hi_{axis}, 0)"
            for axis in axes
        ]
    )
    frontier = points.withColumn("node", explode(sequence(lit(0), lit(n_boxes - 1))))
    for level in reversed(levels):
        expanded = skew_join(frontier, level, ["node"], ["id"], "inner").withColumn(
            "child", explode("children")
        )
        frontier = expanded.filter(f"{box_distance} < radius").select(
            *points.columns, "child.node"
        )
    return frontier


def _bounding_box(
    axes: Sequence[str], low_prefix: str = "", high_prefix: str = ""
) -> list[Column]:
    """Build aggregates for the bounding box of points, or of boxes when given the prefixes of their bound columns."""
    lower_bounds = [F.min(low_prefix + axis).alias(f"lo_{axis}") for axis in axes]
    return lower_bounds + [
        F.max(high_prefix + axis).alias(f"hi_{axis}") for axis in axes
    ]


def _distance(axes: Sequence[str]) -> str:
    return _norm([f"{axis} - other.{axis}" for axis in axes])


def _norm(differences: Sequence[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({difference}, 2)" for difference in differences)
        + ")"
    )


def _z_order(points: DataFrame, axes: Sequence[str]) -> Column:
    """Compute each point's Z-order (Morton) code by interleaving the bits of its quantized coordinates."""
    low, high = points.agg(
        F.min(array_min(array(*axes))), F.max(array_max(array(*axes)))
    ).first()
    if low == high:
        return lit(0)
    scale = (2 ** min(60 // len(axes), 30) - 1) / (high - low)
    cells = [f"bigint(({axis} - ({low!r}D)) * {scale!r}D)" for axis in axes]
    # Parsing binary digits in base 2**n inserts n - 1 zero bits between them.
    spread_bits = [f"bigint(conv(bin({cell}), {2 ** len(axes)}, 10))" for cell in cells]
    return expr(
        " | ".join(
            f"shiftleft({bits}, {index})" for index, bits in enumerate(spread_bits)
        )
    )
