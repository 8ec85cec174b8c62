"""Hub catalog transformations: popularity ranking and rename resolution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, isnotnull, when

from specloom.functions.matching import POPULARITY_CRITERIA
from specloom.functions.text import extract_namespace
from specloom.operators.frames import drop_blank_keys
from specloom.operators.graph import follow_pointers
from specloom.operators.ordering import add_group_row_number, add_row_id
from specloom.operators.skew import skew_join
from specloom.schema import REPO_ID, ROW_ID


def popularity_ranks(catalog: DataFrame) -> DataFrame:
    """Rank repositories overall and within their namespace, using the same popularity criteria as linking."""
    counts = catalog.select("id", *POPULARITY_CRITERIA).fillna(0)
    overall_ranks = add_row_id(
        counts, "overall_rank", [*map(desc, POPULARITY_CRITERIA), asc("id")], start=1
    )
    ranked = overall_ranks.select(
        "id", extract_namespace("id").alias("namespace"), "overall_rank"
    )
    return add_group_row_number(
        ranked, "namespace_rank", ["namespace"], ["overall_rank"], start=1
    )


def resolve_renames(catalog: DataFrame) -> DataFrame:
    """Follow each id's rename chain and label it ``resolved``, ``dangling`` (ends at an unknown id) or ``loop``."""
    is_renamed = isnotnull("moved_to")
    chain_ends = follow_pointers(
        catalog.filter(is_renamed).selectExpr("id AS node", "moved_to AS target")
    )
    canonical = catalog.filter(~is_renamed).selectExpr(
        "id AS target", "id AS final_id", "downloads AS final_downloads"
    )

    is_resolved = isnotnull("final_id")
    state = (
        when(is_resolved, "resolved").when(col("is_loop"), "loop").otherwise("dangling")
    )
    renamed = skew_join(chain_ends, canonical, ["target"], spread_by=["node"]).select(
        col("node").alias("id"),
        state.alias("state"),
        "final_id",
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        "final_downloads",
    )
    unchanged = canonical.selectExpr(
        "target AS id",
        "'resolved' AS state",
        "final_id",
        "0 AS hops",
        "final_downloads",
    )
    return renamed.unionByName(unchanged)


def with_current_ids(linked_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Update each linked row to its repository's current id. Ids that cannot be resolved are left unchanged."""
    renames = (
        resolve_renames(catalog)
        .filter("hops > 0")
        .select(col("id").alias(REPO_ID), "final_id")
    )
    rows = skew_join(
        drop_blank_keys(linked_rows, REPO_ID), renames, [REPO_ID], spread_by=[ROW_ID]
    )
    return rows.withColumn(REPO_ID, coalesce("final_id", REPO_ID)).select(
        *linked_rows.columns
    )
