"""Column expressions for the matching rules: build search queries, filter hits and select the best candidate."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat_ws,
    exists,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from specloom.functions.text import normalize_text, strip
from specloom.rules import MatchRules

# Ranking criteria in priority order, mapping column names to hub response fields.
POPULARITY_CRITERIA = {
    "downloads": "downloads",
    "likes": "likes",
    "downloads_all_time": "downloadsAllTime",
}


def is_excluded(provider: Column | str, rules: MatchRules) -> Column:
    """Whether the provider is closed. The whole name must match, so ``Google DeepMind`` is not."""
    return normalize_text(provider).isin(list(rules.closed_providers))


def get_namespace_prefixes(provider: Column | str, rules: MatchRules) -> Column:
    """Return the id prefixes of the first rule whose keyword occurs in the provider name, or an empty array."""
    provider_lower = lower(provider)
    matches = [
        when(provider_lower.contains(keyword), lit(list(prefixes)))
        for keyword, prefixes in rules.namespaces
    ]
    return coalesce(*matches, array().cast("array<string>"))


def extract_family_token(model_name: Column | str, rules: MatchRules) -> Column:
    """Return the normalized name if it fully matches the family pattern (e.g. ``llama-3``), or an empty string."""
    return regexp_extract(
        normalize_text(model_name), rf"\A(?:{rules.family_pattern})\z", 0
    )


def build_search_query(
    model_name: Column | str, provider: Column | str, rules: MatchRules
) -> Column:
    """Build the query from the family token, falling back to name and provider. Returns null for closed providers."""
    name_and_provider = strip(concat_ws(" ", strip(model_name), strip(provider)))
    token = nullif(extract_family_token(model_name, rules), lit(""))
    return when(~is_excluded(provider, rules), coalesce(token, name_and_provider))


def has_allowed_prefix(repo_id: Column, prefixes: Column) -> Column:
    """Check whether the id starts with any of the prefixes (case-sensitive). An empty array allows every id."""
    return (size(prefixes) == 0) | exists(
        prefixes, lambda prefix: repo_id.startswith(prefix)
    )


def contains_token(repo_id: Column, token: Column) -> Column:
    """Check whether the lowercased id contains the token, even within a longer word. An empty token always matches."""
    return (token == "") | lower(repo_id).contains(token)


def popularity_key(hit: Column) -> list[Column]:
    """Return the counts used to rank a hit, treating null as 0."""
    return [
        coalesce(hit[field], lit(0)).alias(name)
        for name, field in POPULARITY_CRITERIA.items()
    ]


def filter_eligible_hits(hits: Column, prefixes: Column, token: Column) -> Column:
    """Return the hits that pass the rules as structs comparable by popularity, with earlier hits winning ties."""
    keyed_hits = transform(
        hits,
        lambda hit, index: struct(
            *popularity_key(hit),
            (-index).alias("earliness"),
            strip(hit["id"]).alias("id"),
        ),
    )
    return F.filter(
        keyed_hits,
        lambda hit: (hit["id"] != "")
        & has_allowed_prefix(hit["id"], prefixes)
        & contains_token(hit["id"], token),
    )


def select_best_candidate(eligible_hits: Column | str) -> Column:
    """Return the id of the top hit from ``filter_eligible_hits``, or null if there is none. Requires no shuffle."""
    return array_max(eligible_hits)["id"]
