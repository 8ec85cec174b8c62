"""URL filtering with allow and block rules, where blocks propagate to a page's aliases."""

import re
from collections.abc import Iterable
from contextlib import suppress
from html.parser import HTMLParser
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from specloom.llm.batches import Batches, iter_chunks, map_batches
from specloom.llm.corpus import save, broadcast_or_salted_join
from specloom.operators.frames import create_small_dataframe, with_computed
from specloom.operators.graph import connected_components
from specloom.operators.skew import skew_join, total_bytes

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_ALIAS_ATTRIBUTE = r"""=\s*+["']?[-\w\s]*(?i:canonical|refresh)"""
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?(["']?)(.+?)\1\s*""",
    re.IGNORECASE | re.DOTALL,
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build an ``action, rule`` DataFrame from pairs such as ``("block", "example.org/ads/")``."""
    return create_small_dataframe(spark, rules, "action string, rule string")


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply URL rules to ``page_id, url, html`` rows and return ``page_id, host, path, rule, verdict, inherited_rule``.

    A rule is a host and a path prefix, and matches that host and its subdomains. The longest matching rule wins,
    with ties going to allow. Rules with a null field, no host or an unknown action are ignored.

    URLs are aliases if they are connected by canonical links, meta refresh tags or the crawler's ``source, target``
    ``redirects``. Links are undirected and transitive, even through uncrawled URLs. Scheme and fragment are ignored.
    A page with no matching rule is blocked if a rule blocks one of its aliases; ``inherited_rule`` holds that rule.
    A page with an allow rule stays allowed. A null URL, or one without ``://``, has an empty host and path, no
    aliases and no rule, and is allowed. Duplicate rows get the same verdict.
    """
    urls = save(
        _with_url_parts(pages.select("page_id", "url"), "url"), "urls"
    ).withColumnRenamed("url", "address")
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    edges = _with_url_parts(
        _with_url_parts(links, "source").drop("host", "path"), "target"
    ).drop("host", "path")
    components = connected_components(
        save(edges.filter("source != target"), "aliases")
    ).toDF("address", "component")

    aliases = _with_url_parts(components.select("address"), "address")
    rule_matches = save(
        _match_rules(urls.drop("page_id").unionByName(aliases), rules), "rulings"
    )
    blocked = rule_matches.filter(col("action") == BLOCK).join(components, "address")
    blocked = blocked.groupBy("component").agg(F.min("rule").alias("inherited_rule"))
    inherited = skew_join(
        components, blocked, ["component"], ["address"], "inner"
    ).drop("component")
    decisions = rule_matches.unionByName(
        inherited.join(rule_matches, "address", "left_anti"), allowMissingColumns=True
    )

    verdict = coalesce(
        "action", when(col("inherited_rule").isNotNull(), BLOCK), lit(ALLOW)
    )
    joined = skew_join(urls, decisions, ["address"], spread_by=["page_id"])
    return joined.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "inherited_rule"
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``source, target`` for each canonical link and meta refresh tag in ``html``, resolved against ``url``."""
    # Prefilter so that only the few pages with "canonical" or "refresh" in an attribute are parsed.
    candidates = pages.filter(
        col("url").contains("://") & col("html").rlike(_ALIAS_ATTRIBUTE)
    )
    sanitized = candidates.select(
        *(make_valid_utf8(name).alias(name) for name in ("url", "html"))
    )
    return map_batches(sanitized, _read_links, "source string, target string")


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` and ``path``, and strip the scheme and fragment from the URL. A URL without a host becomes null."""
    url = make_valid_utf8(coalesce(url_col, lit("")))
    groups = enumerate(("host", "path", "query"), start=1)
    parsed = with_computed(
        df,
        **{
            name: regexp_extract(url, _HOST_PATH_QUERY, group) for group, name in groups
        },
    )
    parsed = parsed.withColumn("host", _lower_ascii(col("host")))
    address = when(col("host") != "", concat(lit("://"), "host", "path", "query"))
    return parsed.withColumn(url_col, address).drop("query")


def _lower_ascii(text: Column) -> Column:
    # translate() is slow, so skip it for hosts that are already lowercase, as most are.
    return when(lower(text) == text, text).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address, rule, action`` with the best rule for each matched address. Host suffixes are the join keys."""
    rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        "action",
        "rule",
        _lower_ascii(substring_index("rule", "/", 1)).alias("domain"),
        regexp_replace("rule", "^[^/]*", "").alias("prefix"),
    )
    rules = rules.filter("domain != ''")
    with_labels = addresses.withColumn("labels", split("host", r"\."))
    max_depth, n_bytes = rules.agg(
        F.max(size(split("domain", r"\."))), total_bytes(rules)
    ).first()
    suffixes = f"transform(sequence(1, least(size(labels), {max_depth or 1})), n -> array_join(slice(labels, -n, n), '.'))"
    domains = with_labels.selectExpr(
        "address", "path", f"explode({suffixes}) AS domain"
    )
    matches = broadcast_or_salted_join(
        domains, rules, n_bytes, ["domain"], ["address"], "inner"
    ).filter("startswith(path, prefix)")
    best_match = F.max(struct(length("rule"), col("action") == ALLOW, "rule", "action"))
    return (
        matches.groupBy("address")
        .agg(best_match.alias("best"))
        .select("address", "best.rule", "best.action")
    )


class _AliasTagParser(HTMLParser):
    """Collects a page's canonical link and meta refresh targets. Tags in comments and scripts are ignored."""

    def __init__(self):
        super().__init__()
        self.base, self.targets = "", []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        values = {name: value or "" for name, value in reversed(attributes)}
        if tag == "base":
            self.base = self.base or values.get("href", "")
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.targets.append(values.get("href", ""))
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            if match := _REFRESH_TARGET.fullmatch(values.get("content", "")):
                self.targets.append(match[2])


def _read_links(batches: Batches):
    for chunk in iter_chunks(batches, "html", 2**22):
        sources, targets = [], []
        for url, html in zip(chunk["url"].to_pylist(), chunk["html"].to_pylist()):
            parser = _AliasTagParser()
            # HTMLParser raises on some malformed declarations. Keep the tags parsed up to that point.
            with suppress(AssertionError):
                parser.feed(html)
            for target in parser.targets:
                with suppress(ValueError):
                    targets.append(urljoin(urljoin(url, parser.base), target.strip()))
                    sources.append(url)
        yield sources, targets
