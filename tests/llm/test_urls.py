"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

from urllib.parse import urlsplit

from specloom.llm.jobs import URL_RULES, url_verdicts
from specloom.llm.urls import extract_alias_links, filter_urls, build_rule_table
from specloom.operators.frames import create_small_dataframe
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def canonical(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/a?x=/en/#y": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "https://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "https://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x?next=http://com/de/ftp://b": ("com", "/de/ftp://b", "com/de/", "block"),
        "https://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "https://"
        + "a." * 20_000
        + "org/": ("a." * 20_000 + "org", "/", "org/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    edge_case_rules = [
        ("block", "tie.test/"),
        ("allow", "tie.test/"),
        ("block", None),
        (None, "com/"),
        ("block", "/de/"),
    ]
    rows = [(n, url, None) for n, url in enumerate(cases)] * 2 + [
        (None, None, canonical("https://com/de/"))
    ]
    result_df = filter_urls(
        make_pages_df(spark, rows),
        build_rule_table(spark, URL_RULES * 2 + edge_case_rules),
    ).drop("inherited_rule")
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())] * 2 + [
        (None, "", "", None, "allow")
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_extracts_alias_links_from_html_tags(spark):
    cases = {
        "<LINK HREF='../up?a=1&amp;b=2' REL='alternate Canonical'>": [
            "https://site.test/up?a=1&b=2"
        ],
        '<base href="//cdn.test/x/"><link rel=canonical href=y>': [
            "https://cdn.test/x/y"
        ],
        """<meta content="0; URL='/moved'" http-equiv="Refresh">""": [
            "https://site.test/moved"
        ],
        '<meta http-equiv="refresh" content="30"><a rel="canonical" href="/no">': [],
        f"<!-- {canonical('/no')} --><script>{canonical('/no')}</script>": [],
        canonical("http://[broken")
        + canonical("/yes")
        + "<![nonsense": ["https://site.test/yes"],
    }
    rows = [(n, f"https://site.test/dir/{n}", html) for n, html in enumerate(cases)]
    expected = [(url, target) for _, url, html in rows for target in cases[html]]
    assert_same_rows(
        collect_sorted_tuples(extract_alias_links(make_pages_df(spark, rows))), expected
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, any_size):
    rows = [
        (0, "https://mirror.test/a", canonical("http://SPAM.test/offer#top")),
        (1, "http://mirror.test/a#part", None),
        (2, "https://mirror.test/a?other", None),
        (3, "https://trusted.test/a", canonical("https://spam.test/offer")),
        (4, "https://spam.test/offer", canonical("https://trusted.test/a")),
        (5, "https://hop.test/0", None),
        (6, "https://loop.test/a", canonical("/b")),
        (7, "https://loop.test/b", canonical("/a")),
        *[
            (n, f"https://farm.test/{n}", canonical("https://hop.test/7"))
            for n in range(8, 40)
        ],
    ]
    redirect_chain = [
        (f"https://hop.test/{n}", f"https://hop.test/{n + 1}") for n in range(12)
    ]
    redirects = [
        *redirect_chain,
        ("https://hop.test/12", "https://spam.test/end"),
        (None, "https://loop.test/a"),
    ]
    rules_df = build_rule_table(
        spark, [("block", "spam.test/"), ("allow", "trusted.test/")]
    )
    result_df = filter_urls(
        make_pages_df(spark, rows),
        rules_df,
        create_small_dataframe(spark, redirects, "source string, target string"),
    )

    direct_verdicts = {
        2: (None, "allow"),
        3: ("trusted.test/", "allow"),
        4: ("spam.test/", "block"),
    }
    direct_verdicts |= {6: (None, "allow"), 7: (None, "allow")}
    expected = [
        (
            (n, *direct_verdicts[n], None)
            if n in direct_verdicts
            else (n, None, "block", "spam.test/")
        )
        for n in range(40)
    ]
    assert collect_sorted_tuples(result_df.drop("host", "path")) == expected


def test_empty_pages_or_rules(spark):
    assert (
        records(
            filter_urls(make_pages_df(spark, []), build_rule_table(spark, URL_RULES))
        )
        == []
    )
    result_df = filter_urls(
        make_pages_df(spark, [(1, "http://a.test/", "")]), build_rule_table(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, "a.test", "/", None, "allow", None)]


def test_url_verdicts_job_matches_reference(spark, larger_sample_dir):
    expected = []
    for page_id, url in read_table_rows(larger_sample_dir, "pages", "page_id", "url"):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            (len(rule), rule, action)
            for action, rule in URL_RULES
            if f".{host}".endswith("." + rule.split("/")[0])
            and path.startswith(rule[rule.index("/") :])
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, None, "allow"))[1:],
                None,
            )
        )
    assert_same_rows(
        collect_sorted_tuples(url_verdicts(spark, larger_sample_dir)), expected
    )
