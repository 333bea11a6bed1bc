"""Tests for URL rule matching and propagation of block verdicts to aliases. All URLs are synthetic."""

from pyspark.sql.functions import col, lit

from footfall.llm import queries
from footfall.llm.queries_sql import URL_RULE_MATCHES
from footfall.llm.url_filter import apply_url_rules, resolve_link
from tests.llm.support import run_sql
from tests.support import to_multiset, evaluate, make_df, physical_plan, collect_rows

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"


def make_canonical_link_html(href):
    return f'<html><head><link rel="canonical" href="{href}"></head></html>'


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    edge_case_rules = [
        ("org", "/fr/", "block"),
        ("DEV", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    expected = {
        "HTTP://Www.EXAMPLE.net/en/A?x=/y#z": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com#/de/": ("example.com", "", None, "allow"),
        "a://É.org/fr/b://c": ("É.org", "/fr/b://c", "org/fr/", "allow"),
        "http://a.dev?x": ("a.dev", "", "dev", "block"),
        "http://me@a.net.:80/x": ("me@a.net.:80", "/x", None, "block"),
        f"http://{'a.' * 5000}net/{'b/' * 20_000}": (
            f"{'a.' * 5000}net",
            f"/{'b/' * 20_000}",
            "net/",
            "block",
        ),
        "file:///x": ("", "/x", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for url in expected for page_id in (1, 1, None)]
    pages = make_df(spark, rows, PAGES).withColumns(
        {name: lit(1) for name in ("host", "rule", "address", "_salt")}
    )
    result = apply_url_rules(
        pages, make_df(spark, queries.URL_RULES * 2 + edge_case_rules, RULES)
    )
    assert to_multiset(result.drop("alias_rule")) == to_multiset(
        (page_id, *expected[url]) for page_id, url, _ in rows
    )


def test_block_verdict_propagates_through_links_unless_alias_is_allowed(spark):
    blocked = ("block", "net/")
    allowed = ("allow", "org/fr/")
    unmatched = ("allow", None)
    meta_refresh = "<META content='0; URL=//b.net/' http-equiv=Refresh>"
    no_alias_html = f"<!-- {meta_refresh} --><script>'{meta_refresh}'</script><link rel=icon href=//b.net/>"
    cases = [
        (
            "http://mirror.com/1",
            make_canonical_link_html("https://A.net/1#top"),
            blocked,
        ),
        (
            "http://mirror.com/dir/2",
            "<p>" * 100_000 + "<link href=../1 rel=canonical>",
            blocked,
        ),
        ("http://short.com/", meta_refresh, blocked),
        (
            "http://c.net/",
            make_canonical_link_html("http://original.com/"),
            ("block", None),
        ),
        ("http://original.com/", None, blocked),
        ("http://hop.com/40", "", blocked),
        (
            "http://both.com/",
            make_canonical_link_html("http://d.net/")
            + make_canonical_link_html("http://d.org/fr/"),
            allowed,
        ),
        ("http://d.net/", None, ("block", None)),
        (
            "http://e.org/fr/",
            make_canonical_link_html("http://e.net/"),
            ("allow", None),
        ),
        ("http://quoted.com/", no_alias_html, unmatched),
        ("http://self.com/", make_canonical_link_html("/"), unmatched),
        (None, make_canonical_link_html("http://a.net/1"), unmatched),
    ]
    hops = [(f"http://hop.com/{n + 1}", str(n)) for n in range(40)] + [
        ("http://hop.com/0", "//f.net/"),
        (None, None),
    ]
    pages = make_df(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGES
    )
    redirects = make_df(spark, hops, "url string, location string")
    result = apply_url_rules(pages, make_df(spark, queries.URL_RULES, RULES), redirects)
    assert collect_rows(result.orderBy("page_id").select("verdict", "alias_rule")) == [
        expected for *_, expected in cases
    ]


def test_resolves_links_against_page_url(spark):
    expected = {
        " HTTPS://B.com/X?a=1&amp;b=2#c ": "b.com/X?a=1&b=2",
        "//b.com": "b.com",
        "/x/./y/../z": "a.com/x/z",
        "x": "a.com/one/two/x",
        "..": "a.com/one/",
        "../../../x?to=../y": "a.com/x?to=../y",
        "?page=2": "a.com/one/two/three?page=2",
        "#top": None,
        "mailto:me@a.com": None,
        None: None,
    }
    assert (
        evaluate(
            spark, resolve_link(col("x"), lit("a.com/one/two/three?q=/4")), expected
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            apply_url_rules(make_df(spark, [], PAGES), make_df(spark, [], RULES))
        )
        == []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, datasets):
    result = queries.url_verdicts(spark, str(datasets / "sf0.01"))
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    expected = [
        (*row, verdicts.get(row[-1], "allow"), None)
        for row in run_sql(datasets / "sf0.01", URL_RULE_MATCHES)
    ]
    assert to_multiset(result) == to_multiset(expected)
    assert "Python" not in physical_plan(result)
