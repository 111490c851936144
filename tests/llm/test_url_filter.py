from urllib.parse import urljoin

from pyspark.sql import functions as F

from coldlake.llm.queries import URL_RULES
from coldlake.llm.url_filter import classify_urls, extract_page_links
from coldlake.llm.urls import address_of, resolve_url, sort_key_of
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id
from tests.support import assert_rows, evaluate, create_df


def run_url_filter(spark, urls, rules, links=()):
    return classify_urls(
        create_df(spark, "page_id long, url string", *enumerate(urls)),
        create_df(spark, "host string, path string, verdict string", *rules),
        create_df(spark, "source string, target string", *links),
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [*URL_RULES, ("tie.net", "/ab", "block"), ("a.tie.net", "/", "allow")]
    urls = [
        *(
            "https://example.org/es/1",
            "http://WWW.Example.ORG/en/12?x#y",
            "https://example.org/en/2",
        ),
        *(
            "https://badexample.org/es/",
            "https://example.org",
            "https://a.org?/es/",
            "x://org/",
        ),
        *(
            "https://example.org/ES/",
            "https://a.com/de/",
            "https://b.com/de",
            "https://a.com:8/de/",
        ),
        *(
            "https://a.com/fr/?u=http://b.org/",
            "https://a.tie.net/ab",
            "://.com/de/\n",
            "http:///de/",
        ),
        *(None, "", "example.org/es/", f"http://{'a.' * 50_000}com/de/{'b' * 100_000}"),
    ]
    result_df = run_url_filter(
        spark, urls, [*rules, *rules, (None, "/", "block"), ("net", "/", "maybe")]
    )
    expected = [brute_force.match_url_rule(url, rules) for url in urls]
    assert collect_by_id(
        result_df, "host", "path", "rule", "verdict", key="page_id"
    ) == {
        page_id: (*parts, verdict or "allow")
        for page_id, (*parts, verdict) in enumerate(expected)
    }


def test_block_propagates_to_aliases_but_stops_at_explicit_allow(spark):
    def make_url(name):
        return name and f"https://{name}.example/"

    rules = [("bad.example", "/", "block"), ("good.example", "/", "allow")]
    links = [
        *(
            ("short", "hop"),
            ("hop", "uncrawled"),
            ("uncrawled", "bad"),
            ("bad", "mirror"),
        ),
        *(
            ("mirror", "short"),
            ("bad", "good"),
            ("beyond", "good"),
            ("x", "y"),
            (None, "bad"),
        ),
    ]
    urls = [
        make_url(name)
        for name in ("short", "hop", "mirror", "good", "beyond", "x", "alone")
    ]
    urls.append("http://www.mirror.example?utm_source=a#top")
    result_df = run_url_filter(
        spark, urls, rules, [tuple(map(make_url, link)) for link in links]
    )
    blocked = ("block", make_url("bad"))
    allowed = ("allow", None)
    assert collect_by_id(result_df, "verdict", "blocked_alias", key="page_id") == dict(
        enumerate([blocked] * 3 + [allowed] * 4 + [blocked])
    )


def test_blocks_many_pages_redirecting_to_one_blocked_page(large_cluster):
    pages_df = large_cluster.range(15_000).selectExpr(
        "concat('http://hot.example/', id) AS url"
    )
    links_df = pages_df.selectExpr("url AS source", "'http://hot.example/x' AS target")
    rules_df = create_df(
        large_cluster,
        "host string, path string, verdict string",
        ("example", "/x", "block"),
    )
    assert_rows(
        classify_urls(pages_df, rules_df, links_df).groupBy("verdict").count(),
        ("block", 15_000),
    )


def test_defaults_to_allow_without_rules(spark):
    assert collect_by_id(
        run_url_filter(spark, ["http://a.org/"], []), "rule", "verdict", key="page_id"
    ) == {0: (None, "allow")}


def test_extracts_canonical_and_refresh_links_from_html(spark):
    snippets = [
        '<LINK href="/a?x=1&amp;y=2" REL="Canonical">',
        "<link rel=canonical href=//other.example/b>",
        """<meta content="0; URL='../c'" http-equiv='refresh'/>""",
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="5">',
        '<!-- <link rel="canonical" href="/no"> -->',
        '<script>"<link rel=canonical href=/no>"</script>',
        None,
    ]
    pages_df = create_df(
        spark,
        "url string, html string",
        *(("https://s.example/d/e/f", html) for html in snippets),
    )
    assert_rows(
        extract_page_links(pages_df).select("target"),
        ("https://s.example/a?x=1&y=2",),
        ("https://other.example/b",),
        ("https://s.example/d/c",),
    )


def test_resolve_url_matches_urljoin(spark):
    base = "http://a.example/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y#s",
        "../g",
        "../../../g",
        "ftp://x/y",
    ]
    actual = evaluate(
        spark, lambda reference: resolve_url(reference, F.lit(base)), references
    )
    assert actual == [urljoin(base, reference) for reference in references]


def test_url_normalization_and_sort_keys(spark):
    urls = [
        "HTTPS://WWW.A.org:443/P q/?b=1&utm_id=2&a=3#top",
        "http://a.org",
        "a.org",
        None,
    ]
    assert evaluate(spark, address_of, urls) == [
        "a.org/P q?a=3&b=1",
        "a.org",
        None,
        None,
    ]
    assert evaluate(spark, sort_key_of, urls[1:] + ["http://M.a.org/P q?x#y"]) == [
        *("org,a)/", "", "", "org,a,m)/P%20q?x")
    ]
