"""Test URL filter rules, link extraction and alias resolution. All URLs and pages are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from isobeat.llm.queries import URL_RULES, url_verdicts
from isobeat.llm.url_filter import classify_pages, extract_page_links
from isobeat.llm.urls import resolve, normalize_url
from tests.llm.odd_corpus import lowercase_ascii
from tests.support import get_physical_plan, collect_rows, create_df

PAGE_SCHEMA = "page_id long, url string, html string"
RULE_SCHEMA = "action string, host string, path string"


def compute_expected_decision(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lowercase_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), action == "allow", domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])


def test_url_verdicts_apply_rules_without_python_udfs(spark, sample_dir, sample_rows):
    result = url_verdicts(spark, sample_dir)
    pages = sorted((page["page_id"], page["url"]) for page in sample_rows("pages"))
    expected = [
        (page_id, *compute_expected_decision(url, URL_RULES)) for page_id, url in pages
    ]
    assert (
        collect_rows(result, "page_id", "host", "path", "rule", "verdict") == expected
    )
    assert "Python" not in get_physical_plan(result)


def test_handles_edge_case_urls_duplicate_pages_and_column_collisions(spark):
    urls = [
        None,
        "",
        "net/es/",
        "https://A.EXAMPLE.com/en/1",
        "http://www.example.com/en/2?x",
    ]
    urls += ["x://notexample.com/en/3", "https://example.com", "https://a.net:80/es/4"]
    urls += [
        "https://a.net/ES/5",
        "https://É.net/es/#a://b",
        "https://a.org?u=http://b.net/es/",
    ]
    urls += [
        "https://" + "a." * 20_000 + "net/fr/" + "x" * 100_000,
        "https://a.org/tie",
        None,
    ]
    urls += ["://net/fr/"]
    rules = [*URL_RULES, ("block", "a.org", "/t"), ("allow", "org", "/tie")]
    rows = [(n % 9 or None, url, None) for n, url in enumerate(urls + urls[3:5])]
    extra_columns = dict.fromkeys(["Host", "row", "action", "target"], lit("mine"))
    pages = create_df(spark, rows, PAGE_SCHEMA).withColumns(extra_columns)
    edge_case_rules = [("block", None, "/"), (None, "org", "/"), rules[0]]

    classified = classify_pages(
        pages, create_df(spark, rules + edge_case_rules, RULE_SCHEMA)
    ).collect()
    assert len(classified) == len(rows)
    for page in classified:
        assert (
            page.host,
            page.path,
            page.rule,
            page.verdict,
        ) == compute_expected_decision(page.url, rules)
        assert page.row == page.action == page.target == "mine"


@pytest.mark.parametrize("large", [False, True])
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    pages = {
        "https://hop.test/0": (None, "block"),
        "http://HOP.test/3/?utm_source=feed#top": (None, "block"),
        "https://hop.test/3?page=2": (None, "allow"),
        "https://mirror.test/a": (
            '<link rel="canonical" href="//hop.test/1">',
            "block",
        ),
        "https://mirror.test/b/c": (
            "<meta http-equiv=refresh content='0; url=../a'>",
            "block",
        ),
        "https://good.test/": (
            '<link rel="canonical" href="https://bad.test/x">',
            "allow",
        ),
        "https://clean.test/": (
            '<link rel="canonical" href="https://other.test/">',
            "allow",
        ),
    }
    hops = [f"https://hop.test/{n}" for n in range(5)] + ["https://bad.test/x"]
    links = [*zip(hops, hops[1:]), (hops[2], hops[0])]
    links += [(None, hops[0]), ("https://clean.test/", None)]
    classified = classify_pages(
        create_df(
            spark, [(0, url, html) for url, (html, _) in pages.items()], PAGE_SCHEMA
        ),
        create_df(
            spark,
            [("block", "BAD.test", None), ("allow", "good.test", "/")],
            RULE_SCHEMA,
        ),
        create_df(spark, links, "url string, target string"),
    ).collect()
    assert {page.url: page.verdict for page in classified} == {
        u: v for u, (_, v) in pages.items()
    }
    assert {page.blocked_alias for page in classified if page.verdict == "block"} == {
        hops[-1]
    }


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    html = """
        <!-- <link rel="canonical" href="/comment"> -->
        <script>"<link rel=canonical href=/js>"</script>
        <link rel="stylesheet" href="/style"><meta name="refresh" content="0;url=/named">
        <LINK data-href="/no" HREF='/one?a=1&amp;b=2' REL="Canonical"/><link rel=canonical href="">
        <meta content="5; URL='two'" http-equiv="Refresh"><meta http-equiv=refresh content=30>
    """
    page = create_df(
        spark, [(1, "https://a.test/dir/page", "x" * 500_000 + html)], PAGE_SCHEMA
    )
    expected = [("https://a.test/dir/two",), ("https://a.test/one?a=1&b=2",)]
    assert collect_rows(extract_page_links(page), "target") == expected


def test_reference_resolution_matches_urljoin(spark):
    references = (
        "g ./g g/ /g //g/h ?y g?y#s . .. ../g ../../../g g/../h http://x/y".split()
    )
    rows = [
        (base, ref) for base in ("http://a/b/c/d?q", "https://a") for ref in references
    ]
    df = create_df(spark, rows, "base string, ref string")
    actual = df.withColumn("target", resolve(col("base"), col("ref")))
    assert collect_rows(actual) == sorted(
        (base, ref, urljoin(base, ref)) for base, ref in rows
    )


def test_normalize_url_preserves_page_identifying_components(spark):
    expected = {
        "HTTP://A.test/Path/?utm_a=1&id=2&gclid=3#top": "https://a.test/Path?id=2",
        "https://a.test/?utm_a=1&utm_b=2": "https://a.test",
        "ftp://a.test/": None,
    }
    urls = create_df(spark, zip(expected), "url string")
    assert dict(urls.select("url", normalize_url(col("url"))).collect()) == expected


def test_handles_empty_pages_or_rules(spark):
    pages = create_df(spark, [(1, "https://a.net/es/", "")], PAGE_SCHEMA)
    rules = create_df(spark, [], RULE_SCHEMA)
    assert collect_rows(classify_pages(pages, rules), "rule", "verdict") == [
        (None, "allow")
    ]
    assert (
        classify_pages(pages.limit(0), create_df(spark, URL_RULES, RULE_SCHEMA)).count()
        == 0
    )
