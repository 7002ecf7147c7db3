import re

from tests.llm.samples import (
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm.url_filters import (
    STANDARD_RULES,
    UrlRule,
    filter_urls,
    create_rule_table,
    url_report,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def brute_force(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in STANDARD_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        (host, path, rule.host + rule.path, rule.verdict)
        if rule
        else (host, path, None, "allow")
    )


def canonical_link_html(target):
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_edge_case_url_parsing_and_verdicts_match_brute_force(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "x://com",
        "x://com/",
        "http://a.NET/es/",
    ]
    urls += ["http://planet/es/", "http://.net/fr/"]
    urls += [
        "http://Ä.net/fr/\nx?y#z",
        "http://net?/es/",
        "http://a.example.com/EN/",
        "http://example.com:80/en/",
    ]
    urls += [
        "http://a.www.example.com/en/1",
        "http://awww.example.com/en/2",
        "a://b.org/?c=d://net/es/",
    ]
    urls += ["http://" + "a." * 20_000 + "net/es/" + "b" * 100_000]
    rows = [(i, url, None) for i, url in enumerate(urls)] + [
        (None, urls[7], ""),
        (7, urls[7], "<link " * 50_000),
    ]
    pages = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "verdict", "address"
    )
    result = filter_urls(pages, create_rule_table(spark, STANDARD_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(result, [(page_id, *brute_force(url)) for page_id, url, _ in rows])


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, as_if_large):
    # These URLs are synthetic test data.
    expected = {
        ("http://a.net/es/1", None): "block",
        ("http://b.org/copy", canonical_link_html("https://A.net/es/1#top")): "block",
        (
            "http://b.org/x/y/z",
            '<meta http-equiv="Refresh" content="0; url=../../copy?utm_source=feed">',
        ): "block",
        ("http://b.org/other", canonical_link_html("/x/y/z")): "block",
        ("https://www.b.org/copy/index.html", None): "block",
        ("http://c.org/hop0", None): "block",
        ("http://d.org/", canonical_link_html("//unseen.net/fr/")): "block",
        (
            "http://e.org/",
            f"<!-- {canonical_link_html('http://a.net/es/1')} -->",
        ): "allow",
        ("http://b.org/copy?page=2", None): "allow",
        ("http://f.com/ok", canonical_link_html("http://f.net/es/2")): "allow",
        ("http://f.net/es/2", None): "block",
        ("http://f.org/", canonical_link_html("http://f.net/es/2")): "allow",
        ("http://g.org/a", canonical_link_html("b")): "allow",
        ("http://g.org/b", canonical_link_html("a")): "allow",
        (None, canonical_link_html("http://a.net/es/1")): "allow",
    }
    hops = [f"http://c.org/hop{i}" for i in range(30)] + ["http://a.net/es/1"]
    redirects = table(
        spark,
        [*zip(hops, hops[1:], strict=False), (None, hops[0])],
        "url string, target string",
    )
    pages = table(spark, [(i, *page) for i, page in enumerate(expected)], PAGES_SCHEMA)
    result = filter_urls(pages, create_rule_table(spark, STANDARD_RULES), redirects)
    assert_same_rows(
        result.select("url", "verdict"),
        [(url, verdict) for (url, _), verdict in expected.items()],
    )


def test_allow_rule_takes_precedence_on_tie(spark):
    rules = [
        UrlRule("block", "A.org", "/"),
        UrlRule("allow", "a.org", "/"),
        UrlRule("block", None, "/x"),
    ]
    result = filter_urls(
        table(spark, [(1, "http://a.org/x", "")], PAGES_SCHEMA),
        create_rule_table(spark, rules),
    )
    assert_same_rows(result.select("rule", "verdict"), [("a.org/", "allow")])


def test_host_with_many_rules_and_pages_avoids_join_explosion(spark):
    # Joining 50,000 rules to 50,000 pages on the same host would produce 2.5 billion rows.
    ids = spark.range(50_000)
    verdict_expr = "IF(id % 3 = 0, 'block', 'allow')"
    rules = ids.selectExpr(
        f"{verdict_expr} AS verdict", "'big.org' AS host", "concat('/', id) AS path"
    )
    pages = ids.selectExpr(
        "id AS page_id", "concat('http://a.big.org/', id, '/x') AS url", "'' AS html"
    )
    result = filter_urls(pages, rules).withColumnRenamed("page_id", "id")
    assert (
        result.where(
            f"rule = concat('big.org/', id) AND verdict = {verdict_expr}"
        ).count()
        == 50_000
    )


def test_empty_tables(spark):
    assert (
        filter_urls(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark, STANDARD_RULES)
        ).collect()
        == []
    )
    result = filter_urls(
        table(spark, [(1, "x://net/es/a", "")], PAGES_SCHEMA),
        create_rule_table(spark, []),
    )
    assert_same_rows(result.select("verdict"), [("allow",)])


def test_report_matches_brute_force(spark, sample_dir):
    expected = [
        (page_id, *brute_force(url))
        for page_id, url in read_sample_rows(sample_dir, "pages", "page_id", "url")
    ]
    assert_same_rows(url_report(spark, sample_dir).drop("alias_of"), expected)
