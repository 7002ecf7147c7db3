"""Alias-aware URL filtering, using only Spark SQL functions.

URLs are matched against host and path rules. Redirects and canonical links form a graph whose connected components
are alias groups, and a URL with no matching rule inherits the verdict of its group. This stops a blocked page from
reappearing under another URL, and never overrides an explicit allow.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tripweave.llm.columns import ascii_lower, text_or_empty
from tripweave.llm.corpus import read_corpus
from tripweave.operators.graphs import connected_components, distinct_nodes
from tripweave.operators.lookup import Lookup
from tripweave.operators.rows import collect_aggregates
from tripweave.workspace import spilled

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with `path` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


STANDARD_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_URL = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid)=|^$"
_IGNORED_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z))"
_DECLARED_TARGETS = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*[;,]\s*url\s*=\s*["']?([^"'\s>]+)""",
)
# URL variants that sites conventionally redirect: a www or mobile subdomain, an index page, a trailing slash.
_CONVENTIONAL_VARIANTS = (
    r"^(?:(?:www|m)\.(?=[^/?]+\.))?([^?]*?)(?:/index\.html?|/)?(\?.*)?\z"
)


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a short list of rules to the DataFrame that `filter_urls` expects."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rows))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    follow_conventions: bool = True,
) -> DataFrame:
    """Apply URL rules to each page, returning `page_id`, `url`, `host`, `path`, `rule`, `verdict` and `alias_of`.

    `rules` is a table of `UrlRule` rows and may be any size. The longest matching rule applies, and allow wins
    ties. A URL with no matching rule is blocked if any alias is blocked and none is explicitly allowed.
    `alias_of` identifies the alias group by its lexicographically smallest normalised URL.

    Aliases come from canonical links and meta refresh tags in `html`, from `redirects` (`url` to `target`), and, if
    `follow_conventions` is set, from conventional redirects. Alias chains may include URLs that are not in `pages`.

    A null URL, or one without `://`, has an empty host and path, no rule and no alias, and is allowed. Null or empty
    HTML adds no aliases, and rules and redirects containing nulls are ignored. There is one output row per input row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are dropped.
    """
    parsed_pages = spilled(
        pages.select(
            "page_id",
            "url",
            *_url_parts(col("url")),
            _extract_declared_targets().alias("targets")
        )
    )
    declared_links = parsed_pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        declared_links = declared_links.union(redirects.select("url", "target"))
    target = _resolve_url(col("target"), col("url"))
    edges = declared_links.select(
        _normalize_url(col("url")).alias("src"), _normalize_url(target).alias("dst")
    ).dropna()
    # Rules apply only to observed URLs, not to those inferred from redirect conventions.
    observed_urls = (
        parsed_pages.select("address").dropna().union(distinct_nodes(edges)).distinct()
    )
    if follow_conventions:
        edges = edges.union(
            observed_urls.select(
                "address", regexp_replace("address", _CONVENTIONAL_VARIANTS, "$1$2")
            )
        )
    edges = edges.where("src <> dst")

    components = connected_components(distinct_nodes(edges), edges).select(
        col("node").alias("address"), "lowest"
    )
    members = _with_matching_rule(observed_urls, rules).join(
        components.hint("merge"), "address", "left"
    )
    members = spilled(
        members.select(
            "address", "rule", "ruled", coalesce("lowest", "address").alias("alias_of")
        )
    )
    # "allow" sorts before "block", so taking the minimum per group gives an explicit allow precedence.
    group_verdicts = (
        members.dropna(subset="ruled")
        .groupBy("alias_of")
        .agg(F.min("ruled").alias("inherited"))
    )
    url_verdicts = spilled(Lookup(group_verdicts, ["alias_of"]).join(members, "left"))
    verdict = coalesce("ruled", "inherited", lit(ALLOW)).alias("verdict")
    page_verdicts = Lookup(url_verdicts, ["address"]).join(parsed_pages, "left")
    return page_verdicts.select(
        "page_id", "url", "host", "path", "rule", verdict, "alias_of"
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(regexp_extract(url, _URL, 1))


def _url_parts(url: Column) -> list[Column]:
    url = coalesce(url, lit(""))
    return [
        _extract_host(url).alias("host"),
        regexp_extract(url, _URL, 2).alias("path"),
        _normalize_url(url).alias("address"),
    ]


def _normalize_url(url: Column) -> Column:
    """Reduce a URL to its host, path and query, without tracking parameters. Return null if it has no host."""
    parameters = F.filter(
        split(regexp_extract(url, _URL, 3), "&"),
        lambda pair: ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(parameters, "&"), lit(""))
    return when(
        _extract_host(url) != "",
        concat_ws("?", concat(_extract_host(url), regexp_extract(url, _URL, 2)), query),
    )


def _extract_declared_targets() -> Column:
    markup = regexp_replace(text_or_empty("html"), _IGNORED_MARKUP, "")
    tags = array_join(
        regexp_extract_all(markup, lit(r"<(?i:link|meta)\s[^<>]*+>"), 0), ""
    )
    targets = concat(
        *(regexp_extract_all(tags, lit(pattern)) for pattern in _DECLARED_TARGETS)
    )
    return transform(targets, lambda target: replace(target, lit("&amp;"), lit("&")))


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve `target` against `base` to an absolute URL, without inheriting the scheme."""
    origin = concat(lit("://"), _extract_host(base))
    path = regexp_extract(base, _URL, 2)
    merged_path = concat(
        regexp_replace(path, r"/[^/]*\z", ""),
        lit("/"),
        regexp_extract(target, "^[^?#]*", 0),
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    resolved_path = aggregate(
        split(substr(merged_path, lit(2)), "/"), lit(""), apply_segment
    )
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, path, target))
        .when(
            target.rlike("^[^#]"),
            concat(origin, resolved_path, regexp_extract(target, "[?#].*", 0)),
        )
    )


def _with_matching_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each address's longest matching `rule`, and that rule's verdict as `ruled`."""
    valid_rules = rules.select(
        ascii_lower(col("host")).alias("suffix"), col("path").alias("prefix"), "verdict"
    )
    valid_rules = spilled(valid_rules.dropna().distinct())
    matches = Lookup(valid_rules, ["suffix", "prefix"]).join(
        _candidate_rule_keys(addresses, valid_rules)
    )
    rule = concat("suffix", "prefix")
    sort_key = struct(
        length(rule),
        col("verdict") == ALLOW,
        rule.alias("rule"),
        col("verdict").alias("ruled"),
    )
    best_matches = (
        matches.groupBy("address")
        .agg(F.max(sort_key).alias("best"))
        .select("address", "best.rule", "best.ruled")
    )
    return addresses.join(best_matches.hint("merge"), "address", "left")


def _candidate_rule_keys(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate the join keys (host `suffix`, path `prefix`) on which each address could match a rule.

    Paths are truncated only to the prefix lengths used by the rules for that host. An address therefore has at most
    one key per host suffix and path position, regardless of how many rules the site has.
    """
    max_labels = collect_aggregates(rules, F.max(size(split("suffix", r"\."))))[0] or 1
    host, path = (
        regexp_extract("address", "^([^/?]*)([^?]*)", group) for group in (1, 2)
    )
    suffixes = array_distinct(
        array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    )
    address_suffixes = addresses.select(
        "address", path.alias("path"), explode(suffixes).alias("suffix")
    )
    prefix_lengths = rules.groupBy("suffix").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    candidates = (
        Lookup(prefix_lengths, ["suffix"])
        .join(address_suffixes)
        .withColumn("cut", explode("lengths"))
    )
    valid_candidates = candidates.where(col("cut") <= length("path"))
    return valid_candidates.select(
        "address", "suffix", left("path", "cut").alias("prefix")
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the standard rules allow or block each page's URL, directly or through an alias."""
    page_verdicts = filter_urls(
        read_corpus(spark, data_dir, "pages"), create_rule_table(spark, STANDARD_RULES)
    )
    return page_verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "alias_of"
    )
