"""URL allowlist and blocklist filtering with alias propagation, using only built-in DataFrame functions.

Redirects and canonical links group URLs into connected components. If a rule blocks one URL in a
component, all its aliases are blocked too, except those that a rule explicitly allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from touchcredit.llm.columns import ascii_lower, text_or_empty, url_host, url_path
from touchcredit.llm.components import connected_components
from touchcredit.operators.skew import broadcast_if_small, salted_join
from touchcredit.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

# HTML comments and scripts are matched only so that the tags inside them are skipped.
LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid)="


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Build a (`rule`, `verdict`) DataFrame from a few rules like `example.org/news/`. Read large lists from files."""
    rule = explode(lit([*allow, *block]).cast("array<string>")).alias("rule")
    verdict = when(col("rule").isin(list(allow)), ALLOW).otherwise(BLOCK)
    return spark.range(1, numPartitions=1).select(rule).withColumn("verdict", verdict)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) as allowed or blocked.

    The result has the columns `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias`.

    A rule matches URLs on its host and all subdomains by path prefix. The longest rule takes precedence,
    and ties go to allow rules. A page with no matching rule is blocked if it has a `blocked_alias`.
    Aliases come from the pages' canonical links and meta refresh tags, and from `redirects` (`url`, `target`).
    They are transitive, including through URLs that are not in `pages`.

    A URL that is null or lacks `://` has an empty host and path, has no aliases, and is allowed. Null HTML
    has no links. Duplicate rows and null ids are preserved, and empty input gives an empty result.
    """
    page_links = checkpoint(
        pages.select(
            "page_id",
            col("url").cast("string"),
            _extract_declared_urls().alias("targets"),
        )
    )
    edges = page_links.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    edges = checkpoint(
        edges.select("url", resolve_url(col("url"), col("target")).alias("target"))
    )

    urls = (
        page_links.select("url")
        .union(edges.select(explode(array("url", "target"))))
        .dropna()
        .distinct()
    )
    roots = connected_components(
        edges.select(canonicalise_url(col("url")), canonicalise_url(col("target")))
    )
    nodes = (
        _with_best_rule(urls, rules)
        .withColumn("node", canonicalise_url(col("url")))
        .where(isnotnull("node"))
    )
    with_roots = salted_join(checkpoint(nodes), roots, "node", "left", by="url")
    members = checkpoint(
        with_roots.select(
            "url", "rule", "verdict", coalesce("root", "node").alias("component")
        )
    )
    blocked_aliases = (
        members.where(col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("url").alias("alias"))
    )
    url_verdicts = salted_join(
        members, checkpoint(blocked_aliases), "component", "left", by="url"
    )

    blocked_alias = when(isnull("rule"), col("alias"))
    page_urls = page_links.select("page_id", coalesce("url", lit("")).alias("url"))
    return salted_join(page_urls, url_verdicts, "url", "left", by="page_id").select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        blocked_alias.alias("blocked_alias"),
    )


def canonicalise_url(url: Column) -> Column:
    """Normalise a URL by stripping the parts that routine redirects change. Return null if it has no host.

    These are the scheme, `www.`, a default port, a trailing slash, tracking parameters and the fragment.
    """
    host = regexp_replace(url_host(url), r"^www\.|:(?:80|443)\z", "")
    parameters = split(regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    query = array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAMETER)),
        "&",
    )
    return when(
        url_host(url) != "",
        concat(host, regexp_replace(url_path(url), r"/\z", ""), lit("?"), query),
    )


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` against `base` to an absolute URL."""
    target_path = regexp_extract(target, r"^[^?#]*", 0)
    base_dir = regexp_extract(url_path(base), r"(?s)^(.*)/", 1)
    path = (
        when(target_path.startswith("/"), target_path)
        .when(target_path == "", url_path(base))
        .otherwise(concat(base_dir, lit("/"), target_path))
    )
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(substring_index(base, "//", 1), target))
        .when((target == "") | target.startswith("#"), base)
        .otherwise(
            concat(
                origin,
                _remove_dot_segments(path),
                regexp_extract(target, r"(?s)[?#].*", 0),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)^(.*)/", 1)
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", parent)
            .otherwise(concat(acc, segment))
        )

    return aggregate(regexp_extract_all(path, lit("/[^/]*"), 0), lit(""), apply_segment)


def _extract_declared_urls() -> Column:
    """Extract the unresolved URLs from a page's canonical links and meta refresh tags."""

    def get_attribute(tag: Column, name: str) -> Column:
        value = regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
        )
        return btrim(value, lit("\"' \t\r\n"))

    def extract_target(tag: Column) -> Column:
        refresh_url = regexp_extract(
            get_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"'\s]+)""", 1
        )
        canonical_url = when(
            get_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b"),
            get_attribute(tag, "href"),
        )
        raw_url = canonical_url.when(
            lower(get_attribute(tag, "http-equiv")) == "refresh", refresh_url
        )
        return replace(raw_url, lit("&amp;"), lit("&"))

    tags = array_remove(
        regexp_extract_all(text_or_empty("html"), lit(LINK_OR_META_TAG), 1), ""
    )
    return F.filter(transform(tags, extract_target), lambda url: url != "")


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to each distinct `url`, or nulls if no rule matches."""
    parsed_rules = rules.where(col("verdict").isin(ALLOW, BLOCK)).select(
        "rule",
        "verdict",
        ascii_lower(substring_index("rule", "/", 1)).alias("rule_host"),
        regexp_extract("rule", "(?s)/.*", 0).alias("rule_path"),
    )
    rule_count, max_labels = parsed_rules.agg(
        count("*"), F.max(size(split("rule_host", r"\.")))
    ).first()
    depths = sequence(lit(1), lit(max_labels or 1))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    parsed_urls = urls.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    join_condition = (col("domain") == col("rule_host")) & col("path").startswith(
        col("rule_path")
    )
    url_domains = parsed_urls.withColumn("domain", explode(array_distinct(domains)))
    matches = url_domains.join(
        broadcast_if_small(parsed_rules, rule_count), join_condition
    )
    best_rule = F.max(
        struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    ).alias("best")
    return urls.join(
        matches.groupBy("url")
        .agg(best_rule)
        .select("url", "best.rule", "best.verdict"),
        "url",
        "left",
    )
