"""URL filtering that follows redirects and canonical links, using only DataFrame operations.

A blocklist is easy to bypass with a mirror or a link shortener. URLs connected by redirects or
canonical links are therefore grouped into alias classes (connected components), and a page that
matches no rule inherits the verdict of its class.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    left,
    lit,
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
    translate,
    when,
)

from lakemart.errors import ParameterError
from lakemart.llm.components import connected_components
from lakemart.operators.joins import lookup_join
from lakemart.sources.frames import create_literal_df
from lakemart.sources.scratch import Scratch

ALLOW = "allow"
BLOCK = "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to skip any tags inside them.
_LINK_OR_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TARGET_PATTERN = r"""(?is)^link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET_PATTERN = r"""(?is)^meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^"'\s]+)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rows = [dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules]
    return create_literal_df(spark, rows, "verdict string, host string, path string")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest matching rule wins, and allow takes precedence on ties.

    A page with no matching rule is allowed if a rule allows any of its aliases, otherwise blocked
    if a rule blocks one, and otherwise gets ``default``. Aliases are linked transitively by the
    pages' canonical links and meta refreshes, and by ``redirects`` (``url``, ``target``) from a
    crawl log. They need not appear in ``pages``. Scheme and fragment are ignored when comparing them.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class`` and
    ``alias_rule``, the winning rule for the class. A URL that is null or has no ``://`` has an
    empty host and path, and no aliases. Null HTML has no links. Duplicate rows are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ParameterError(f"the default is {ALLOW} or {BLOCK}, not {default!r}")
    scratch = Scratch(pages.sparkSession)
    matcher = _RuleMatcher(rules, scratch)
    url = col("url").cast("string")
    parsed = scratch.store(
        pages.select(
            "page_id",
            url,
            _extract_link_targets(col("html").cast("string")).alias("targets"),
        )
    )
    links = parsed.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    aliases = scratch.store(_classify_aliases(links, matcher, scratch))

    page_urls = parsed.select(
        "page_id", *_host_and_path(url), _normalize_url(url).alias("node")
    )
    pages_with_rules = lookup_join(
        matcher.apply(page_urls), aliases, ["node"], profile=page_urls
    )
    is_allowed = coalesce("best.allows", "class_best.allows", lit(default == ALLOW))
    return pages_with_rules.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        col("component").alias("alias_class"),
        col("class_best.rule").alias("alias_rule"),
    )


class _RuleMatcher:
    """Matches URLs against any number of rules using only equi-joins."""

    def __init__(self, rules: DataFrame, scratch: Scratch) -> None:
        host = _ascii_lower(col("host"))
        path = coalesce("path", lit(""))
        self._scratch = scratch
        self._rules = scratch.store(
            rules.groupBy(host.alias("suffix"), path.alias("prefix")).agg(
                bool_or(col("verdict") == ALLOW).alias("allows")
            )
        )
        is_valid = col("verdict").isin(ALLOW, BLOCK) & (host != "")
        max_labels, n_invalid = rules.agg(
            F.max(size(split("host", r"\."))), count("*") - count_if(is_valid)
        ).first()
        if n_invalid:
            raise ParameterError(
                f"{n_invalid} rules lack a host, or neither {ALLOW} nor {BLOCK}"
            )
        self._most_labels = max_labels or 1
        lengths = collect_set(F.length("prefix")).alias("lengths")
        self._prefix_lengths = scratch.store(self._rules.groupBy("suffix").agg(lengths))

    def apply(self, urls: DataFrame) -> DataFrame:
        """Add ``best``, the winning rule for each row's ``host`` and ``path``, or null if none matches.

        Each URL is exploded into its host suffixes, then into path prefixes of only the lengths
        found in each suffix's rules. A host with many rules therefore costs no more than one with
        few.
        """
        suffixes = [
            substring_index("host", ".", -n) for n in range(1, self._most_labels + 1)
        ]
        host_suffixes = urls.select(
            "host", "path", explode(array_distinct(array(*suffixes))).alias("suffix")
        )
        candidates = lookup_join(
            host_suffixes, self._prefix_lengths, ["suffix"], "inner"
        )
        prefixes = transform("lengths", lambda length: left("path", length))
        candidates = candidates.withColumn("prefix", explode(array_distinct(prefixes)))
        matches = lookup_join(candidates, self._rules, ["suffix", "prefix"], "inner")
        rule = concat("suffix", "prefix")
        priority = struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
        best_matches = matches.groupBy("host", "path").agg(
            F.max(priority).alias("best")
        )
        return lookup_join(urls, self._scratch.store(best_matches), ["host", "path"])


def _classify_aliases(
    links: DataFrame, matcher: _RuleMatcher, scratch: Scratch
) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and that component's winning rule."""
    url = col("url")
    resolved_links = links.select(url, _resolve_url(col("target"), url).alias("target"))
    edges = resolved_links.select(
        _normalize_url(url).alias("a"), _normalize_url(col("target")).alias("b")
    )
    nodes = connected_components(edges)
    nodes_with_rules = matcher.apply(
        nodes.select("*", *_host_and_path(concat(lit("://"), "node")))
    )
    priority = struct("best.allows", "best.length", "best.rule")
    component_rules = (
        nodes_with_rules.filter(isnotnull("best"))
        .groupBy("component")
        .agg(F.max(priority).alias("class_best"))
    )
    return lookup_join(nodes, scratch.store(component_rules), ["component"])


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    return _ascii_lower(_part(url, 1)).alias("host"), _part(url, 2).alias("path")


def _normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and dot segments from a URL; return null if it has no host."""
    host, path = _host_and_path(url)
    normalized_path = (
        when(path == "", "/")
        .when(path.contains("/."), _remove_dot_segments(path))
        .otherwise(path)
    )
    return when(host != "", concat(host, normalized_path, _part(url, 3)))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _extract_link_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's first canonical link and first meta refresh."""
    tags = regexp_extract_all(html, lit(_LINK_OR_META_TAG_PATTERN))

    def extract_first(pattern: str) -> Column:
        matches = transform(tags, lambda tag: regexp_extract(tag, pattern, 1))
        return replace(get(array_remove(matches, ""), 0), lit("&amp;"), lit("&"))

    targets = array_compact(
        array(
            extract_first(_CANONICAL_TARGET_PATTERN),
            extract_first(_REFRESH_TARGET_PATTERN),
        )
    )
    return when(html.rlike("(?i)canonical|refresh"), targets)


def _resolve_url(target: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url``. Links with no host, such as ``mailto:``, return null."""
    host, path = _host_and_path(base_url)
    origin = concat(lit("://"), host)
    base_dir = when(path == "", "/").otherwise(regexp_extract(path, r"(?s)^(.*/)", 1))
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), lit(None))
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, path, target))
        .otherwise(concat(origin, base_dir, target))
    )
