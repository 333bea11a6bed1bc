"""Allow and block rules for URLs, extended to the other addresses of the same page.

Redirects and canonical links say that two addresses are one page, and the connected components of those links are
classes of aliases. A block on one address spreads to the aliases that have no rule of their own, so a mirror or a
shortened link does not bring a blocked page back. An explicit allow takes precedence: it keeps its own address, and
stops the spreading in its class. Only built-in functions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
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
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from footfall.operators.graphs import connected_components
from footfall.operators.joins import skew_safe_join
from footfall.operators.salting import (
    SALT,
    SALTS_IN_USE,
    replicate_per_salt,
    salts_in_use,
    with_group_totals,
    with_salt,
)
from footfall.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Comments and scripts match without a capture, so tags inside them are passed over.
_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
_REFRESH_TARGET = r"""(?i)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """For each row of ``page_id``, ``url`` and ``html``: its ``host``, ``path``, ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It fits that host and its subdomains if the page's path
    starts with its own. The longest rule wins, and of two equally long ones the allow. A page without a rule is
    blocked if an alias is blocked by a rule and none is allowed by one; ``alias_rule`` names the rule that decided.

    A url that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null html has no
    links. A rule without a host or verdict is ignored, and one without a path fits every path. Ids may be null,
    repeated rows stay repeated, an empty table gives no rows, and other columns are ignored.

    Args:
        redirects: A crawler's HTTP redirects, as ``url`` and ``location``, besides those that the html holds.
    """
    pages = pages.select(
        "page_id",
        extract_address(col("url")).alias("address"),
        _extract_declared_aliases().alias("links"),
    )
    pages = with_salt(materialize(pages, "pages"), "page_id")
    visited = pages.groupBy("address").agg(salts_in_use())
    classes = connected_components(_build_alias_edges(pages, redirects)).toDF(
        "address", "class"
    )

    addresses = visited.join(classes, "address", "full").withColumn(
        "class", coalesce("class", "address")
    )
    addresses = materialize(
        addresses.join(_match_best_rules(addresses, rules), "address", "left"),
        "addresses",
    )
    strongest = F.max(when(isnotnull("rule"), struct("allows", "rule"))).alias(
        "strongest"
    )
    decided = with_group_totals(addresses, ["class"], strongest, spread_by="address")

    allowed = coalesce("allows", "strongest.allows", lit(True))
    return pages.join(
        replicate_per_salt(decided.filter(isnotnull(SALTS_IN_USE))), ["address", SALT]
    ).select(
        "page_id",
        extract_host(col("address")).alias("host"),
        extract_path(col("address")).alias("path"),
        "rule",
        when(allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        when(isnull("rule"), col("strongest.rule")).alias("alias_rule"),
    )


def extract_address(url: Column) -> Column:
    """What follows a url's first ``://``, without its fragment and with A to Z in lower case in the host."""
    rest = regexp_extract(coalesce(url, lit("")), "://([^#]*)", 1)
    host = translate(extract_host(rest), string.ascii_uppercase, string.ascii_lowercase)
    return concat(host, regexp_replace(rest, "^[^/?]+", ""))


def extract_host(address: Column) -> Column:
    return regexp_extract(address, "^[^/?]*", 0)


def extract_path(address: Column) -> Column:
    return regexp_extract(address, "^[^/?]*([^?]*)", 1)


def resolve_link(link: Column, base: Column) -> Column:
    """The address that ``link`` names on the page at the address ``base``; null if it names no other web page."""
    link = regexp_replace(
        replace(link, lit("&amp;"), lit("&")), r"(?s)^\s+|#.*|(?<!\s)\s+$", ""
    )
    path = regexp_extract(link, "^[^?]*", 0)
    query = regexp_extract(link, r"(?s)\?.*", 0)
    path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(
            concat(regexp_extract(extract_path(base), "(?s)^(.*)/", 1), lit("/"), path)
        )
    )
    return (
        when(
            link.rlike("^(?i)(https?:)?//"),
            extract_address(regexp_replace(link, "^[^/]*", ":")),
        )
        .when((link == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .otherwise(concat(extract_host(base), _remove_dot_segments(path), query))
    )


def _remove_dot_segments(path: Column) -> Column:
    def step(walked: Column, segment: Column) -> Column:
        parent = regexp_extract(walked, "(?s)^(.*)/", 1)
        return (
            when(segment == "..", parent)
            .when(segment == ".", walked)
            .otherwise(concat_ws("/", walked, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    return aggregate(segments, lit(""), step)


def _extract_declared_aliases() -> Column:
    """The targets of the canonical links and the refresh redirects in a page's html."""

    def target(tag: Column) -> Column:
        is_canonical = tag.rlike("^(?i)link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("^(?i)meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
        )
        return when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )

    return array_compact(
        transform(array_remove(regexp_extract_all("html", lit(_TAGS), 1), ""), target)
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return regexp_replace(value, "^[\"']", "")


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Declared links, and an edge from each address to its plain spelling: no login, usual port or final dot."""
    links = pages.select("address", explode("links").alias("link"))
    if redirects is not None:
        links = links.union(redirects.select(extract_address(col("url")), "location"))
    edges = links.select(
        col("address").alias("source"),
        resolve_link(col("link"), col("address")).alias("target"),
    )
    edges = materialize(edges, "aliases")
    ends = edges.select(explode(array("source", "target")).alias("source")).union(
        pages.select("address")
    )
    host = regexp_replace(extract_host(col("source")), r"(?s)^.*@|\.?(:80|:443)?$", "")
    plain = concat(host, lit("/"), regexp_replace("source", "^[^/?]*/?", ""))
    edges = edges.union(ends.select("source", plain))
    return edges.filter(
        (extract_host(col("source")) != "") & (extract_host(col("target")) != "")
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ``address`` that a rule fits, with the winning ``rule`` and whether it ``allows``."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        lower("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        (col("verdict") == ALLOW).alias("allows"),
    )
    most_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    hosts = addresses.select("address", extract_host(col("address")).alias("host"))
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, most_labels + 1)))
    )
    fitting = skew_safe_join(
        hosts.select("address", explode(domains).alias("domain")), rules, ["domain"]
    )
    fitting = fitting.filter(startswith(extract_path(col("address")), "prefix"))
    rule = concat("domain", "prefix")
    best = F.max(struct(length(rule).alias("length"), "allows", rule.alias("rule")))
    return (
        fitting.groupBy("address")
        .agg(best.alias("best"))
        .select("address", "best.rule", "best.allows")
    )
