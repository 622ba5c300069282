"""Allow or block pages by URL, including aliases of blocked URLs.

A blocked site is often reachable through other URLs. URLs linked by redirects or canonical tags
are therefore grouped into connected components, and a block on any member propagates to the rest.
A URL that is explicitly allowed by a rule stays allowed regardless of its aliases.

This module uses only built-in DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from briefsmith.llm import groups
from briefsmith.llm.columns import long_id
from briefsmith.llm.components import connected_components
from briefsmith.llm.storage import stored
from briefsmith.llm.urls import (
    normalized_url_key,
    extract_aliases,
    extract_host,
    lower_ascii,
    extract_path,
)
from briefsmith.runtime import frames

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, with `path` as a path prefix."""

    verdict: str
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small set of rules defined in code to the DataFrame `apply_url_rules` expects."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return frames.constant(spark, F.inline(typed_rows))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `allows` flag for each distinct matched `url`.

    Candidate host suffixes are limited to the label counts found in the rules, and candidate path
    prefixes to the lengths found in that suffix's rules. Both are matched with equi-joins.
    """
    host = lower_ascii(F.col("host"))
    normalized_rules = stored(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (host != ""))
        .groupBy(host.alias("suffix"), F.coalesce("path", F.lit("")).alias("prefix"))
        .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows"))
    )
    label_counts = normalized_rules.agg(
        F.collect_set(F.size(F.split("suffix", r"\.")))
    ).first()[0]
    prefix_lengths = normalized_rules.select(
        "suffix", F.length("prefix").alias("length")
    ).distinct()

    suffixes = F.array(
        *(F.substring_index("host", ".", -count) for count in label_counts)
    )
    rule_name = F.concat("suffix", "prefix")
    precedence = F.struct(
        F.length(rule_name), F.length("suffix"), "allows", rule_name.alias("rule")
    )
    url = F.col("url")
    return (
        urls.select(
            url, extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumn("suffix", F.explode(suffixes.cast("array<string>")))
        .join(prefix_lengths, "suffix")
        .withColumn("prefix", F.left("path", "length"))
        .join(normalized_rules, ["suffix", "prefix"])
        .groupBy(url)
        .agg(F.max(precedence).alias("best"))
        .select(url, "best.rule", "best.allows")
    )


def _find_blocked_aliases(links: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Propagate each component's minimum block rule, if any, to all its URLs as `blocked_by`."""
    blocked_nodes = (
        rule_matches.filter("NOT allows")
        .groupBy(normalized_url_key(F.col("url")).alias("node"))
        .agg(F.min("rule").alias("rule"))
    )
    members = connected_components(
        links.select(
            *(
                normalized_url_key(F.col(name)).alias(name)
                for name in ("source", "target")
            )
        )
    )
    blocked_roots = (
        blocked_nodes.join(members, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(F.min("rule").alias("blocked_by"))
    )
    blocked_members = groups.look_up(
        members, blocked_roots, "component", spread_by="node"
    ).dropna()
    return blocked_roots.toDF("address", "blocked_by").union(
        blocked_members.select("node", "blocked_by")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_by` for every page.

    `pages` has `page_id`, `url` and `html`; `rules` has `verdict`, `host` and `path`. Alias links
    come from the pages' canonical and refresh tags, and from `redirects`, a crawler log of `source`
    and `target` URLs. Links may pass through URLs that are not in `pages`, and rules apply to those
    as well.

    The longest matching rule determines the verdict and is reported in `rule`. Ties go to the
    longer host, then to an allow rule. A page with no matching rule is blocked if one of its
    aliases is, and `blocked_by` then holds the alias's rule. All other pages are allowed.

    A `url` that is null or has no `://` has an empty host and path, no rule and no aliases. A null
    `html` declares no aliases. Rules without a host or a valid verdict are ignored, and a null rule
    path matches all paths. Duplicate rows and rows with a null id each produce an output row. Other
    columns are ignored, and any of the inputs may be empty.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = stored(
        pages.select(
            long_id("page_id"),
            url.alias("url"),
            F.coalesce(normalized_url_key(url), F.lit("")).alias("address"),
            extract_aliases(url, F.col("html").cast("string")).alias("aliases"),
        )
    )
    links = parsed_pages.select(
        url.alias("source"), F.explode("aliases").alias("target")
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    all_urls = parsed_pages.select("url").union(
        links.select(F.explode(F.array("source", "target")))
    )
    rule_matches = stored(_match_longest_rules(all_urls, rules))

    with_rule = groups.look_up(
        parsed_pages.drop("aliases"), rule_matches, "url", spread_by="page_id"
    )
    with_blocked_by = groups.look_up(
        with_rule, _find_blocked_aliases(links, rule_matches), "address", "page_id"
    )
    is_allowed = F.coalesce("allows", F.col("blocked_by").isNull())
    return with_blocked_by.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(~is_allowed, F.coalesce("rule", "blocked_by")).alias("blocked_by"),
    )
