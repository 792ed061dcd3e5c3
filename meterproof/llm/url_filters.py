"""URL filtering with explicit allow/block rules, falling back to learned path templates."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.llm.path_templates import TreeSettings, learn_templates, path_shape
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host (first ``://`` up to a slash, query or fragment), lowercasing A to Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias("host")


def url_path(url: Column) -> Column:
    """Extract the path, excluding any query string or fragment."""
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2
    ).alias("path")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build ``verdict, host, path`` rows from a few pairs like ``("block", "example.com/ads/")``."""
    rule_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(rule_array).alias("rule"))
        .selectExpr(
            "rule[0] AS verdict",
            "substring_index(rule[1], '/', 1) AS host",
            "regexp_extract(rule[1], '/.*', 0) AS path",
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` per ``page_id, url`` row.

    A rule (``verdict, host, path``) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins, and ties resolve to ``block``. A page with no matching
    rule is blocked if its template's purity is at least ``settings.reject_from``. Purity is
    computed from ``is_bad``, an expression over ``pages`` that is null for unlabeled pages. Without
    labels, only rules can block a page.

    A null URL, or one without ``://``, has an empty host and path. Rows with a null or duplicate
    ``page_id`` are classified like any others, and each counts as a page. Other columns are
    ignored, and empty input gives an empty result.
    """
    url = F.col("url")
    label = F.lit(None) if is_bad is None else is_bad
    parsed = pages.select(
        "page_id", url_host(url), url_path(url), label.alias("is_bad")
    )
    derived_cols = {
        "is_bad": F.col("is_bad").cast("boolean"),
        "shape": path_shape(F.col("path")),
    }
    parsed = materialize(parsed.withColumns(derived_cols))

    templates = materialize(learn_templates(parsed, settings))
    joined = skew_aware_join(
        templates, _rules_by_host(templates, rules), "host", "left"
    )
    joined = skew_aware_join(parsed, materialize(joined), ["host", "shape"])
    matching_rules = F.filter("rules", lambda rule: F.startswith("path", rule["path"]))
    learned_verdict = F.when(
        F.col("purity") >= settings.reject_from, "block"
    ).otherwise("allow")
    return joined.withColumn("best", F.array_max(matching_rules)).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", learned_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host, rules``, collecting the rules for each host and its parent domains."""
    max_labels = rules.selectExpr(r"max(size(split(host, '\\.')))").first()[0] or 1
    domains = F.array(
        *(F.substring_index("host", ".", -n - 1) for n in range(max_labels))
    )
    hosts = hosts.select("host").distinct()
    hosts = hosts.withColumn("domain", F.explode(F.array_distinct(domains)))
    domain_rules = rules.selectExpr(
        "host AS domain",
        "struct(length(host || path) AS length, verdict, host || path AS rule, path) AS rule",
    )
    matched = skew_aware_join(hosts, materialize(domain_rules), "domain")
    return materialize(
        matched.groupBy("host").agg(F.collect_set("rule").alias("rules"))
    )
