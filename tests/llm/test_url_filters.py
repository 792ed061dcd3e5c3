"""URL filter tests. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from meterproof.llm import jobs
from meterproof.llm.path_templates import TreeSettings, path_shape
from meterproof.llm.url_filters import filter_urls, build_rule_table
from tests.llm.corpora import (
    sort_rows,
    collect_sorted,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def run_url_filter(spark, rows, rules=(), **settings):
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, label boolean")
    )
    return filter_urls(
        pages_df,
        build_rule_table(spark, rules),
        F.col("label"),
        TreeSettings(**settings),
    )


def reference_rule_match(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule), rule, verdict)
        for verdict, rule in jobs.URL_RULES
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_job_matches_reference_rule_matching(spark, sample_dir):
    urls = read_stored_rows(sample_dir, "pages", "page_id", "url")
    actual = collect_sorted(jobs.url_verdicts(spark, sample_dir))
    for row, expected in zip(
        actual,
        sort_rows((n, *reference_rule_match(url)) for n, url in urls),
        strict=True,
    ):
        assert row[:4] == expected[:4]
        assert row[4] == (
            expected[4] if row[3] else "block" if row[6] >= 0.7 else "allow"
        )


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.com/en/no-scheme",
        "://",
        "http://EXAMPLE.com/en/x?to=https://a.net/es/",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/x",
        "http://example.com",
        "http://example.com:80/en/",
        "http://É.net/EN/#/es/",
        "http://a.net?x=/es/",
        "http://a.net/es/\nx",
        "http://" + "a." * 20_000 + "net/fr" + "/b" * 50_000,
    ]
    rows = [
        *((n, url, None) for n, url in enumerate(urls)),
        *[(None, urls[4], None)] * 2,
    ]
    result_df = run_url_filter(spark, rows, jobs.URL_RULES, max_depth=2)
    expected = sort_rows((n, *reference_rule_match(url)) for n, url, _ in rows)
    assert (
        collect_sorted(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_replaces_numbers_and_identifiers_with_placeholders(spark):
    path = F.lit("/post-12/550e8400-e29b-41d4-a716-446655440000/feed.html")
    assert (
        spark.range(1).select(path_shape(path)).first()[0] == "/post-{n}/{id}/feed.html"
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_templates_generalize_merge_and_block_unseen_urls(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    names = [a + b for a in "ghijkl" for b in "mnopq"]
    sections = {"news": False, "docs": False, "ads": True, "promo": True}
    pages = [
        (f"a.org/{section}/{n}", is_bad)
        for section, is_bad in sections.items()
        for n in range(30)
    ]
    pages += [
        (f"b.org/{name}/{suffix}", suffix == "spam")
        for name in names
        for suffix in ("bio", "spam")
    ]
    pages += [("c.org/ads/1", True), ("a.org/ads/77", None)]
    unseen_urls = [
        "a.org/ads/99",
        "a.org/news/99",
        "b.org/new/spam",
        "b.org/new/bio",
        "c.org/ads/2",
    ]
    rows = [(-1, f"http://{url}", is_bad) for url, is_bad in pages]
    rows += [(n, f"http://{url}", None) for n, url in enumerate(unseen_urls)]
    results = run_url_filter(spark, rows, [("allow", "a.org/ads/77")]).collect()
    predictions = {
        row.page_id: (row.template, row.verdict) for row in results if row.page_id >= 0
    }
    assert predictions == {
        0: ("/{ads,...}/{n}", "block"),
        1: ("/{docs,...}/{n}", "allow"),
        2: ("/*/spam", "block"),
        3: ("/*/bio", "allow"),
        4: ("/*/*", "allow"),
    }
    assert [row.verdict for row in results if row.rule] == ["allow"]


@pytest.mark.parametrize("depth", [7, 300])
def test_detects_spam_section_at_any_path_depth(spark, depth):
    prefix = "/x" * depth
    names = [a + b for a in "ghijkl" for b in "mnopq"]
    pages = [
        (-1, f"{name}/{suffix}", suffix == "spam")
        for name in names
        for suffix in ("bio", "spam")
    ]
    pages += [(0, "new/spam", None), (1, "new/bio", None), (2, "", None)]
    result_df = run_url_filter(
        spark,
        [(n, f"http://a.org{prefix}/{subpath}", label) for n, subpath, label in pages],
    )
    assert collect_sorted(
        result_df.where("page_id >= 0"), "page_id", "template", "verdict"
    ) == [
        (0, f"{prefix}/*/spam", "block"),
        (1, f"{prefix}/*/bio", "allow"),
        (2, prefix, "allow"),
    ]


def test_very_long_paths_are_not_truncated(spark):
    n_segments = 20_000
    rows = [(0, "http://a.org" + "/x" * n_segments, True)] * 5
    rows += [(1, "http://b.org" + f"/{name}" * n_segments, False) for name in "ghijk"]
    rows += [
        (2, "http://c.org/x", False),
        (3, "http://c.org" + "/x" * n_segments, True),
    ]
    actual = collect_sorted(
        run_url_filter(spark, rows), "page_id", "template", "purity"
    )
    templates = ["/x" * n_segments, "/*" * n_segments, "/*", "/*" * n_segments]
    purities = [7.5 / 10, 2.5 / 10, 3.5 / 7, (1 + 5 * 2.5 / 6) / 6]
    assert actual == [(n, templates[n], pytest.approx(purities[n])) for n, _, _ in rows]


def test_query_plans_contain_no_python_udfs(spark, monkeypatch):
    plans = []
    original_write = type(spark.range(0)).write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan))
    run_url_filter(spark, [(1, "http://a.org/x", True)]).write.format("noop").mode(
        "append"
    ).save()
    assert len(plans) > 1 and not re.search("Python|Pandas|InArrow", "".join(plans))


def test_handles_empty_input(spark):
    assert run_url_filter(spark, []).isEmpty()
