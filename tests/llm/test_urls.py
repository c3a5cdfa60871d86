"""Tests for URL rules and path templates. All URLs are synthetic."""

from pyspark.sql.functions import col

from ridelens.llm.queries import URL_RULES, url_verdicts
from ridelens.llm.urls import UrlRule, filter_urls
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.support import assert_rows, get_physical_plan

NAMES = sorted(set(corpus.generate_words(1, 40)))


def run_url_filter(spark, labelled_urls, rules=()):
    pages = create_local_df(spark, labelled_urls, "url string, is_bad boolean")
    return {
        row.url: (row.template, row.verdict)
        for row in filter_urls(pages, rules, col("is_bad")).collect()
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?q=/x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("https://net/", "net", "/", "net/", "block"),
        ("https://other.net", "other.net", "", None, "allow"),
        ("https://other.net?to=/en/", "other.net", "", None, "allow"),
        ("https://example.net:80/de/", "example.net:80", "/de/", None, "allow"),
        (
            "ftp://m.example.com/de/a://b",
            "m.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("x://É.ORG/fr/\nnext", "É.org", "/fr/\nnext", "org/fr/", "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_local_df(spark, [case[:1] for case in cases], "url string")
    assert_rows(filter_urls(pages, URL_RULES).drop("template", "purity"), cases)


def test_variable_segments_become_wildcards_and_propagate_labels(spark, no_broadcasts):
    tags = [
        (f"http://a.test/tag/{name}/page/{i}", True if i < 20 else None)
        for i, name in enumerate(NAMES)
    ]
    posts = [
        (f"http://a.test/post/{name}/page/{i}", False if i < 20 else None)
        for i, name in enumerate(NAMES)
    ]
    other_host_pages = [
        (f"http://b.test/tag/{NAMES[0]}/page/1", None),
        ("http://b.test/0123456789abcdef-0a/x7", None),
    ]
    results = run_url_filter(spark, tags + posts + other_host_pages)
    assert {results[url] for url, _ in tags} == {("a.test/tag/*/page/{n}", "block")}
    assert {results[url] for url, _ in posts} == {("a.test/post/*/page/{n}", "allow")}
    assert [results[url] for url, _ in other_host_pages] == [
        (f"b.test/tag/{NAMES[0]}/page/{{n}}", "allow"),
        ("b.test/{id}/x{n}", "allow"),
    ]


def test_merges_branches_only_when_labels_are_consistent(spark):
    def make_branch(host, name, labels):
        return [
            (f"http://{host}/{name}/{i}", label)
            for i, label in enumerate([*labels, None, None, None])
        ]

    consistent = [
        row for name in "abcde" for row in make_branch("all.test", name, [True])
    ] + make_branch("all.test", "new", [])
    conflicting = make_branch("mix.test", "ads", [True] * 20) + make_branch(
        "mix.test", "news", [False] * 20
    )
    results = run_url_filter(
        spark,
        consistent
        + conflicting
        + make_branch("mix.test", "new", [])
        + make_branch("one.test", "a", [True]),
    )
    assert {results[url] for url, _ in consistent} == {("all.test/*/{n}", "block")}
    assert results["http://mix.test/ads/21"] == ("mix.test/ads/{n}", "block")
    assert results["http://mix.test/news/21"] == ("mix.test/news/{n}", "allow")
    assert results["http://mix.test/new/1"] == ("mix.test/new/{n}", "allow")
    assert results["http://one.test/a/1"] == ("one.test/a/{n}", "allow")


def test_rules_label_templates_and_override_their_verdicts(spark):
    rules = [
        UrlRule("block", "a.test", "/item/1"),
        *(UrlRule(v, "a.test", "/tie") for v in ("allow", "block")),
    ]
    rules.append(UrlRule("allow", "a.test", "/item/7"))
    pages = [
        (f"http://a.test/item/{item_id}", None) for item_id in (*range(10, 20), 7, 55)
    ]
    results = run_url_filter(spark, [*pages, ("http://a.test/tie", None)], rules)
    assert [
        results[f"http://a.test/{path}"][1] for path in ("item/55", "item/7", "tie")
    ] == ["block", "allow", "block"]


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "://",
        "http://deep.test" + "/a" * 20_000,
        *["http://a.test/" + "x" * 100_000] * 3,
    ]
    pages = corpus.with_conflicting_columns(
        create_local_df(
            spark, [(None, url) for url in urls], "page_id long, url string"
        )
    )
    result = filter_urls(pages)
    rows = result.collect()
    assert [(row.verdict, row.purity) for row in rows] == [("allow", 0.5)] * len(urls)
    corpus.assert_columns_preserved(result, rows, {"verdict"})
    assert filter_urls(pages.limit(0), URL_RULES).collect() == []


def test_classifies_sample_without_python_udfs_or_reading_html(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir)
    corpus.assert_no_python_udfs(get_physical_plan(verdicts))
    assert "html" not in get_physical_plan(verdicts)
    assert (
        verdicts.filter("template IS NOT NULL").count()
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )


def test_blocks_host_with_blocklisted_word_given_enough_pages(spark, tmp_path):
    hosts = ["big-casino.test"] * 5 + ["poker.test", *["alphabet.test"] * 5]
    pages = [(i, f"http://{host}/en/{i}") for i, host in enumerate(hosts)]
    create_local_df(spark, pages, "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        ("big-casino.test", "block"),
        ("poker.test", "allow"),
        ("alphabet.test", "allow"),
    ]
    assert_rows(
        url_verdicts(spark, str(tmp_path)).select("host", "verdict").distinct(),
        expected,
    )
