"""Tests for URL filter rules and learned templates. All hosts and labels are synthetic."""

from pyspark.sql import functions as F

from claque.llm import queries
from claque.llm.url_filter import TemplateTree, classify_urls
from claque.sources.dataset import create_local_df
from tests.llm.corpus import write_corpus
from tests.support.compare import LARGE_DATA_CONFIG, assert_rows_equal, settings


def test_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    cases = [
        (
            "http://A.Example.NET/en/1?x=/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?q=/en/", "a.net", "", None, "allow"),
        ("http://a.net:80/x", "a.net:80", "/x", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://É.example.com/de/a\nb#c",
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        ("a?u=http://b.org/fr/://c", "b.org", "/fr/://c", "org/fr/", "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = [
        (n, url, None if n % 2 else "alphabets") for n, (url, *_) in enumerate(cases)
    ]
    pages += [(None, "http://spam.com/x", "A Casino")] * 9
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    expected += [(None, "spam.com", "/x", None, "block")] * 9
    result_df = queries.url_verdicts(spark, write_corpus(spark, tmp_path, pages=pages))
    assert_rows_equal(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_templates_isolate_bad_paths_and_merge_similar_paths(spark, capsys):
    def make_labeled_urls(pattern, count, is_bad):
        return [
            (f"http://{pattern.format(n=n, word='x' * n)}", is_bad)
            for n in range(count)
        ]

    rows = make_labeled_urls("a.com/news/{n}", 30, False) + make_labeled_urls(
        "a.com/blog/{word}", 30, False
    )
    rows += make_labeled_urls("a.com/shop/{n}/item", 60, False) + make_labeled_urls(
        "a.com/ads/{n}", 12, True
    )
    rows += make_labeled_urls("b.com/p/{n}/view", 30, False) + make_labeled_urls(
        "b.com/p/{n}/promo", 30, True
    )
    rows += make_labeled_urls("bad.com/{word}", 10, True) + make_labeled_urls(
        "once.com/{n}", 1, True
    )
    expected_by_url = {
        "http://a.com/news/77": ("/*/*", "allow"),
        "http://a.com/blog/new": ("/*/*", "allow"),
        "http://a.com/ads/0b1c2d3e-4f50-6a7b-8c9d-0e1f2a3b4c5d": ("/ads/*", "block"),
        "http://a.com": ("", "allow"),
        "http://a.com" + "/deep" * 3000: ("/*/*/*", "allow"),
        "http://b.com/p/99/promo": ("/*/*/promo", "block"),
        "http://b.com/p/99/view": ("/*/*/view", "allow"),
        "http://bad.com/other": ("/*", "block"),
        "http://once.com/2": ("/*", "allow"),
        "http://unseen.com/ads/1": ("/*/*", "allow"),
    }
    rows += [(url, None) for url in expected_by_url]
    pages_df = create_local_df(spark, rows, "url string, bad boolean")
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "purity", "_shape", "verdict")}
    )
    with settings(spark, LARGE_DATA_CONFIG):
        classified_df = classify_urls(
            pages_df, F.col("bad"), tree=TemplateTree(levels=3)
        )
        unlabeled_rows = classified_df.filter("bad IS NULL AND _shape = 1").collect()
    assert {
        row.url: (row.template, row.verdict) for row in unlabeled_rows
    } == expected_by_url
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out
