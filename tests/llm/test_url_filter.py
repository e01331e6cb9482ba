"""Test URL rules and learned path templates. All hosts and pages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from marketmill.llm.queries import URL_RULES, read_table, url_verdicts
from marketmill.llm.url_filter import classify_urls, is_junk_content
from marketmill.sources.scratch import create_literal_df
from tests.llm.corpus import collect_multiset, random_text, with_conflicting_columns

LONG_PATH = "/en" + "/deep" * 2000
EXPECTED_RULE_MATCHES = {
    "https://WWW.Example.NET/en/Page?q=/de/#x": (
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "x://É.example.com/de/a\nb://c": (
        "É.example.com",
        "/de/a\nb://c",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "page_id bigint, url string, bad boolean"
        ).coalesce(2)
    )


def test_longest_matching_rule_takes_precedence(spark):
    classified = classify_urls(
        create_pages_df(
            spark, [(None, url, None) for url in EXPECTED_RULE_MATCHES] * 2
        ),
        col("bad"),
        URL_RULES,
    )
    assert collect_multiset(classified, "host", "path", "rule", "verdict") == Counter(
        [*EXPECTED_RULE_MATCHES.values()] * 2
    )


@pytest.fixture(scope="module")
def learned(spark):
    labels_by_url = {
        **{
            f"shop.test/{lang}/item/{n}.html": n == 0
            for lang in ("en", "de", "fr")
            for n in range(30)
        },
        **{
            f"shop.test/{lang}/tag/{'x' * n}y": True
            for lang in ("en", "de", "fr")
            for n in range(15)
        },
        **{f"shop.test/ads/{n:032x}": True for n in range(40)},
        **{f"news.test/ads/{n}": False for n in range(20)},
        **{f"farm.org/{lang}/{n}": True for lang in ("en", "fr") for n in range(30)},
        "shop.test/es/tag/unseen": None,
        "once.test/only": True,
    }
    rows = [
        (page_id, f"https://{url}", is_bad)
        for page_id, (url, is_bad) in enumerate(labels_by_url.items())
    ]
    return {
        row.host + row.path: row
        for row in classify_urls(
            create_pages_df(spark, rows), col("bad"), URL_RULES
        ).collect()
    }


@pytest.mark.parametrize(
    ("url", "template", "verdict"),
    [
        ("shop.test/de/item/0.html", "/*/item/{n}.html", "allow"),
        ("shop.test/en/tag/xy", "/*/tag/*", "block"),
        ("shop.test/es/tag/unseen", "/*/tag/*", "block"),
        (f"shop.test/ads/{3:032x}", "/ads/{id}", "block"),
        ("news.test/ads/3", "/ads/{n}", "allow"),
        ("farm.org/en/3", "/*/{n}", "block"),
        ("farm.org/fr/3", "/*/{n}", "allow"),
        ("once.test/only", "/only", "allow"),
    ],
)
def test_assigns_expected_template_and_verdict(learned, url, template, verdict):
    assert (learned[url].template, learned[url].verdict) == (template, verdict)


def test_purity_is_smoothed_towards_parent(learned):
    global_bad_rate = (3 + 45 + 40 + 60 + 1) / (90 + 45 + 40 + 20 + 60 + 1)
    shop_bad_rate = (3 + 45 + 40 + 5 * global_bad_rate) / (90 + 45 + 40 + 5)
    assert learned["once.test/only"].purity == pytest.approx(
        (1 + 5 * global_bad_rate) / 6
    )
    assert learned[f"shop.test/ads/{0:032x}"].purity == pytest.approx(
        (40 + 5 * shop_bad_rate) / 45
    )


def test_thin_and_noisy_content_is_flagged_as_junk(spark):
    text = random_text(1, 80)
    html = [
        f"<p>{text}</p>",
        f"<script>{text}</script><p>Hi</p>",
        text.replace(" ", "$$$ "),
        "",
        None,
    ]
    labels = (
        create_literal_df(spark, zip(html), "html string")
        .select(is_junk_content("html"))
        .collect()
    )
    assert [row[0] for row in labels] == [False, True, True, True, None]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_pages_df(spark, []), col("bad")).count() == 0


def test_classifies_every_sample_page(spark, data_dir):
    classified = url_verdicts(spark, data_dir)
    assert collect_multiset(classified, "page_id") == collect_multiset(
        read_table(spark, data_dir, "pages"), "page_id"
    )
    assert set(collect_multiset(classified, "verdict")) == {("allow",), ("block",)}
