"""Tests for URL rules, hostname segmentation and the URL classifier. All URLs are synthetic."""

import math
from itertools import batched, product

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.url_filter import (
    Lexicon,
    UrlModel,
    fit_url_model,
    contains_any_token,
    classify_urls,
    learn_lexicon,
    segment_urls,
)
from tests.support import assert_rows, get_data_dir, to_rows, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"
EMPTY_LEXICON = Lexicon({}, 1.0)
LARGE_VOCABULARY = list(map("".join, product("bcdfghjklmnpqrstvw", repeat=4)))


def brute_force(url):
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    host_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
    ]
    matching_rules = [
        rule for rule in host_rules if path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_longest_matching_rule_takes_precedence(documents):
    hosts = [
        "Example.ORG",
        "a.example.org",
        "badexample.org",
        "org",
        "x.org:80",
        "me@x.com",
        "É.com",
        "x.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12",
        "/en/2",
        "/fr/a?b#c",
        "/de/\n",
        "?/de/",
        "#?/",
        "/a://x.org/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        None,
        "",
        "example.org/es/",
        "://org/",
        f"http://{'ab.' * 5000}org/{'c' * 5000}",
    ]
    pages_df = documents(
        [(None, url, "clash") for url in urls], "page_id long, url string, host string"
    )
    classified_df = classify_urls(
        segment_urls(pages_df, EMPTY_LEXICON),
        queries.URL_RULES,
        UrlModel(-1.0, {"net": 2.0}),
    )
    expected = [
        (
            url,
            host,
            path,
            rule,
            queries.URL_RULES.get(rule, "block" if host == "x.net" else "allow"),
        )
        for url, (host, path, rule) in zip(urls, map(brute_force, urls), strict=True)
    ]
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_segmentation_finds_minimum_cost_split():
    lexicon = Lexicon({"a": 3.1, "ab": 2.3, "ba": 2.9, "aab": 7.0, "bb": 4.2}, 1.5)

    def compute_cost(words):
        return sum(
            lexicon.costs.get(word, 1.5 + len(word) * math.log(26)) for word in words
        )

    def enumerate_splits(name):
        return (
            [
                [name[:i], *rest]
                for i in range(1, len(name) + 1)
                for rest in enumerate_splits(name[i:])
            ]
            if name
            else [[]]
        )

    for name in map("".join, product("abc", repeat=5)):
        words = lexicon.segment(name)
        assert "".join(words) == name and compute_cost(words) == pytest.approx(
            min(map(compute_cost, enumerate_splits(name)))
        )


def test_tokens_learned_from_concatenated_hostnames_block_unseen_urls(documents):
    html = "<script>luckyspins</script><p title='gardennews'>Lucky spins, free garden news and city recipes.</p>"
    hosts = ["luckycasino", "casinospins", "freepokerspins"] * 10 + [
        "gardennews",
        "cityrecipes",
        "freenews",
    ] * 40
    pages_df = documents(
        [(1, f"http://{host}.example/", html) for host in hosts] + [(None, None, None)],
        PAGE_SCHEMA,
    )
    lexicon = learn_lexicon(pages_df)
    model = fit_url_model(segment_urls(pages_df, lexicon), contains_any_token())
    unseen_urls = [
        "http://luckyspins.example",
        "http://freegarden.example",
        "http://city.example/luckypoker",
        None,
    ]
    classified_df = classify_urls(
        segment_urls(
            documents([(1, url, None) for url in unseen_urls], PAGE_SCHEMA), lexicon
        ),
        {},
        model,
    )
    assert to_rows(classified_df.select("tokens", "verdict")) == [
        (["lucky", "spins", "example"], "block"),
        (["free", "garden", "example"], "allow"),
        (["city", "example", "lucky", "poker"], "block"),
        ([], "allow"),
    ]


def test_segmentation_uses_rare_words_in_large_vocabulary(documents):
    pages_df = documents(
        [
            (1, None, " ".join(LARGE_VOCABULARY * 2)),
            (2, "http://quokkameadow/", "quokka meadow"),
        ],
        PAGE_SCHEMA,
    )
    lexicon = learn_lexicon(pages_df)
    assert dict(
        to_rows(segment_urls(pages_df, lexicon).select("page_id", "tokens"))
    ) == {1: [], 2: ["quokka", "meadow"]}
    assert lexicon.segment("meadowquokka") == ["meadow", "quokka"]


def test_rare_token_in_large_vocabulary_contributes_to_log_odds(table):
    schema = "host string, path string, tokens array<string>"
    rows = [
        ("good", "", list(tokens)) for tokens in batched(LARGE_VOCABULARY * 2, 1000)
    ] + [("bad", "", ["quokka"])]
    model = fit_url_model(table(schema, rows), F.col("host") == "bad")
    smoothing = 2 / (2 * len(LARGE_VOCABULARY) + 3)
    expected = pytest.approx(
        math.log(1.5 / len(rows)) + math.log((1 / 2 + smoothing) / smoothing)
    )
    prediction = classify_urls(table(schema, rows[-1:]), {}, model).first()
    assert (prediction.verdict, prediction.log_odds, model.score(["quokka"])) == (
        "block",
        expected,
        expected,
    )


def test_handles_empty_input(documents):
    segmented_df = segment_urls(
        documents([], PAGE_SCHEMA), learn_lexicon(documents([], PAGE_SCHEMA))
    )
    model = fit_url_model(segmented_df, contains_any_token())
    assert (
        model.score(["casino"]) < 0
        and classify_urls(segmented_df, queries.URL_RULES, model).collect() == []
    )


def test_url_verdicts_query_matches_brute_force(spark):
    urls = dict(
        to_rows(run_sql(get_data_dir("sf0.1"), "SELECT page_id, url FROM pages"))
    )
    classified_rows = queries.url_verdicts(spark, get_data_dir("sf0.1")).collect()
    assert {row.page_id: row[1:4] for row in classified_rows} == {
        page_id: brute_force(url) for page_id, url in urls.items()
    }
    for row in classified_rows:
        has_blocked_keyword = any(
            word in row.host
            for word in ("ads-", "adult", "bets", "casino", "pills", "spam")
        )
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if has_blocked_keyword else "allow"
        )
