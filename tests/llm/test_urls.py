"""Tests for URL classification and rule mining. All URLs are synthetic."""

import random
import re
from string import ascii_lowercase

import pytest

from tests.llm.corpus import (
    collect_and_check_passthrough,
    with_conflicting_columns,
    random_words,
)
from voxtriage.llm import queries
from voxtriage.llm.urls import LIST_SCHEMA, RULE_SCHEMA, classify_urls, mine_url_rules


def _make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(zip(urls), "url string"), "host", "rule", "verdict"
    )


def _tokenize_url(url: str) -> set[str]:
    parts = re.search(
        r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)(?P<query>[^#]*)", url.lower()
    ).groupdict()
    return {
        f"{name}:{word}"
        for name, part in parts.items()
        for word in re.findall("[a-z]+", part)
    }


def _expected_list_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_LIST
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def _assert_matches_url_list(rows) -> None:
    for row in rows:
        assert (
            row.host,
            row.path,
            row.rule,
            row.verdict if row.rule else None,
        ) == _expected_list_match(row.url)
        assert row.verdict in ("allow", "block")


def _brute_force_rules(
    labelled_urls: list[tuple[str, str]], min_support: float, min_confidence: float
) -> dict:
    """Return (support, confidence) keyed by (tokens, verdict), computed by enumerating all frequent itemsets."""
    baskets = [_tokenize_url(url) for url, _ in labelled_urls]
    rows_by_itemset = {frozenset(): set(range(len(labelled_urls)))}
    for token in set().union(*baskets):
        token_rows = {row for row, basket in enumerate(baskets) if token in basket}
        candidates = {
            tokens | {token}: rows & token_rows
            for tokens, rows in rows_by_itemset.items()
        }
        rows_by_itemset |= {
            tokens: rows
            for tokens, rows in candidates.items()
            if len(rows) / len(labelled_urls) >= min_support
        }
    del rows_by_itemset[frozenset()]
    rules = {}
    for verdict in "allow", "block":
        verdict_rows = {
            row for row, (_, label) in enumerate(labelled_urls) if label == verdict
        }
        confidence = {
            tokens: len(rows & verdict_rows) / len(rows)
            for tokens, rows in rows_by_itemset.items()
        }
        for tokens, rows in rows_by_itemset.items():
            support = len(rows & verdict_rows) / len(labelled_urls)
            improves_confidence = all(
                confidence[tokens] > confidence.get(tokens - {token}, 0)
                for token in tokens
            )
            if (
                support >= min_support
                and confidence[tokens] >= min_confidence
                and improves_confidence
            ):
                rules[tokens, verdict] = support, confidence[tokens]
    return rules


def _mine_rules(
    spark, labelled_urls: list[tuple[str, str]], *thresholds: float
) -> dict:
    rules = mine_url_rules(
        spark.createDataFrame(labelled_urls, "url string, verdict string"), *thresholds
    ).collect()
    metrics_by_rule = {
        (frozenset(rule.tokens), rule.verdict): (rule.support, rule.confidence)
        for rule in rules
    }
    assert len(metrics_by_rule) == len(rules)
    return metrics_by_rule


def _make_template_tokens(n_tokens: int) -> list[str]:
    return [first + second for first in ascii_lowercase for second in ascii_lowercase][
        :n_tokens
    ]


def _make_urls_with_blocked_tracking(
    n_tokens: int, keep_probability: float
) -> list[tuple[str, str]]:
    rng, labelled_urls = random.Random(0), []
    for i in range(240):
        domain = rng.choice(["net", "com"])
        language = rng.choice(["es", "fr", "en"])
        is_blocked = domain == "net" and language != "en"
        query = "&".join(
            word
            for word in _make_template_tokens(n_tokens)
            if is_blocked and rng.random() < keep_probability
        )
        labelled_urls.append(
            (
                f"https://example.{domain}/{language}/{i}?{query}",
                "block" if is_blocked else "allow",
            )
        )
    return labelled_urls


def _make_noisy_labelled_urls(n_parameters: int) -> list[tuple[str, str]]:
    rng, labelled_urls = random.Random(1), []
    parameters = ["free=yes", "bets=on", *_make_template_tokens(n_parameters - 2)]
    for i in range(300):
        query = [parameter for parameter in parameters if rng.random() < 0.7]
        is_blocked = set(parameters[:3]).issubset(query) != (rng.random() < 0.05)
        labelled_urls.append(
            (
                f"https://example.org/{i}?{'&'.join(query)}",
                "block" if is_blocked else "allow",
            )
        )
    return labelled_urls


def test_classify_urls_handles_edge_cases(spark):
    urls = [
        *[
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "http://example.com:80/en/",
        ],
        *[
            "HTTP://WWW.Example.COM/en/1",
            "http://a.www.example.com/en/",
            "http://awww.example.com/en/?a#b",
        ],
        *[
            "http://example.com/EN/",
            "http://example.com?x=/en/",
            "http://É.net/es/\n",
            "http://.net/fr/",
        ],
        *[
            "http://planet/es/",
            "http://a.net./es/",
            "x://a.org/r?to=http://example.com/en/",
        ],
        f"http://{'sub.' * 20_000}net/fr/{'/'.join(random_words(5000, 0))}",
        *["https://example.com/en/same"] * 30,
    ]
    url_list = spark.createDataFrame(queries.URL_LIST, LIST_SCHEMA)
    actual = collect_and_check_passthrough(
        classify_urls(_make_pages_df(spark, urls), url_list)
    )
    assert len(actual) == len(urls)
    _assert_matches_url_list(actual)
    assert {row.verdict for row in actual if not row.host} == {"allow"}


def test_mining_finds_multi_token_rule(spark):
    rng = random.Random(0)
    template = "&".join(random_words(60, "parameters that all URLs share"))

    def make_labelled_url(index: int) -> tuple[str, str]:
        site = rng.choice(["free", "shop"])
        page = rng.choice(["bets", "news"])
        noise = random_words(1, index)[0]
        verdict = "block" if (site, page) == ("free", "bets") else "allow"
        return f"https://{site}.example.org/{page}/{noise}/{index}?{template}", verdict

    train_urls = [make_labelled_url(i) for i in range(300)]
    test_urls = dict(map(make_labelled_url, range(300, 400)))
    noisy_urls = [
        *train_urls,
        *[train_urls[0]] * 200,
        (None, "block"),
        (train_urls[1][0], None),
        (train_urls[2][0], "maybe"),
    ]
    rules = mine_url_rules(
        spark.createDataFrame(noisy_urls, "url string, verdict string"), min_support=0.1
    )
    assert {(frozenset(rule.tokens), rule.verdict) for rule in rules.collect()} == {
        (frozenset({"host:free", "path:bets"}), "block"),
        (frozenset({"host:shop"}), "allow"),
        (frozenset({"path:news"}), "allow"),
    }
    for rule in rules.collect():
        is_correct = [
            verdict == rule.verdict
            for url, verdict in train_urls
            if _tokenize_url(url) >= set(rule.tokens)
        ]
        assert (rule.support, rule.confidence) == pytest.approx(
            (sum(is_correct) / 300, sum(is_correct) / len(is_correct))
        )
    classified_df = classify_urls(
        _make_pages_df(spark, test_urls), spark.createDataFrame([], LIST_SCHEMA), rules
    )
    assert dict(classified_df.select("url", "verdict").collect()) == test_urls


@pytest.mark.parametrize("share_kept", [1.0, 0.9])
def test_label_specific_template_does_not_mask_rules(spark, share_kept):
    labelled_urls = _make_urls_with_blocked_tracking(12, share_kept)
    actual = _mine_rules(spark, labelled_urls, 0.1, 0.95)
    assert (frozenset({"host:net", "path:es"}), "block") in actual
    assert actual == _brute_force_rules(labelled_urls, 0.1, 0.95)


def test_template_too_large_to_enumerate_yields_one_rule_per_token(spark):
    labelled_urls = _make_urls_with_blocked_tracking(60, 0.9)
    expected = _brute_force_rules(
        [(url.partition("?")[0], verdict) for url, verdict in labelled_urls], 0.1, 0.95
    )
    for token in (f"query:{word}" for word in _make_template_tokens(60)):
        expected[frozenset({token}), "block"] = (
            sum(token in _tokenize_url(url) for url, _ in labelled_urls)
            / len(labelled_urls),
            1.0,
        )
    assert _mine_rules(spark, labelled_urls, 0.1, 0.95) == expected


@pytest.mark.parametrize("n_parameters", [9, 12])
def test_mining_finds_long_rules_with_cooccurring_tokens(spark, n_parameters):
    labelled_urls = _make_noisy_labelled_urls(n_parameters)
    expected = _brute_force_rules(labelled_urls, 0.1, 0.9)
    assert max(len(tokens) for tokens, _ in expected) > 4
    assert _mine_rules(spark, labelled_urls, 0.1, 0.9) == expected


def test_min_support_is_inclusive(spark):
    labelled_urls = [
        (f"a://bets/{n}", "block") if n < 7 else (f"a://news/{n}", "allow")
        for n in range(100)
    ]
    assert _mine_rules(spark, labelled_urls, 0.07)[
        frozenset({"host:bets"}), "block"
    ] == (0.07, 1.0)


def test_tie_break_prefers_longer_host_then_block(spark):
    entries = [
        ("b.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("c.org", None, "allow"),
        ("C.org", "", "block"),
    ]
    mined_rules = [
        (["host:d"], "allow", 0.5, 1.0),
        (["host:d", "path:z"], "block", 0.5, 1.0),
    ]
    rules = spark.createDataFrame(
        [*mined_rules, (["host:io"], "block", 1.0, 0.9)], RULE_SCHEMA
    )
    expected = {
        "a://b.org/xy": "allow",
        "a://c.org": "block",
        "a://d.io/z": "block",
        "a://d.io/": "allow",
    }
    url_list = spark.createDataFrame([*entries, (None, None, None)], LIST_SCHEMA)
    assert (
        dict(
            classify_urls(_make_pages_df(spark, expected), url_list, rules)
            .select("url", "verdict")
            .collect()
        )
        == expected
    )


def test_no_pages_or_tokens_yields_empty_result(spark):
    assert (
        classify_urls(
            _make_pages_df(spark, []),
            spark.createDataFrame(queries.URL_LIST, LIST_SCHEMA),
        ).collect()
        == []
    )
    assert mine_url_rules(
        spark.createDataFrame([("a://1.2.3.4/", "block")], "url string, verdict string")
    ).isEmpty()


def test_url_filter_applies_list_before_mined_rules(spark, small_dir):
    pages = queries.table(spark, small_dir, "pages").select("page_id", "url")
    actual = queries.url_filter(spark, small_dir).join(pages, "page_id").collect()
    assert len(actual) == pages.count()
    _assert_matches_url_list(actual)
    mined_matches = [row for row in actual if row.mined_rule]
    assert mined_matches and all(
        row.rule is None and _tokenize_url(row.url) >= set(row.mined_rule)
        for row in mined_matches
    )
