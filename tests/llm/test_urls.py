"""Test URL classification. All URLs and rules are synthetic."""

import random

import numpy as np
import pytest

from climaloom.llm.bloom import BloomCascade
from climaloom.llm.urls import classify_urls
from tests.llm.corpus import (
    collect_row_multiset,
    column,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
)


def run_judge_urls(spark, urls, rules, **settings):
    pages_df = with_conflicting_columns(
        make_df(spark, enumerate(urls), "page_id bigint, url string"),
        "host",
        "verdict",
        "matches",
    )
    return classify_urls(
        pages_df,
        make_df(spark, rules, "host string, path string, verdict string"),
        **settings,
    )


def test_bloom_cascade_is_exact_on_its_universe_despite_per_level_false_positives(
    spark,
):
    universe_df = spark.range(20_000).selectExpr("id", "'key' || id AS key")
    cascade = BloomCascade.of(
        universe_df.filter("id < 1000").drop("id"),
        universe_df.drop("id"),
        bits_per_key=4,
    )
    assert len(cascade.levels) > 2
    keys = np.array([f"key{i}" for i in range(20_000)], object)
    assert np.flatnonzero(cascade.contains(keys)).tolist() == list(range(1000))


def test_classification_matches_hand_computed_examples(spark):
    rules = [
        ("test", "/", "allow"),
        ("Shop.test", "/en/", "block"),
        ("www.shop.test", "/en/", "allow"),
        ("both.test", None, "allow"),
        ("both.test", "", "block"),
        *[(None, "/", "block"), ("inval", "id/", "block"), ("invalid", "/", None)],
    ]
    cases = [
        (
            "HTTP://A.SHOP.test/en/X?q=/#f",
            "a.shop.test",
            "/en/X",
            "shop.test/en/",
            "block",
        ),
        (
            "http://m.www.shop.test/en/",
            "m.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            "allow",
        ),
        ("http://workshop.test/en/", "workshop.test", "/en/", "test/", "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
        ("http://shop.test?/en/", "shop.test", "", None, "unlisted"),
        ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "unlisted"),
        ("://both.test#x", "both.test", "", "both.test", "block"),
        (
            "a://É.invalid/b://shop.test/en/",
            "É.invalid",
            "/b://shop.test/en/",
            None,
            "unlisted",
        ),
        (
            f"a://{'a.' * 50_000}test/{'b' * 50_000}",
            f"{'a.' * 50_000}test",
            f"/{'b' * 50_000}",
            "test/",
            "allow",
        ),
        *[(url, "", "", None, "unlisted") for url in ("shop.test/en/", "", None, None)],
    ]
    result = run_judge_urls(
        spark, [case[0] for case in cases], rules, default="unlisted"
    )
    assert (
        result.orderBy("page_id")
        .select("url", "host", "path", "rule", "verdict")
        .collect()
        == cases
    )
    assert "Join" not in get_executed_plan(result) and set(
        column(result, "best", by="page_id")
    ) == {"mine"}


@pytest.mark.parametrize("rules_per_pass", [10**6, 150])
def test_large_rule_set_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(3)

    def make_host_and_path(max_length):
        host = ".".join(rng.choices("abcd", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = {make_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(300)}
    pages = [make_host_and_path(5) for _ in range(3000)]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    urls = [f"http://{host}{path}" for host, path in pages]
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    result = run_judge_urls(spark, urls, rule_rows, rules_per_pass=rules_per_pass)
    assert collect_row_multiset(
        result.select("page_id", "rule", "verdict")
    ) == dict.fromkeys(expected, 1)


def test_handles_empty_rules_and_empty_pages(spark):
    assert run_judge_urls(spark, ["http://a.test/"], []).select(
        "rule", "verdict"
    ).first() == (None, "allow")
    assert run_judge_urls(spark, [], [("test", "/", "allow")]).count() == 0
