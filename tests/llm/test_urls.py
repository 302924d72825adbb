import pytest

from quotemill.llm.queries import URL_RULES
from quotemill.llm.urls import Rule, classify_urls, build_term_weights
from tests.llm.corpus import assert_columns_preserved, documents

PAGES_SCHEMA = "page_id BIGINT, url STRING"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://WWW.Shop.NET/Cart?x=1": ("www.shop.net", "/Cart", "net/", "block"),
    "https://casino.example.net/en/1#top": (
        "casino.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "https://example.net?next=/en/": ("example.net", "", None, "allow"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "ftp://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/", "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://É.example/r/http://b.net/": (
        "É.example",
        "/r/http://b.net/",
        None,
        "allow",
    ),
    "http://Casino24.example/": ("casino24.example", "/", None, "block"),
    "http://a.example/%70orn": ("a.example", "/%70orn", None, "block"),
    "http://cheap-pills.example/": ("cheap-pills.example", "/", None, "block"),
    "http://free.example/free/free": ("free.example", "/free/free", None, "allow"),
    "http://essex.example/specialist/alphabet": (
        "essex.example",
        "/specialist/alphabet",
        None,
        "allow",
    ),
    "http://a.example/"
    + "b" * 200_000
    + "/xxx": ("a.example", "/" + "b" * 200_000 + "/xxx", None, "block"),
    "shop.net/page": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_take_precedence_over_vocabulary(spark):
    pages_df = documents(
        spark, [(None, url) for url in CASES] * 2, PAGES_SCHEMA
    ).selectExpr("*", "1 AS host", "2 AS Verdict")
    result_df = classify_urls(pages_df, URL_RULES)
    actual = result_df.collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        CASES.values()
    ) * 2
    assert_columns_preserved(result_df, actual)


def test_custom_vocabulary_and_conflicting_rules(spark):
    pages_df = documents(
        spark,
        [(1, "http://a.b/c-d"), (2, "http://a.b/"), (3, "http://z/")],
        PAGES_SCHEMA,
    )
    vocabulary = build_term_weights(strict=[], soft=["A", "b", "c-d"], soft_hits=3)
    actual = classify_urls(
        pages_df, [Rule("block", "Z"), Rule("allow", "z")], vocabulary
    ).collect()
    assert [row.verdict for row in actual] == ["block", "allow", "block"]
    assert [row.terms for row in actual] == [["a", "b", "c-d"], ["a", "b"], []]
    assert {
        row.verdict for row in classify_urls(pages_df, vocabulary={}).collect()
    } == {"allow"}


def test_vocabulary_terms_are_case_insensitive(spark):
    pages_df = documents(
        spark, [(1, "http://dice.example/"), (2, "http://chess.example/")], PAGES_SCHEMA
    )
    actual = classify_urls(
        pages_df, vocabulary={"Dice": 1.0, "DICE": 0.25, "": 1.0}
    ).collect()
    assert [(row.verdict, row.terms, row.weight) for row in actual] == [
        ("block", ["dice"], 1),
        ("allow", [], 0),
    ]


def test_classify_urls_handles_empty_input(spark):
    assert classify_urls(documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "example.com")
