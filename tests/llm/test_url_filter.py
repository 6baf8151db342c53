"""Test allow/block list rules on handwritten URLs, and mined rules against brute-force search.

All URLs in these tests are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from stockcurves.llm.queries import URL_RULES, url_verdicts
from stockcurves.llm.url_filter import ListedRule, classify_urls, mine_url_rules
from stockcurves.llm.urls import url_tokens
from tests.llm.corpora import sorted_tuples, with_conflicting_columns


def random_url(rng: random.Random, suffix: object = "") -> tuple[str, bool]:
    """Return a random URL and a noisy label. ``free`` and ``pills`` are bad only in combination."""
    host = f"{rng.choice(['free', 'news', 'shop', 'wiki'])}-{rng.choice('abc')}.example.org"
    section = rng.choice(["pills", "books", "maps", "casino", "help"])
    is_bad = section == "casino" or (host.startswith("free") and section == "pills")
    return f"https://{host}/{section}/{suffix}", is_bad != (rng.random() < 0.04)


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [random_url(rng, i) for i in range(1200)]
    return spark.createDataFrame(rows, "url string, bad boolean")


@pytest.fixture(scope="module")
def mined(spark, labelled):
    edge_case_rows = [
        (None, True),
        ("https://unlabelled.example.org/", None),
        *[labelled.first()] * 600,
    ]
    return mine_url_rules(
        labelled.union(spark.createDataFrame(edge_case_rows, labelled.schema))
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    labelled, mined
):
    total_counts, bad_counts = Counter(), Counter()
    for tokens, is_bad in labelled.select(url_tokens(col("url")), "bad").collect():
        itemsets = [
            frozenset(items) for n in range(1, 8) for items in combinations(tokens, n)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    rules = {
        items
        for items in bad_counts
        if bad_counts[items] >= 10 and bad_counts[items] / total_counts[items] >= 0.8
    }
    minimal_rules = {rule for rule in rules if not any(other < rule for other in rules)}
    assert {
        frozenset(["path:casino"]),
        frozenset(["host:free", "path:pills"]),
    } <= minimal_rules
    assert {
        frozenset(row.tokens): (row.support, row.confidence) for row in mined.collect()
    } == {
        rule: (bad_counts[rule], pytest.approx(bad_counts[rule] / total_counts[rule]))
        for rule in minimal_rules
    }


def test_basket_size_does_not_affect_mined_rules(labelled, mined):
    small_basket_rules_df = mine_url_rules(labelled, basket_tokens=1)
    assert sorted(small_basket_rules_df.collect()) == sorted(mined.collect())


def test_finds_rule_among_many_cooccurring_candidate_tokens(spark):
    shared_prefix = "/".join(
        first + second for first in "abcdef" for second in "ghijklmnop"
    )
    benign_paths = [f"{shared_prefix}/free", f"{shared_prefix}/pills", "free", "pills"]
    labelled_paths = [
        (f"{shared_prefix}/free/pills", True),
        *((path, False) for path in benign_paths),
    ]
    rows = [
        (f"http://a.org/{path}/{n}", is_bad)
        for n, (path, is_bad) in enumerate(labelled_paths * 20)
    ]
    (rule,) = mine_url_rules(
        spark.createDataFrame(rows, "url string, bad boolean")
    ).collect()
    assert (rule.tokens, rule.support, rule.confidence) == (
        ["path:free", "path:pills"],
        20,
        1,
    )


def test_longest_listed_rule_takes_precedence_with_mined_rules_as_fallback(
    spark, mined
):
    cases = {
        "https://Example.COM/en/1?x=/y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/casino": ("example.com", "/EN/casino", "com/", "allow"),
        "http://example.com?en/": ("example.com", "", None, "allow"),
        "http://example.net/fr/#a/b": ("example.net", "/fr/", "net/fr/", "block"),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        "x://É.Net/es/a://b\nc": ("É.net", "/es/a://b\nc", "net/es/", "block"),
        "https://free-z.example.org/Pills/7": (
            "free-z.example.org",
            "/Pills/7",
            None,
            "block",
        ),
        "https://free-z.example.org/books/7": (
            "free-z.example.org",
            "/books/7",
            None,
            "allow",
        ),
        "https://pills.example.org/free": ("pills.example.org", "/free", None, "allow"),
        f"https://a.org/casino?{'k=v&' * 20_000}": ("a.org", "/casino", None, "block"),
        "example.com/en/casino": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    verdicts = classify_urls(
        with_conflicting_columns(make_pages_df(spark, rows)), mined, URL_RULES
    ).collect()
    assert sorted_tuples(row[:5] for row in verdicts) == sorted_tuples(
        (id_, *cases[url]) for id_, url in rows
    )
    assert {row.mined_rule for row in verdicts} == {
        None,
        "path:casino",
        "host:free path:pills",
    }


def test_ties_resolve_to_block_and_empty_input_yields_no_rules(spark, labelled):
    empty_rules_df = mine_url_rules(labelled.limit(0))
    tied_rules = [ListedRule("allow", "org"), ListedRule("block", "org")]
    (page,) = classify_urls(
        make_pages_df(spark, [(1, "http://a.org/")]), empty_rules_df, tied_rules
    ).collect()
    assert page.verdict == "block"
    assert (
        empty_rules_df.collect()
        == classify_urls(make_pages_df(spark, []), empty_rules_df).collect()
        == []
    )


def test_query_mines_rules_from_labels_of_documents_referenced_by_urls(spark, tmp_path):
    rng = random.Random(4)
    urls, is_bad = zip(
        *(random_url(rng, f"{5000 - page_id}.html?p=2") for page_id in range(900))
    )
    make_pages_df(spark, enumerate(urls)).write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(5000 - page_id, 1, int(is_bad[page_id])) for page_id in range(600)]
    schema = "doc_id long, quality int, toxic int"
    spark.createDataFrame(labels, schema).write.parquet(f"{tmp_path}/labels.parquet")
    held_out = url_verdicts(spark, str(tmp_path)).filter("page_id >= 600").collect()
    assert (
        sum((row.verdict == "block") == is_bad[row.page_id] for row in held_out)
        > 0.93 * 300
    )
