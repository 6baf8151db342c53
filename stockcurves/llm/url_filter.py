"""Filter URLs with allowlist/blocklist rules and association rules mined from labelled URLs.

FP-growth finds URL token itemsets associated with the bad label. Those with enough support and
confidence become rules, unless a subset is already a rule. Rules are matched through an inverted
index on each rule's rarest token, so a URL is only compared with rules it could satisfy.

A URL that is null or has no ``://`` has an empty host and path and no tokens, so it matches no rule.
Pages are classified independently, even with null or duplicate IDs. Empty labels produce no mined
rules, and an empty pages table produces no verdicts. Other columns are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stockcurves.errors import require_columns
from stockcurves.llm.documents import KEY_BYTES, broadcast_if_small
from stockcurves.llm.urls import url_host, url_path, url_tokens
from stockcurves.operators.balance import skew_join
from stockcurves.sources.tables import empty_table
from stockcurves.workspace import checkpointed

MINED_RULES_SCHEMA = (
    "tokens array<string>, anchor string, support long, confidence double"
)

_BAD_LABEL = "label:bad"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.8,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine blocking rules from a DataFrame with ``url`` and boolean ``bad`` columns.

    Each rule has sorted ``tokens``, an ``anchor`` (its inverted index key), ``support`` (the number
    of bad URLs containing all its tokens) and ``confidence`` (the fraction of matching URLs that are
    bad). Support must reach both ``min_count`` and the ``min_support`` fraction of labelled URLs.

    The number of itemsets in a basket doubles with each token, so FP-growth only receives each URL's
    top ``basket_tokens`` tokens by bad-label rate. Candidates for bad URLs with more tokens are
    generated level-wise, so the result does not depend on this limit. All candidates are evaluated
    against the full token sets. URLs are deduplicated and count as bad if a majority of their labels
    are bad. Rows containing a null are ignored.
    """
    spark = labelled_urls.sparkSession
    urls = checkpointed(
        require_columns(labelled_urls, ["url", "bad"], "labelled urls")
        .dropna()
        .groupBy("url")
        .agg((avg(col("bad").cast("int")) > 0.5).alias("bad"))
        .withColumn("held", url_tokens(col("url")))
    )
    url_count, bad_count = urls.agg(count("*"), count_if("bad")).first()
    min_support_count = max(min_count, min_support * url_count, 1)
    if bad_count < min_support_count:
        return empty_table(spark, StructType.fromDDL(MINED_RULES_SCHEMA))

    exploded_tokens = urls.select("url", "bad", explode("held").alias("token"))
    frequent_tokens = checkpointed(
        exploded_tokens.groupBy("token")
        .agg(count("*").alias("urls"), count_if("bad").alias("bad_urls"))
        .filter(col("bad_urls") >= min_support_count)
    )
    by_bad_rate = array_sort(
        collect_list(expr("struct(-bad_urls / urls AS rank, token)"))
    )
    by_frequency = array_sort(collect_list(struct("urls", "token")))
    label = when(col("bad"), array(lit(_BAD_LABEL))).otherwise(array())
    baskets = checkpointed(
        skew_join(exploded_tokens, frequent_tokens, ["token"])
        .groupBy("url", "bad")
        .agg(
            by_bad_rate["token"].alias("suspects"), by_frequency["token"].alias("held")
        )
        .select(
            "bad",
            "held",
            concat(F.slice("suspects", 1, basket_tokens), label).alias("items"),
            (col("bad") & (size("held") > basket_tokens)).alias("overflows"),
        )
    )
    basket_count, truncated_count = baskets.agg(
        count("*"), count_if("overflows")
    ).first()
    support_fraction = min(1.0, (min_support_count - 0.5) / max(basket_count, 1))
    candidates = (
        FPGrowth(minSupport=support_fraction, minConfidence=min_confidence)
        .fit(baskets)
        .associationRules.filter(col("consequent")[0] == _BAD_LABEL)
        .select(array_sort("antecedent").alias("tokens"))
    )
    if truncated_count:
        extra_candidates = _generate_candidates(
            baskets, min_support_count, min_confidence
        )
        candidates = reduce(DataFrame.union, extra_candidates, candidates)
    indexed_candidates = checkpointed(
        skew_join(
            candidates.withColumn("token", explode("tokens")),
            frequent_tokens,
            ["token"],
        )
        .groupBy("tokens")
        .agg(F.min(struct("urls", "token"))["token"].alias("anchor"))
    )
    rules = checkpointed(
        _join_matching_rules(urls, indexed_candidates)
        .groupBy("tokens", "anchor")
        .agg(count_if("bad").alias("support"), expr("avg(int(bad)) AS confidence"))
        .filter(
            (col("support") >= min_support_count)
            & (col("confidence") >= min_confidence)
        )
    )
    redundant_rules = _join_matching_rules(
        rules.selectExpr("tokens AS held"), rules
    ).filter("tokens != held")
    return checkpointed(
        rules.join(redundant_rules.selectExpr("held AS tokens"), "tokens", "anti")
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching listed ``rule`` and ``verdict``.

    The longest matching listed rule takes precedence; ties prefer the longer host, then block rules.
    If none matches, the page is blocked if it matches a mined rule. ``mined_rule`` and ``confidence``
    report the highest-confidence mined match, with ties broken by token sort order.
    """
    pages = require_columns(pages, ["page_id", "url"], "pages").withColumn(
        "url", col("url").cast("string")
    )
    best_rule = F.min(struct(-col("confidence"), "tokens", "confidence"))
    matched_urls = (
        _join_matching_rules(
            pages.select("url", url_tokens(col("url")).alias("held")), mined_rules
        )
        .groupBy("url")
        .agg(best_rule.alias("mined"))
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return (
        skew_join(pages, matched_urls, ["url"], "left")
        .withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn(
            "listed", _longest_matching_rule(listed_rules, col("host"), col("path"))
        )
        .select(
            "page_id",
            "host",
            "path",
            "listed.rule",
            coalesce("listed.verdict", mined_verdict).alias("verdict"),
            array_join("mined.tokens", " ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _generate_candidates(
    baskets: DataFrame, min_support_count: float, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield candidate itemsets by increasing length, covering every rule of the truncated baskets.

    An itemset is extended from its rarest token to more frequent ones until it reaches
    ``min_confidence`` or lacks support. Each added token must exclude at least one good URL, since
    it would otherwise be redundant. This avoids a combinatorial explosion from tokens that always
    co-occur.
    """
    extensions = baskets.withColumns(
        {"tokens": array().cast("array<string>"), "good": lit(None).cast("long")}
    ).withColumn("token", explode("held"))
    confidence = col("support") / (col("support") + col("good"))
    suffix_expr = (
        "slice(held, int(array_position(held, element_at(tokens, -1))) + 1, size(held))"
    )
    while True:
        itemset_counts = checkpointed(
            extensions.groupBy(
                array_append("tokens", col("token")).alias("tokens"),
                col("good").alias("good_before"),
            )
            .agg(
                count_if("bad").alias("support"),
                count_if(~col("bad")).alias("good"),
                bool_or("overflows").alias("overflows"),
            )
            .filter(col("support") >= min_support_count)
            .filter("overflows AND NOT good <=> good_before")
        )
        yield itemset_counts.filter(confidence >= min_confidence).select(
            array_sort("tokens")
        )
        low_confidence_itemsets = itemset_counts.filter(confidence < min_confidence)
        if low_confidence_itemsets.isEmpty():
            return
        prefixes = low_confidence_itemsets.selectExpr(
            "tokens", "tokens[0] AS anchor", "good"
        )
        extensions = _join_matching_rules(baskets, prefixes).withColumn(
            "token", explode(expr(suffix_expr))
        )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``held`` array."""
    index = broadcast_if_small(
        rules, KEY_BYTES + 4 * octet_length(concat_ws(" ", "tokens"))
    )
    probes = df.withColumn("anchor", explode("held"))
    return skew_join(probes, index, ["anchor"]).filter(
        "size(array_except(tokens, held)) = 0"
    )


def _longest_matching_rule(
    listed_rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    def precedence(rule: ListedRule) -> tuple:
        return len(rule.name), len(rule.host), rule.verdict == "block"

    match_exprs = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(listed_rules, key=precedence, reverse=True)
    )
    return coalesce(*match_exprs, lit(None).cast("struct<rule string, verdict string>"))
