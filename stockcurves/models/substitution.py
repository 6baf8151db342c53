"""Estimate product substitution during stock-outs.

A customer's *preferred* product at a location is the one they choose most often, adjusted for
availability. Under the null hypothesis of no substitution, the share of their choices of another
product made during those stock-outs equals the share of demand in them, conditional on the other
product being in stock. Each choice contributes its deviation from that probability. The
deviations sum to a surplus for a substitute and to a shortfall for the preferred product.

Each choice produces one product pair, so the cost is linear in the number of choices rather than
quadratic in menu size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from stockcurves.errors import require_columns
from stockcurves.functions.scores import round_for_determinism
from stockcurves.operators.balance import (
    broadcast_if_small,
    drop_rare_copies,
    merge_by_minute,
    skew_join,
    spread,
)
from stockcurves.operators.catalogue import with_category
from stockcurves.operators.codes import OrdinalEncoder
from stockcurves.operators.feeds import clean_purchases, with_week_and_minute
from stockcurves.operators.ranking import with_positions
from stockcurves.schemas import LOCATION_WEEK, MEMBER_VISITS, SHELF, SHELF_WEEK
from stockcurves.workspace import checkpointed, materialize

# A location within both limits is processed in a single task, with its shelves in a lookup array.
MOST_LOCAL_CHOICES = 100_000
MOST_LISTED_SHELVES = 2048

_USUAL_PRODUCT_KEY = ["feed", "product"]
_CUSTOMER_KEY = ["location", "feed", "customer"]
_CHOICE_GAP_COLUMNS = [
    *_USUAL_PRODUCT_KEY,
    "substitute",
    "x",
    "weight",
    "product_count",
    "gaps",
    "other_gaps",
]


def customer_choices(
    purchases: DataFrame, member_visits: DataFrame | None = None
) -> DataFrame:
    """Return each product choice by an identified ``customer``, tagged with its source ``feed``."""
    columns = [*SHELF_WEEK, "x"]
    choices = clean_purchases(purchases, drop_rare_copies).selectExpr(
        "'purchases' AS feed",
        "badge_id AS customer",
        "hour(bought_at) AS hour",
        *columns,
    )
    if member_visits is not None:
        visits = require_columns(member_visits, MEMBER_VISITS.names, "member visits")
        visits = with_week_and_minute(
            drop_rare_copies(visits, ["visit_id"]), "visited_at"
        )
        panel = visits.selectExpr("'panel'", "member_id", "hour(visited_at)", *columns)
        choices = choices.union(panel)
    return choices.dropna()


def substitution_effects(
    stockouts: DataFrame, choices: DataFrame, products: DataFrame, max_fdr: float = 0.05
) -> DataFrame:
    """Find statistically significant substitutes for each product with sales lost to stock-outs.

    ``stockouts`` comes from ``stockout_demand`` and ``choices`` from :func:`customer_choices`. A
    pair is returned if its gain significantly exceeds that of a random choice from the menu, with
    the false discovery rate controlled at ``max_fdr``. ``z_score`` is the strength of the evidence.

    ``diversion`` is the share of the product's lost sales captured by the substitute.
    ``gap_weight`` is the share not captured by any returned substitute, used to weight the
    product's stock-outs. A product without substitutes has one row with weight 1 and null
    substitute columns. Feeds cover different customers, so they are tested separately and each
    product uses the ``feed`` with the most evidence.
    """
    pairs = checkpointed(_count_substitutions(stockouts, choices, products))
    shortfalls = (
        pairs.groupBy(*_USUAL_PRODUCT_KEY)
        .agg(
            expr("sum(if(substitute = product, expected, 0)) AS shortfall"),
            F.sum("scatter").alias("scatter"),
        )
        .filter("shortfall > 0")
    )
    candidates = skew_join(
        pairs.filter("substitute != product").drop("scatter"),
        shortfalls,
        _USUAL_PRODUCT_KEY,
    )
    feed_product_window = Window.partitionBy(*_USUAL_PRODUCT_KEY)
    product_window = Window.partitionBy("product")
    rank_window = product_window.orderBy(
        round_for_determinism("diversion").desc(), "substitute"
    )
    total_surplus = F.sum("surplus").over(feed_product_window)
    substitutes = (
        _filter_significant_pairs(_with_evidence(candidates), max_fdr)
        .repartition("product")
        .withColumns(
            {
                "diversion": col("surplus") / greatest("shortfall", total_surplus),
                "gap_weight": greatest(1 - total_surplus / col("shortfall"), lit(0)),
                "support": struct(
                    round_for_determinism(F.sum("evidence").over(feed_product_window)),
                    "feed",
                ),
            }
        )
        .withColumn("best_support", F.max("support").over(product_window))
        .filter("support = best_support")
        .select(
            "product",
            "gap_weight",
            row_number().over(rank_window).alias("position"),
            "substitute",
            "diversion",
            expr("sqrt(2 * evidence) AS z_score"),
            "feed",
        )
    )
    affected_products = with_category(shortfalls.select("product").distinct(), products)
    return affected_products.join(substitutes, "product", "left").fillna(
        {"gap_weight": 1.0}
    )


def substitution_adjusted_scores(
    scores: DataFrame, stockouts: DataFrame, effects: DataFrame
) -> DataFrame:
    """Return each score with an ``adjusted_score`` that weights stock-outs by ``gap_weight``.

    Products missing from ``effects`` keep their full weight.
    """
    weights = effects.select("product", "gap_weight").distinct()
    recovered_demand = (
        skew_join(stockouts, weights, ["product"])
        .groupBy(*LOCATION_WEEK)
        .agg(expr("sum(missed_demand / product_count * (1 - gap_weight)) AS regained"))
    )
    return scores.join(recovered_demand, LOCATION_WEEK, "left").selectExpr(
        *LOCATION_WEEK, "score", "score + coalesce(regained, 0) AS adjusted_score"
    )


def _count_substitutions(
    stockouts: DataFrame, choices: DataFrame, products: DataFrame
) -> DataFrame:
    """Count weighted choices (``taken``) of each ``substitute`` by feed and preferred ``product``.

    ``hits`` counts the choices made during the preferred product's stock-outs, and ``expected`` is
    that count under the null hypothesis. ``scatter`` is the hits per product if they were
    distributed uniformly across the menu.

    Choices and gaps go through several shuffles, where location and product names would dominate
    the data size, so the names are ordinal-encoded until the pairs are aggregated.
    """
    stockout_shares = materialize(_stockout_shares(stockouts))
    location_encoder, product_encoder = (
        OrdinalEncoder(stockout_shares, name) for name in SHELF
    )

    def encode_keys(df: DataFrame) -> DataFrame:
        return product_encoder.encode(
            location_encoder.encode(df, "location"), "product"
        )

    gaps = materialize(_shelf_gaps(encode_keys(stockout_shares)))
    choices = materialize(
        encode_keys(with_category(choices, broadcast_if_small(products)))
    )
    pairs = (
        _with_gaps(_with_hour_weights(choices).dropna(subset=SHELF), gaps)
        .selectExpr(
            "*",
            "if(substitute = product, array(), other_gaps) AS unavailable",
            f"""least(1, greatest(0, try_divide(
                    {_gap_share_sql("gaps || unavailable")} - {_gap_share_sql("unavailable")},
                    1 - {_gap_share_sql("unavailable")}))) AS by_chance""",
            f"int(substitute != product AND {_in_gaps_sql('gaps')}) AS hit",
        )
        # Drop choices of substitutes recorded as out of stock: they have no baseline probability.
        .filter(f"NOT {_in_gaps_sql('unavailable')}")
        .groupBy(*_USUAL_PRODUCT_KEY, "substitute")
        .agg(
            expr("sum(weight) AS taken"),
            expr("sum(weight * hit) AS hits"),
            expr("sum(weight * by_chance) AS expected"),
            expr("sum(weight * hit / product_count) AS scatter"),
            expr("sum(weight * weight) / sum(weight) AS usual_weight"),
        )
    )
    return product_encoder.decode(
        product_encoder.decode(pairs, "product"), "substitute"
    )


def _with_evidence(pairs: DataFrame) -> DataFrame:
    """Add ``evidence``, where ``exp(-evidence)`` bounds the p-value of the hits beyond ``scatter``.

    Uses the relative entropy form of Hoeffding's bound. Unlike a normal approximation, it is valid
    for small samples.
    """

    def entropy_term(observed: str, expected: str) -> str:
        return f"if({observed} > 0, {observed} * ln({observed} / {expected}), 0)"

    divergence = f"{entropy_term('rate', 'chance')} + {entropy_term('(1 - rate)', '(1 - chance)')}"
    return pairs.selectExpr(
        "*",
        "hits - expected AS surplus",
        "least(greatest(expected / taken, 1e-3), 1 - 1e-3) AS chance",
        "if(hits > scatter, (hits - scatter) / (taken - scatter), 0) AS rate",
        f"if(rate > chance, (taken - scatter) / usual_weight * ({divergence}), 0) AS evidence",
    )


def _filter_significant_pairs(pairs: DataFrame, max_fdr: float) -> DataFrame:
    """Keep pairs that pass the Benjamini-Hochberg (1995) step-up procedure within their feed.

    Pairs with too few choices to reach significance, even if all were hits, are excluded from the
    number of tests (Tarone, 1990).
    """
    min_p_value = expr("pow(chance, (taken - scatter) / usual_weight)")
    testable = pairs.filter(min_p_value <= max_fdr)
    ranked = with_positions(
        testable.withColumn("p_value", exp(-col("evidence"))),
        ["feed"],
        ["p_value", "product", "substitute"],
    )
    cutoffs = (
        ranked.filter(expr("p_value * group_size / position") <= max_fdr)
        .groupBy("feed")
        .agg(F.max("p_value").alias("cutoff"))
    )
    return skew_join(ranked, cutoffs, ["feed"]).filter("p_value <= cutoff")


def _stockout_shares(stockouts: DataFrame) -> DataFrame:
    """Return the cumulative demand share at each stock-out's start (``low``) and end (``high``)."""
    return stockouts.filter("product IS NOT NULL AND demand_total > 0").selectExpr(
        *SHELF_WEEK,
        "product_count",
        "is_first",
        "from_minute",
        "next_minute",
        "earlier_demand / demand_total AS low",
        "(earlier_demand + missed_demand) / demand_total AS high",
    )


def _shelf_gaps(stockout_shares: DataFrame) -> DataFrame:
    """Collect intervals where all a shelf's curves are out of stock, in demand share and minutes."""
    keys = [*SHELF_WEEK, "product_count"]
    edges_sql = """stack(2,
        from_minute, struct(if(is_first, 1L, 0L) AS curves, 1L AS change, low AS share),
        next_minute, struct(0L AS curves, -1L AS change, high AS share)) AS (x, edge)"""
    merge_sql = """struct(sum(edge.curves) AS curves, sum(edge.change) AS change,
                       max(edge.share) AS share) AS edge"""
    partition_sql = f"PARTITION BY {', '.join(keys)}"
    window_sql = f"OVER ({partition_sql} ORDER BY minute)"
    return (
        merge_by_minute(stockout_shares.selectExpr(*keys, edges_sql), keys, merge_sql)
        .selectExpr(*keys, "x AS minute", "edge.*")
        .selectExpr(
            "*",
            f"(sum(change) {window_sql}) = (sum(curves) OVER ({partition_sql})) AS all_out",
            f"""struct(share AS low, lead(share) {window_sql} AS high,
                       minute AS since, lead(minute) {window_sql} AS until) AS gap""",
        )
        .groupBy(*keys)
        .agg(expr("collect_list(gap) FILTER (WHERE all_out) AS gaps"))
    )


def _gap_share_sql(gaps: str) -> str:
    """Build SQL for the share of weekly demand covered by the union of ``gaps``."""
    return f"""aggregate(sort_array({gaps}), struct(0D AS covered, 0D AS reached), (so_far, gap) ->
        struct(so_far.covered + greatest(gap.high - greatest(gap.low, so_far.reached), 0),
               greatest(gap.high, so_far.reached))).covered"""


def _in_gaps_sql(gaps: str) -> str:
    return f"exists({gaps}, gap -> x >= gap.since AND x < gap.until)"


def _with_gaps(choices: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return choices from weeks in which the customer's preferred ``product`` had ``gaps``.

    The chosen product becomes ``substitute``, with its stock-out intervals in ``other_gaps``.
    """

    def find_large_locations(max_rows: int, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("location")
            .count()
            .filter(col("count") > max_rows)
            .select("location")
        )

    large_locations = find_large_locations(MOST_LOCAL_CHOICES, choices)
    large_locations = large_locations.union(
        find_large_locations(MOST_LISTED_SHELVES, gaps)
    )
    large_locations = broadcast_if_small(checkpointed(large_locations))

    def filter_inputs(join_type: str) -> list[DataFrame]:
        return [
            skew_join(df, large_locations, ["location"], join_type)
            for df in [choices, gaps]
        ]

    return _gaps_by_lookups(*filter_inputs("anti")).union(
        _gaps_by_joins(*filter_inputs("semi"))
    )


def _gaps_by_joins(choices: DataFrame, gaps: DataFrame) -> DataFrame:
    """Implement :func:`_with_gaps` for large locations, shuffling at each step to use all tasks."""
    preferred = (
        skew_join(
            choices.groupBy(*_CUSTOMER_KEY, "product").count(),
            _weeks_in_stock(gaps),
            SHELF,
        )
        .groupBy(*_CUSTOMER_KEY)
        .agg(F.max(_preference_score())["product"].alias("product"))
    )
    choices = skew_join(
        choices.withColumnRenamed("product", "substitute"), preferred, _CUSTOMER_KEY
    )
    other_gaps = gaps.selectExpr(
        *LOCATION_WEEK, "product AS substitute", "gaps AS other_gaps"
    )
    with_gaps = skew_join(choices, gaps.filter("size(gaps) > 0"), SHELF_WEEK)
    return skew_join(with_gaps, other_gaps, [*LOCATION_WEEK, "substitute"]).select(
        *_CHOICE_GAP_COLUMNS
    )


def _gaps_by_lookups(choices: DataFrame, gaps: DataFrame) -> DataFrame:
    """Implement :func:`_with_gaps` for small locations, shuffling their choices only once."""

    def build_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
        entries = expr(
            f"collect_list(struct({key} AS key, {value} AS value)) AS entries"
        )
        return df.groupBy("location").agg(entries).select("*", "entries.key")

    def lookup_sql(key: str) -> str:
        return f"get(entries, int(array_position(key, {key})) - 1).value"

    def shelf_key_sql(product_col: str) -> str:
        return f"(bigint({product_col}) << 32) + unix_date(week_start)"

    weeks_lookup = build_lookup(_weeks_in_stock(gaps), "product", "weeks")
    gaps_lookup = build_lookup(
        gaps, shelf_key_sql("product"), "struct(product_count, gaps)"
    )
    preferred = F.max(when(isnotnull("weeks"), _preference_score())).over(
        Window.partitionBy(*_CUSTOMER_KEY)
    )
    pair_sql = ", ".join(
        lookup_sql(shelf_key_sql(name)) for name in ["product", "substitute"]
    )
    return (
        spread(choices, ["location"])
        .join(weeks_lookup.hint("shuffle_hash"), "location")
        .selectExpr(*choices.columns, f"{lookup_sql('product')} AS weeks")
        .withColumn(
            "count", count("*").over(Window.partitionBy(*_CUSTOMER_KEY, "product"))
        )
        .withColumns({"substitute": col("product"), "product": preferred["product"]})
        .join(gaps_lookup.hint("merge"), "location")
        # Use a generator so each lookup is evaluated once instead of being repeated in each filter.
        .selectExpr("*", f"inline(array(struct({pair_sql}))) AS (usual, other)")
        .selectExpr("*", "usual.*", "other.gaps AS other_gaps")
        .filter("size(gaps) > 0 AND other_gaps IS NOT NULL")
        .select(*_CHOICE_GAP_COLUMNS)
    )


def _weeks_in_stock(gaps: DataFrame) -> DataFrame:
    """Return each shelf's demand-weighted weeks in stock, with add-one smoothing.

    Smoothing prevents a single choice of a rarely stocked product from making it the preferred one.
    """
    weeks = expr(f"1 + greatest(sum(1 - {_gap_share_sql('gaps')}), 0) AS weeks")
    return gaps.groupBy(*SHELF).agg(weeks)


def _preference_score() -> Column:
    """Build a sort key of choices per week in stock, which is highest for the preferred product."""
    return struct(round_for_determinism(col("count") / col("weeks")), "product")


def _with_hour_weights(choices: DataFrame) -> DataFrame:
    """Add weights that match each category's hourly distribution to that of its whole feed.

    Stock-outs are more common late in the day. Without reweighting, products that sell in the
    afternoon would be misidentified as substitutes.
    """
    keys = ["feed", "category", "hour"]
    category_window = Window.partitionBy("feed", "category")
    category_share = F.sum("count").over(category_window) / F.sum("in_hour").over(
        category_window
    )
    weights = (
        choices.groupBy(keys)
        .count()
        .withColumn("in_hour", F.sum("count").over(Window.partitionBy("feed", "hour")))
        .select(*keys, (category_share * col("in_hour") / col("count")).alias("weight"))
    )
    return skew_join(choices, broadcast_if_small(checkpointed(weights)), keys)
