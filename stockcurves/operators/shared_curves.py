"""Connected components of locations that reference the same curve ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from stockcurves.errors import require_columns
from stockcurves.operators.attach import explode_curve_references
from stockcurves.operators.balance import skew_join
from stockcurves.schemas import CURVE_KEY, INVENTORY_ID, PROFILE_ID
from stockcurves.workspace import checkpointed


def shared_curve_groups(menu: DataFrame) -> DataFrame:
    """Return each location's group name and size, grouping transitively by shared curve ids.

    A group is named after its minimum location. Locations sharing an id are linked to their minimum
    rather than pairwise, so the edge count is linear in the menu size instead of quadratic.
    """
    menu = require_columns(menu, ["location", INVENTORY_ID, PROFILE_ID], "menu")
    valid_menu = menu.filter("location IS NOT NULL")
    references = (
        explode_curve_references(valid_menu).select(*CURVE_KEY, "location").distinct()
    )
    shared_curves = (
        references.groupBy(*CURVE_KEY)
        .agg(F.min("location").alias("low"), count("*").alias("locations"))
        .filter("locations > 1")
    )
    edges = skew_join(references, shared_curves, CURVE_KEY).selectExpr(
        "location AS high", "low"
    )
    groups = connected_components(edges).selectExpr(
        "high AS location", "low AS group_name"
    )
    group_sizes = groups.groupBy("group_name").agg((count("*") + 1).alias("group_size"))
    location_groups = (
        valid_menu.select("location")
        .distinct()
        .join(groups, "location", "left")
        .withColumn("group_name", coalesce("group_name", "location"))
    )
    return skew_join(location_groups, group_sizes, ["group_name"], "left").selectExpr(
        "location", "group_name", "coalesce(group_size, 1) AS group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``high`` to ``low`` until each points to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014); the number of
    iterations is logarithmic in the path length. Each step is an aggregation and a join, so
    a node's neighbours are never collected in one task.
    """
    edges = checkpointed(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = skew_join(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
    )
    return joined.selectExpr("high", "coalesce(least, node) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = skew_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, links_down)")
        .groupBy("node")
        .agg(expr("any(links_down) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
