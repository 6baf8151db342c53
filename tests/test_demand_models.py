"""Tests for demand shapes, nearest neighbours, clustering and the unconstrained demand fit."""

import numpy as np
import pandas as pd
import pytest

from stockcurves import read_inputs
from stockcurves.models.clusters import cluster_shapes
from stockcurves.models.neighbours import block_count, nearest_locations
from stockcurves.models.shapes import location_shapes, weekly_shapes
from stockcurves.models.unconstrained_demand import unconstrained_demand
from stockcurves.plans.models import similar_demand_locations
from tests.compare import run_sql_with_fragments


def make_shapes_df(spark, vectors):
    rows = [(f"{index:05}", 1, vector.tolist()) for index, vector in enumerate(vectors)]
    return spark.createDataFrame(
        rows, "location string, weeks bigint, shape array<double>"
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - vector, axis=1) for vector in left])


@pytest.fixture(scope="module")
def fleet_shapes(spark, large_dir) -> np.ndarray:
    shapes = location_shapes(weekly_shapes(*read_inputs(spark, large_dir)))
    return np.array([row.shape for row in sorted(shapes.collect())])


def test_shapes_match_minute_level_aggregation(spark, awkward_dir):
    expected = run_sql_with_fragments(
        awkward_dir,
        """SELECT location, hour, count(*) AS weeks, avg(share) AS share
           FROM (SELECT location, t // 60 AS hour, sum(sum(demand)) OVER week AS total,
                     sum(demand) / sum(sum(demand)) OVER week AS share
                 FROM minutes GROUP BY location, week_start, hour
                 WINDOW week AS (PARTITION BY location, week_start))
           WHERE total > 0 GROUP BY location, hour""",
    )
    by_location = expected.sort_values("hour").groupby("location")
    shapes = location_shapes(weekly_shapes(*read_inputs(spark, awkward_dir))).collect()
    assert {
        row.location: row.weeks for row in shapes
    } == by_location.weeks.first().to_dict()
    for row in shapes:
        np.testing.assert_allclose(
            row.shape, by_location.get_group(row.location).share, atol=1e-14
        )


def test_blocked_neighbour_search_meets_error_bound_on_sample_fleet(
    spark, large_dir, fleet_shapes
):
    neighbours = similar_demand_locations(spark, large_dir).collect()
    distances = np.array([row.distance for row in sorted(neighbours)]).reshape(-1, 5)
    exact_fifth_distance = np.sort(pairwise_distances(fleet_shapes, fleet_shapes))[
        :, [5]
    ]
    assert block_count(len(fleet_shapes), 5, 1024) == 4
    assert (distances <= 1.05 * exact_fifth_distance + 1e-9).mean() >= 0.9


def test_finds_neighbours_across_blocks_with_many_duplicate_shapes(spark, fleet_shapes):
    rng = np.random.default_rng(0)
    vectors = rng.choice(fleet_shapes, 1500) * rng.lognormal(0, 0.2, (1500, 168))
    vectors[:500] = vectors[0]
    vectors /= vectors.sum(axis=1, keepdims=True)
    exact_distances = pairwise_distances(vectors, vectors)

    pairs = nearest_locations(make_shapes_df(spark, vectors), block_size=200).toPandas()
    pairs = pairs.astype({"location": int, "neighbour": int}).sort_values(
        ["location", "position"]
    )
    assert pairs.position.tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert not pairs.duplicated(["location", "neighbour"]).any()
    assert (pairs.location != pairs.neighbour).all()
    assert (np.diff(pairs.distance.to_numpy().reshape(-1, 5)) >= 0).all()
    np.testing.assert_allclose(
        pairs.distance, exact_distances[pairs.location, pairs.neighbour], atol=1e-14
    )
    within_bound = (
        pairs.distance <= 1.05 * np.sort(exact_distances)[pairs.location, 5] + 1e-9
    )
    assert (
        within_bound[pairs.location < 500].all()
        and within_bound[pairs.location >= 500].mean() >= 0.9
    )


@pytest.mark.parametrize("count", [1, 3])
def test_tiny_fleet_yields_all_neighbour_pairs_and_singleton_clusters(
    spark, fleet_shapes, count
):
    shapes = make_shapes_df(spark, fleet_shapes[:count])
    assert nearest_locations(shapes).count() == count * (count - 1)
    assert [row.distance for row in cluster_shapes(shapes).locations.collect()] == [
        0.0
    ] * count


@pytest.mark.parametrize("count", [15, None])
def test_clusters_explain_most_of_the_variance(spark, fleet_shapes, tmp_path, count):
    vectors = fleet_shapes[:count]
    clusters = cluster_shapes(make_shapes_df(spark, vectors), f"{tmp_path}/means")
    assignments = clusters.locations.toPandas().sort_values("location")
    centroids = pd.read_parquet(tmp_path / "means")
    assert set(assignments.cluster) == set(centroids.cluster) <= set(range(5))
    for cluster, centroid in zip(centroids.cluster, centroids.mean_shape):
        is_member = (assignments.cluster == cluster).to_numpy()
        np.testing.assert_allclose(
            centroid, vectors[is_member].mean(axis=0), atol=1e-14
        )
        exact_distances = np.linalg.norm(vectors[is_member] - centroid, axis=1)
        np.testing.assert_allclose(
            assignments.distance[is_member], exact_distances, atol=1e-14
        )
    min_distances = pairwise_distances(vectors, np.stack(centroids.mean_shape)).min(
        axis=1
    )
    assert (assignments.distance <= min_distances + 1e-12).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.5 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def fit_one_location(hourly_sales: pd.DataFrame) -> np.ndarray:
    hour_factor = pd.Series(1.0, index=range(24))
    for _ in range(10):
        exposure = hourly_sales.minutes * hourly_sales.hour.map(hour_factor)
        rate = (
            hourly_sales.groupby("product").units.sum()
            / exposure.groupby(hourly_sales["product"]).sum()
        )
        exposure = hourly_sales.minutes * hourly_sales["product"].map(rate.fillna(0))
        hour_factor = (
            hourly_sales.groupby("hour").units.sum()
            / exposure.groupby(hourly_sales.hour).sum()
        )
        hour_factor = hour_factor.reindex(range(24)).fillna(0)
    return (hour_factor / hour_factor.sum()).to_numpy()


@pytest.mark.parametrize("shelves_per_task", [2, 1000])
def test_unconstrained_demand_is_independent_of_task_size(
    spark, awkward_dir, shelves_per_task
):
    hourly_sales = run_sql_with_fragments(
        awkward_dir,
        """SELECT location, product, hour, minutes::DOUBLE AS minutes,
               coalesce(units, 0)::DOUBLE AS units
           FROM (SELECT location, product, t // 60 % 24 AS hour, count(*) AS minutes
                 FROM scored_inventory JOIN minute_stock USING (inventory_curve_id)
                 WHERE in_stock AND product IS NOT NULL GROUP BY ALL)
           LEFT JOIN (SELECT location, product, t // 60 % 24 AS hour, sum(quantity) AS units
                      FROM sales SEMI JOIN scored_weeks USING (location, week_start) GROUP BY ALL)
               USING (location, product, hour)""",
    )
    expected = {
        location: fit_one_location(location_sales)
        for location, location_sales in hourly_sales.groupby("location")
        if location_sales.units.any()
    }
    tables = read_inputs(spark, awkward_dir, "purchases")
    fitted = unconstrained_demand(*tables, shelves_per_task=shelves_per_task).toPandas()
    assert set(fitted.location) == set(expected)
    for location, profile in fitted.sort_values("hour_of_day").groupby("location"):
        np.testing.assert_allclose(profile.share, expected[location], atol=1e-12)
