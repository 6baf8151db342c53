"""Score a subset of location-weeks: those affected by a change, or a random sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, ceil, col, greatest, lit, xxhash64

from stockcurves.operators.attach import (
    attach_curves,
    distinct_curve_references,
    dated_curves,
)
from stockcurves.operators.balance import make_key_filter, skew_join
from stockcurves.operators.location_weeks import (
    filter_scorable,
    summarise_weeks,
    validate_attached,
    collect_distinct_weeks,
    filter_to_location_weeks,
)
from stockcurves.operators.ranking import with_positions
from stockcurves.operators.scoring import score_location_weeks
from stockcurves.schemas import CURVE_KEY, LOCATION_WEEK, PROFILE_ID
from stockcurves.workspace import checkpointed, materialize

_DATED_KEY = [*CURVE_KEY, "week_start"]


class CurveReferenceIndex:
    """A menu's curve references, stored in two sort orders for file skipping by id or location."""

    def __init__(self, menu: DataFrame):
        references = checkpointed(distinct_curve_references(menu))
        self.by_id = materialize(references.orderBy("curve_id", "location"))
        self.by_location = materialize(references.orderBy("location", "curve_id"))


def prune_arrays_outside_weeks(curves: DataFrame, in_weeks: Column) -> DataFrame:
    """Return the dated curves, without reading the arrays of those outside ``in_weeks``.

    Their keys are still needed to detect reused ids.
    """
    curves = dated_curves(curves)
    keys_only = curves.filter(~in_weeks).select(_DATED_KEY)
    return curves.filter(in_weeks).unionByName(keys_only, allowMissingColumns=True)


def affected_location_weeks(
    references: CurveReferenceIndex, curves: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Return the location-weeks attached to any row of ``curves`` whose id is in ``changed_ids``.

    ``curves`` should include the rows from both before and after the change, because a curve that
    is moved or duplicated also affects the weeks it previously belonged to.
    """
    filter_by_id = make_key_filter(changed_ids, "curve_id")
    changed_keys = filter_by_id(dated_curves(curves).select(_DATED_KEY)).distinct()
    return (
        skew_join(filter_by_id(references.by_id), changed_keys, CURVE_KEY)
        .select(LOCATION_WEEK)
        .distinct()
    )


def score_subset(
    references: CurveReferenceIndex, curves: DataFrame, target_weeks: DataFrame
) -> DataFrame:
    """Add ``inventory_curves``, ``product_count`` and ``score`` to the target location-weeks.

    Results match a full scoring run, with nulls where that would produce no row. Only the ids
    referenced by the target locations are read, and arrays are read only for the target weeks.
    """
    target_weeks = checkpointed(target_weeks)
    in_weeks = col("week_start").isin(collect_distinct_weeks(target_weeks))
    filter_by_id = make_key_filter(
        make_key_filter(target_weeks, "location")(references.by_location), "curve_id"
    )
    curves = filter_by_id(curves)
    attached = attach_curves(
        filter_by_id(references.by_id), prune_arrays_outside_weeks(curves, in_weeks)
    )
    scores = score_location_weeks(
        summarise_weeks(filter_to_location_weeks(attached, target_weeks)),
        curves.filter(in_weeks),
    )
    return target_weeks.join(scores, LOCATION_WEEK, "left")


def sampled_fleet_score(
    menu: DataFrame,
    curves: DataFrame,
    one_in: int = 10,
    at_least: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Score a random sample of each week's locations, and estimate the week's mean from it.

    The sample is the locations with the lowest hash of their name and ``seed``. It is independent
    of input order and partitioning, and largely stable from week to week, which keeps weeks
    comparable. All location-weeks are validated once to count the population. Stock is aggregated,
    and consumption curves are fetched, only for the sampled ones.
    """
    attached = checkpointed(attach_curves(distinct_curve_references(menu), curves))
    population = filter_scorable(validate_attached(attached)).withColumn(
        "lot", xxhash64(lit(seed), "location")
    )
    sample_size = greatest(lit(at_least), ceil(col("group_size") / one_in))
    sample = with_positions(population, ["week_start"], ["lot", "location"]).filter(
        col("position") <= sample_size
    )
    profiles = make_key_filter(
        sample.selectExpr(f"{PROFILE_ID} AS curve_id"), "curve_id"
    )(curves)
    weeks = summarise_weeks(filter_to_location_weeks(attached, sample))
    scores = checkpointed(
        score_location_weeks(weeks, profiles).join(sample, LOCATION_WEEK)
    )
    weekly_means = scores.groupBy("week_start").agg(
        avg("score").alias("estimated_mean")
    )
    return skew_join(scores, weekly_means, ["week_start"]).selectExpr(
        "week_start", "location", "score", "group_size AS population", "estimated_mean"
    )
