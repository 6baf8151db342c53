"""Test substitution effects against brute-force SQL counts and a holdout week."""

import pytest

from stockcurves.plans.definitions import load_query_sql
from stockcurves.plans.models import substitution_effects
from tests.compare import run_sql_with_fragments
from tests.test_decisions import make_drinks_fleet

ALL_PAIRS_SQL = f"""
    WITH {load_query_sql("substitute_chances")}
    SELECT product, substitute,
        count(*) FILTER (NOT is_latest) AS all_chances,
        count(*) FILTER (NOT is_latest AND is_taken) AS all_taken,
        count(*) FILTER (is_latest) AS test_chances,
        count(*) FILTER (is_latest AND is_taken) AS test_taken
    FROM substitute_chances
    GROUP BY product, substitute
"""


def test_reports_only_simulated_substitutes(spark, tmp_path):
    effects = substitution_effects(
        spark, make_drinks_fleet(0.75, "panel").write(tmp_path)
    ).collect()
    shares = {(row.product, row.substitute): row.share for row in effects}
    assert shares == pytest.approx(
        {("cola", "lemonade"): 0.48, ("cola", "cake"): 0.25}, abs=0.06
    )


def test_counts_match_sql_and_shares_generalize_to_holdout_week(spark, large_dir):
    effects = substitution_effects(spark, large_dir).toPandas()
    pairs = run_sql_with_fragments(large_dir, ALL_PAIRS_SQL).merge(
        effects, "left", ["product", "substitute"]
    )
    reported = pairs.dropna()
    assert (
        len(reported) == len(effects)
        and effects.share.between(0, 1, inclusive="right").all()
    )
    assert (reported.chances == reported.all_chances).all()
    assert (reported.taken == reported.all_taken).all()

    def squared_error(share) -> float:
        not_taken = pairs.test_chances - pairs.test_taken
        return (pairs.test_taken * (1 - share) ** 2 + not_taken * share**2).sum()

    baseline_rate = (pairs.all_taken / pairs.all_chances).fillna(0)
    assert pairs.share[(pairs.all_chances >= 20) & (baseline_rate >= 0.3)].notna().all()
    assert reported.test_taken.sum() > 0.3 * reported.test_chances.sum()
    assert squared_error(pairs.share.fillna(0)) < squared_error(baseline_rate)
