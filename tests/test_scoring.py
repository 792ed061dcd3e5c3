"""Tests for scores and verdicts on series with known expected results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterproof.operators import scoring, variants
from tests.builders import make_dataframe, month

SNAPSHOT_SCHEMA = "month date, location_id bigint, plant_code bigint, measured bigint"
MISSING_ROW = "no row"
CASES = {
    "ordinary": ([1, 2, 3, 4, 5], [2, 4, 5, 4, 5], 0.6, "confirmed", None),
    "weak": ([1, 2, 3, 4, 5], [3, 1, 4, 1, 5], 0.125, "issue", None),
    "dead meter": ([1, 2, 3], [5, 5, 5], 0.0, "issue", None),
    "flat reports": ([0.1, 0.1, 0.1], [1, 2, 3], 0.0, "issue", None),
    "flat where they overlap": ([9, 1, 1], [MISSING_ROW, 2, 3], 0.0, "issue", None),
    "one month": ([1], [2], 0.0, "issue", None),
    "two months": ([1, 2], [7, 3], 1.0, "confirmed", None),
    "opposite trend": ([1, 2, 3], [3, 2, 1], 1.0, "confirmed", None),
    "null measured": ([1, None, 3, 4], [1, None, 3, 4], 1.0, "confirmed", None),
    "null reported": ([1, None, 3, 4], [1, 9, 3, 4], None, "pending", "null_reported"),
    "no overlap": (
        [1, 2],
        [MISSING_ROW, MISSING_ROW, 3, 4],
        None,
        "undefined",
        "no_overlap",
    ),
    "no series": ([], [None, None], None, "undefined", "no_series"),
    "nothing measured": ([1, 2], [None, None], None, "undefined", "no_measured"),
}


def make_scoring_inputs(spark, plants):
    """Build snapshot and reported DataFrames from (reported, *measured_per_location) per plant."""
    snapshot_rows = [
        (month(n), 10 - location, code, value)
        for code, (_, *meters) in enumerate(plants)
        for location, values in enumerate(meters)
        for n, value in enumerate(values)
        if value != MISSING_ROW
    ]
    reported_rows = [
        (code, month(n), value)
        for code, (values, *_) in enumerate(plants)
        for n, value in enumerate(values)
    ]
    return (
        make_dataframe(spark, snapshot_rows, SNAPSHOT_SCHEMA),
        make_dataframe(
            spark, reported_rows, "plant_code bigint, month date, reported double"
        ),
    )


def scores(spark, plants, threshold=0.5):
    return sorted(
        scoring.score_plants(*make_scoring_inputs(spark, plants), threshold).collect()
    )


@pytest.fixture(scope="module")
def scored_cases(spark):
    return dict(
        zip(CASES, scores(spark, [case[:2] for case in CASES.values()]), strict=True)
    )


@pytest.mark.parametrize("name", CASES)
def test_known_case(scored_cases, name):
    row, (*_, r2, verdict, reason) = scored_cases[name], CASES[name]
    assert (row.r2, row.verdict, row.reason) == (
        r2 and pytest.approx(r2),
        verdict,
        reason,
    )
    assert row.low_overlap


def test_six_months_clear_low_overlap_flag_and_threshold_is_configurable(spark):
    (row,) = scores(spark, [([1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 6, 5])], threshold=0.95)
    assert (row.n_months, row.low_overlap, row.verdict) == (6, False, "issue")


def test_location_list_is_sorted_numerically_and_includes_meters_without_readings(
    spark,
):
    (row,) = scores(spark, [([1, 2], [1, 2], [None], [MISSING_ROW, MISSING_ROW, 4])])
    assert row.loc_id == "8;9;10"


def test_legacy_stride_aggregation_diverges_only_on_unbalanced_panels(spark):
    reported = [10, 20, 30, 40]
    complete = (reported, [4, 5, 10, 10], [6, 15, 20, 30])
    late_start = (reported, [MISSING_ROW, 15, 20, 30], [10, 5, 10, 10])
    gap = (reported, [6, MISSING_ROW, 20, 30], [4, 20, 10, 10])
    snapshot_df, reported_df = make_scoring_inputs(spark, [complete, late_start, gap])
    rows = sorted(
        variants.compute_stride_scores(
            snapshot_df, scoring.align_monthly_series(snapshot_df, reported_df), 0.5
        ).collect()
    )
    assert [row.r2 for row in rows] == pytest.approx([1, 1, 1])
    assert [row.r2_stride for row in rows] == pytest.approx(
        [1, 0.260756, 0.6], abs=1e-6
    )
    assert [(row.stride, row.flipped) for row in rows] == [
        (2, False),
        (1, True),
        (2, False),
    ]


VOLUMES = st.integers(-(10**6), 10**6)


@settings(max_examples=4, deadline=None, database=None)
@given(
    plants=st.lists(
        st.lists(st.tuples(VOLUMES, VOLUMES), min_size=1), min_size=8, max_size=12
    )
)
def test_scores_match_numpy_and_are_invariant_to_shift_scale_and_sign(spark, plants):
    original = [list(zip(*pairs)) for pairs in plants]
    transformed = [
        ([x / -8 for x in xs], [3 * y + 10**7 for y in ys]) for xs, ys in original
    ]
    expected = [
        np.corrcoef(x, y)[0, 1] ** 2 if np.ptp(x) and np.ptp(y) else 0
        for x, y in original
    ]
    actual = [row.r2 for row in scores(spark, original + transformed)]
    assert actual == pytest.approx(expected * 2, abs=1e-7)
    assert all(0 <= r2 <= 1 for r2 in actual)
