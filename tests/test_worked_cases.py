"""Edge-case tests for each job, with expected values computed by hand independently of its SQL."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from meterproof import catalog
from tests.builders import body, month, collect_sorted, write_tables

JOBS = catalog.jobs()
POSTED_AT = datetime(2014, 1, 1)
APPROX_ONE = approx(1.0)


def flow(role, flow_date, volume, posted=POSTED_AT):
    return (role, flow_date, volume, 0, posted)


def day(offset):
    return date(2014, 1, 25) + timedelta(offset)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name and collects its sorted rows.

    Plants are passed as ``(reported, measured)`` pairs and numbered from 1; plant n
    maps to meter n. Keyword arguments override the default input tables.
    """

    def index_by_month(values):
        return values if isinstance(values, dict) else dict(enumerate(values))

    def run_job(job_name, *plants, **table_overrides):
        meter_ids = range(1, 6)
        indexed_plants = list(enumerate(plants, 1))
        default_tables = {
            "flows": [
                flow(n, month(m), v)
                for n, (_, measured) in indexed_plants
                for m, v in index_by_month(measured).items()
            ],
            "location_roles": [(n, n, 1) for n in meter_ids],
            "flow_roles": [
                (1, "delivery", -1),
                (2, "receipt", 1),
                (3, "unknown", None),
            ],
            "locations": [(n, 1, f"Meter {n}", 1, "Ash", "North") for n in meter_ids],
            "location_plants": [(n, n) for n, _ in indexed_plants],
            "plants": [(n, n) for n, _ in indexed_plants],
            "series_payloads": [
                (n, POSTED_AT, body(index_by_month(reported)), None)
                for n, (reported, _) in indexed_plants
            ],
        }
        return JOBS[job_name](
            spark, write_tables(tmp_path, **(default_tables | table_overrides))
        )

    return lambda *args, **table_overrides: collect_sorted(
        run_job(*args, **table_overrides)
    )


def test_regression_handles_negative_slope_and_constant_series(run):
    assert run(
        "regression_fit", ([1, 2, 3], [5, 3, 1]), ([2, 2], [1, 3]), ([-1, 1], [4, 4])
    ) == [
        (1, 3, approx(-2), approx(7), approx(-1), 1.5, True),
        (2, 2, None, None, 0, 1, False),
        (3, 2, 0, 4, 0, None, False),
    ]


def test_outlier_detection_requires_twelve_months(run):
    def make_series_with_outlier(n_months):
        return range(n_months), [
            10 * n + 130 * (n == n_months // 2) for n in range(n_months)
        ]

    z_score = 120 / math.sqrt((120**2 + 12 * 10**2) / 11)
    assert run(
        "residual_outliers", make_series_with_outlier(13), make_series_with_outlier(11)
    ) == [(1, month(6), 6, 190, approx(120), approx(z_score))]


def test_rolling_window_spans_twelve_calendar_months_and_requires_six_values(run):
    values = {n: n + 1 for n in (0, 1, 2, 3, 4, 5, 12, 14)}
    rows = run("rolling_agreement", (values, values))
    assert [row[2:] for row in rows[4:]] == [
        (5, None),
        (6, APPROX_ONE),
        (6, APPROX_ONE),
        (5, None),
    ]


def test_lag_can_use_months_before_window_and_ties_prefer_negative_lag(run):
    pi_digits = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    periodic = [0, 0, 1, 1] * 3
    shifted_digits = {n - 2: value for n, value in enumerate(pi_digits)}
    shifted_periodic = {n: periodic[(n + 1) % 12] for n in range(-3, 15)}
    assert run(
        "lagged_agreement",
        (shifted_digits, pi_digits),
        (shifted_periodic, periodic),
        (pi_digits[:11], pi_digits),
    ) == [
        (1, -2, 12, APPROX_ONE, None),
        (2, -1, 12, APPROX_ONE, approx(0)),
    ]


def test_flags_purely_seasonal_agreement(run):
    reported, measured = (
        [100 * (n % 12) + 2 * (n == perturbed_month) for n in range(24)]
        for perturbed_month in (0, 1)
    )
    rows = run(
        "deseasonalized_agreement", (reported, measured), (reported, reported[:23])
    )
    assert rows == [(1, approx(1, abs=1e-4), approx(0), True)]


def test_change_point_is_first_month_of_new_segment(run):
    reported = [n % 5 for n in range(26)]
    measured = [value if n < 13 else 100 - value for n, value in enumerate(reported)]
    rows = run("agreement_break", (reported, measured), (reported, measured[:23]))
    assert rows == [(1, month(13), APPROX_ONE, APPROX_ONE)]


def test_gap_requires_at_least_seven_missing_days(run):
    postings = [flow(9, day(n), None) for n in (5, 6, 6, 7, 15, 22)]
    assert run("flow_gaps", flows=postings) == [(9, day(8), day(14), 7, 3)]


def test_stuck_meter_requires_fourteen_consecutive_equal_daily_totals(run):
    frozen_flows = [
        flow(9, day(0), 2),
        flow(9, day(0), 3),
        *(flow(9, day(n), 5) for n in range(1, 14)),
    ]
    zero_flows = [flow(9, day(n), 0) for n in range(14, 42) if n != 27]
    assert run("stuck_meters", flows=frozen_flows + zero_flows) == [
        (9, day(0), day(13), 14, 5, "frozen"),
        (9, day(28), day(41), 14, 0, "dead"),
    ]


def test_spike_exceeds_five_times_median_and_requires_fourteen_days_of_history(run):
    def make_history(role, first_day, last_volume, last_day=14):
        baseline = [
            flow(role, day(n), 10 if n % 2 else 20) for n in range(first_day, 14)
        ]
        return [*baseline, flow(role, day(last_day), last_volume)]

    postings = make_history(1, 0, 76, 28) + make_history(2, 0, 75)
    postings += make_history(3, 1, 999) + make_history(4, 0, 999, 29)
    assert run("flow_spikes", flows=postings) == [(1, day(28), 76, 14, 15)]


def test_as_of_cutoff_excludes_posting_at_midnight(run):
    postings = [flow(1, month(n), n + 1, datetime(2017 + n, 1, 1)) for n in range(2)]
    assert run("verdicts_as_of", ([1, 2], []), flows=postings) == [
        (date(2018, 1, 1), 1, 1, 0, "issue", None),
        (date(2019, 1, 1), 1, 2, APPROX_ONE, "confirmed", "issue"),
    ]


def test_coverage_counts_zero_as_present_and_null_as_missing(run):
    reported = {-1: 1, 2: 0, 3: None, 4: 1, 40: 1}
    measured = {2: 0, 3: 1, 4: None, 40: 1, 53: 1}
    assert run("month_coverage", (reported, measured), ([], [])) == [
        (1, 2, 1, 1, 49, month(2), month(40), 37),
        (2, 0, 0, 0, 53, None, None, 53),
    ]


def test_pipe_balance_includes_months_outside_window(run):
    postings = [flow(role, month(n), 10**role) for role in (1, 2, 3) for n in (-3, 55)]
    rows = run(
        "pipe_balance", flows=postings, location_roles=[(n, n, n) for n in (1, 2, 3)]
    )
    assert rows == [(1, month(n), 100, 10, 1000, 90) for n in (-3, 55)]


def test_completeness_wait_period_includes_entire_last_day(run):
    posted_at_by_volume = {
        10: datetime(2014, 1, 31, 23),
        -30: datetime(2014, 2, 7, 23),
        60: datetime(2014, 2, 8),
    }
    rows = run(
        "posting_completeness",
        flows=[flow(1, day(0), *posting) for posting in posted_at_by_volume.items()],
    )
    assert [row[1:] for row in rows[:3]] == [
        (0, 1 / 3, 0.1),
        (7, 2 / 3, 0.4),
        (30, 1, 1),
    ]


def test_revision_can_change_verdict(run):
    refetches = [(1, 1, datetime(2019, 1, 1), body({2: 1}), None)]
    rows = run("revision_impact", ([1, 2, 3], [1, 2, 1]), series_refetches=refetches)
    assert rows == [(1, approx(0), "issue", APPROX_ONE, "confirmed", True)]


def test_archive_is_scored_over_its_own_date_range(run):
    lines = [(1, "2013-01-01,1,1,10"), (2, "2013-02-01,1,1,20")]
    plant = ({-12: 1, -11: 2, 0: 1, 1: 2}, [5, 5])
    rows = run("archive_comparison", plant, snapshot_lines=lines)
    assert rows == [(1, APPROX_ONE, "confirmed", 0, "issue", True)]


def test_plant_is_rescored_without_rejected_meter(run):
    rows = run(
        "rejected_link_impact",
        ([1, 2, 3], [1, 2, 3]),
        ([], [3, 2, 1]),
        location_plants=[(1, 1), (2, 1)],
        review_checks=[(1, 1, "2", "analyst_1", date(2019, 3, 1), False)],
    )
    assert rows == [(1, 0, "issue", APPROX_ONE, "confirmed", None)]


def test_pairs_are_sorted_by_location_and_code_with_nulls_last(run):
    mapping = [(10, 1), (9, 3), (9, 1), (9, 2), (10, 1)]
    plants = [(1, 70), (2, 8), (3, None)]
    rows = run("sort_pairs", location_plants=mapping, plants=plants)
    assert rows == [(1, 9, 8), (2, 9, 70), (3, 9, None), (4, 10, 70), (5, 10, 70)]


def test_names_match_on_rare_tokens(run):
    plant_names = ["Élan Creek gas", "OAK-hill Gas 2"]
    meter_names = ["élan, oak gas", "gas hill creek creek"]
    rows = run(
        "match_plant_names",
        ([], []),
        series_payloads=[
            (n, POSTED_AT, body({}, name=name), None)
            for n, name in enumerate(plant_names, 1)
        ],
        locations=[
            (n, 1, name, 1, None, None)
            for n, name in enumerate([*meter_names, "42"], 1)
        ],
    )
    assert rows == [(p, m, approx(0.5), p == m == 1) for p in (1, 2) for m in (1, 2)]
