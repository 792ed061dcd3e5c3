"""Tests that check regression fits, confidence intervals, sketches and samples against exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from meterproof.models import bootstrap, robust_line
from meterproof.operators import quality, worklist
from meterproof.operators.skew import Lookup
from meterproof.plans.diagnostics.jobs import robust_fit, score_intervals
from meterproof.plans.quality.jobs import active_location_counts, volume_quantiles
from meterproof.plans.review.jobs import spot_check_sample
from tests.builders import collect_sorted
from tests.compare import assert_same_table, run_definition, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_force_min_mean_error(x, y):
    """Return the lowest mean absolute error of any horizontal line or line through two points."""
    pairs = [(i, j) for i, j in combinations(range(len(x)), 2) if x[i] != x[j]]
    i, j = np.array(pairs or [(0, 0)]).T
    slopes = (y[j] - y[i]) / np.where(i == j, 1, x[j] - x[i])
    errors = np.abs(y - y[i, None] - slopes[:, None] * (x - x[i, None])).mean(axis=1)
    return min(errors.min(), np.abs(y - np.median(y)).mean())


def test_lad_fit_handles_duplicate_and_collinear_points():
    rng = np.random.default_rng(2)
    for _ in range(300):
        x, y = rng.integers(0, rng.integers(1, 5), (2, rng.integers(1, 12))).astype(
            float
        )
        slope, intercept, error = robust_line.fit_lad_line(x, y)
        assert error == pytest.approx(np.abs(y - slope * x - intercept).mean())
        assert error == pytest.approx(brute_force_min_mean_error(x, y))


def compute_bootstrap_r_squared(x, y, resamples):
    a, b = x[resamples], y[resamples]
    has_variance = (np.ptp(a, axis=1) > 0) & (np.ptp(b, axis=1) > 0)
    a = a - a.mean(axis=1, keepdims=True)
    b = b - b.mean(axis=1, keepdims=True)
    return (
        has_variance
        * np.vecdot(a, b) ** 2
        / np.where(has_variance, np.vecdot(a, a) * np.vecdot(b, b), 1)
    )


def test_zero_variance_resample_scores_exactly_zero():
    x = np.array([0.1, 0.1, 0.1, 0.7, 0.9, 1.3, 1e9])
    y = np.arange(7.0)
    resamples = np.array(
        [[0, 1, 2, 2, 1, 0, 0], [3, 3, 3, 3, 3, 3, 3], [0, 1, 3, 4, 5, 5, 2]]
    )
    counts = np.array(
        [np.bincount(indices, minlength=7) for indices in resamples], float
    )
    scores = bootstrap.bootstrap_scores(x, y, counts)
    assert scores.tolist() == [
        0,
        0,
        pytest.approx(compute_bootstrap_r_squared(x, y, resamples)[2]),
    ]


def test_intervals_do_not_depend_on_partitioning(spark, awkward_dir, configure):
    baseline = collect_sorted(score_intervals(spark, awkward_dir).drop("r2"))
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    assert collect_sorted(score_intervals(spark, awkward_dir).drop("r2")) == baseline


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT pipe_id, year(gas_day), list(scheduled ORDER BY scheduled)
             FROM flows
             LEFT JOIN location_roles USING (location_role_id)
             LEFT JOIN locations USING (location_id)
             WHERE gas_day IS NOT NULL AND scheduled IS NOT NULL
             GROUP BY ALL"""
    groups = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    sorted_values = {(pipe, year): values for pipe, year, values in groups}
    rows = volume_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in rows} == {
        key: len(v) for key, v in sorted_values.items()
    }
    for row in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            n_below = bisect_left(sorted_values[row[:2]], value)
            n_at_or_below = bisect_right(sorted_values[row[:2]], value)
            tolerance = 0.001 * row.n_rows + 1
            assert (
                n_below < n_at_or_below
                and n_below + 1 - tolerance
                <= quantile * row.n_rows
                <= n_at_or_below + tolerance
            )


def test_activity_counts_are_exact_below_sketch_capacity(spark, data_dir):
    sql = """SELECT grain, state, period_start, count(*) AS n_rows,
                    count(DISTINCT location_id) AS n_locations
             FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                          unnest([date_trunc('month', gas_day), date_trunc('year', gas_day)])::DATE
                              AS period_start
                   FROM flows WHERE gas_day IS NOT NULL AND scheduled <> 0)
             JOIN location_roles USING (location_role_id)
             JOIN locations USING (location_id)
             GROUP BY ALL"""
    assert_same_table(active_location_counts(spark, data_dir), run_sql(sql, data_dir))


def test_saturated_sketches_have_bounded_size_and_error_and_ignore_duplicates(spark):
    columns = ["id AS location_role_id", "id AS location_id", "'North' AS state"]
    roles_df = spark.range(120_000).selectExpr(*columns)
    flows_df = roles_df.selectExpr(
        "location_role_id",
        "add_months(DATE '2014-01-01', int(location_id % 2)) AS gas_day",
        "1L AS scheduled",
        "0L AS no_notice",
    )
    site_lookup = Lookup.of(roles_df, "location_role_id", roles_df)
    sketches_df, duplicated_sketches_df = (
        quality.activity_sketches(df, site_lookup)
        for df in (flows_df, flows_df.union(flows_df))
    )
    assert all(len(row.locations) < 140_000 for row in sketches_df.collect())
    counts = collect_sorted(quality.count_active_locations(sketches_df))
    assert [row[4] for row in counts] == pytest.approx(
        [row[3] for row in counts], rel=0.04
    )
    assert [row[4] for row in counts] == [
        row[4]
        for row in collect_sorted(
            quality.count_active_locations(duplicated_sketches_df)
        )
    ]


def test_spot_check_samples_ten_percent_of_each_stratum_rounded_up(spark, data_dir):
    status_by_line = {
        row["line_id"]: row["status"]
        for row in run_definition("consolidate_ledger", data_dir)
    }
    lines = run_definition("review_worklist", data_dir)
    stratum_by_line = {
        row["line_id"]: (row["analyst"], status_by_line[row["line_id"]])
        for row in lines
    }
    stratum_sizes = Counter(stratum_by_line.values())
    rows = spot_check_sample(spark, data_dir).collect()
    sample_sizes = Counter(
        stratum_by_line[line_id] for line_id in {row.line_id for row in rows}
    )
    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    for row in rows:
        assert (row.analyst, row.status) == stratum_by_line[row.line_id]
        assert row.n_group == stratum_sizes[stratum_by_line[row.line_id]]


def test_large_stratum_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    population_df = spark.range(50_031).selectExpr(
        "id", "if(id < 50001, 'huge', 'small') AS stratum"
    )

    def sample_ids(df, seed):
        sample_df = worklist.stratified_sample(df, ["stratum"], "id", 10, seed)
        return sorted(row.id for row in sample_df.collect())

    sample = sample_ids(population_df, 1)
    assert len(sample) == 5_001 + 3
    assert np.histogram(sample, 5, (0, 50_000))[0] == pytest.approx(
        [1_000] * 5, rel=0.12
    )
    assert (
        sample_ids(population_df.repartition(3), 1)
        == sample
        != sample_ids(population_df, 2)
    )
