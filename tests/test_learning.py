"""Tests for the ML models: accuracy on held-out labels and absence of data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterproof.models import anomalies, facilities
from meterproof.plans.data import AuditData
from meterproof.plans.learning import jobs
from meterproof.sources.workspace import Workspace
from tests import awkward, brute_force
from tests.builders import body, collect_sorted, write_tables
from tests.compare import run_definition
from tests.shuffles import shuffled_rows

FIRST_TEST_DAY = date(2019, 7, 1)


def read_report(spark, out_dir, name, schema):
    return Workspace(spark, out_dir).table(name, schema).read().collect()


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    "job", [jobs.mapping_error_model, jobs.learned_location_matcher]
)
def test_held_out_labels_do_not_affect_predictions(spark, tmp_path, job):
    def get_predictions(dir_name, flip_test_labels):
        checks = [
            (*check[:5], check[5] != (flip_test_labels and check[4] >= FIRST_TEST_DAY))
            for check in awkward.tables()["review_checks"]
            if check[0] < 50
        ]
        data_dir = write_tables(
            tmp_path / dir_name, **(awkward.tables() | {"review_checks": checks})
        )
        return [row[-1] for row in collect_sorted(job(spark, data_dir))]

    baseline = get_predictions("as_found", False)
    assert len(set(baseline)) > 10
    assert get_predictions("flipped", True) == pytest.approx(baseline, abs=1e-9)


def test_single_class_labels_give_constant_prediction(spark, tmp_path):
    checks = [(1, awkward.code(1), "1", None, date(2019, 3, 1), True)]
    data_dir = write_tables(
        tmp_path / "tables", **(awkward.tables() | {"review_checks": checks})
    )
    assert {
        row.p_wrong for row in jobs.mapping_error_model(spark, data_dir).collect()
    } == {0.5}


def test_nowcast_outperforms_per_plant_least_squares_baseline(
    spark, sample_dir, out_dir
):
    first_test_month, baseline = date(2018, 1, 1), {}
    aligned = run_definition("aligned_months", sample_dir)
    for code, plant_rows in brute_force.group_rows(aligned, "plant_code").items():
        train_rows = [
            r
            for r in plant_rows
            if r["month"] < first_test_month and r["reported"] is not None
        ]
        if len(train_rows) >= 12:
            x, y = np.array(
                [(row["measured"], row["reported"]) for row in train_rows]
            ).T
            coeffs = np.polyfit(x, y, 1) if np.ptp(x) else [y.mean()]
            test_rows = (row for row in plant_rows if row["month"] >= first_test_month)
            baseline |= {
                (code, r["month"]): max(np.polyval(coeffs, r["measured"]), 0)
                for r in test_rows
            }
    rows = jobs.consumption_nowcast(spark, sample_dir, out_dir=out_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(baseline)
    assert all(0 <= row.predicted < np.inf for row in rows)
    labelled_rows = [row for row in rows if row.reported is not None]
    model_error = sum(abs(row.predicted - row.reported) for row in labelled_rows)
    baseline_error = sum(abs(baseline[row[:2]] - row.reported) for row in labelled_rows)
    assert model_error < baseline_error
    schema = "model_error double, baseline_error double"
    (report,) = read_report(spark, out_dir, "nowcast_errors", schema)
    assert tuple(report) == pytest.approx((model_error, baseline_error))


def test_held_out_reports_do_not_affect_nowcast(spark, awkward_dir, tmp_path):
    def mask_test_period(values):
        return [
            [f"{m:%Y%m}", None if m.year == 2018 else value]
            for m, value in values.items()
        ]

    reports = brute_force.reported(awkward_dir).items()
    payloads = [
        (code, awkward.FETCHED_AT, body({}, data=mask_test_period(values)), None)
        for code, values in reports
    ]
    data_dir = write_tables(
        tmp_path, **(awkward.tables() | {"series_payloads": payloads})
    )
    before, after = (
        collect_sorted(jobs.consumption_nowcast(spark, d))
        for d in (awkward_dir, data_dir)
    )
    assert [row[3] for row in after] == pytest.approx(
        [row[3] for row in before], rel=1e-12
    )


def test_seasonal_clusters_are_compact_converged_and_deterministic(
    spark, sample_dir, configure
):
    profiles = {}
    for code, plant_reports in brute_force.reported(sample_dir).items():
        monthly_values = [
            [v for month, v in plant_reports.items() if month.month == n]
            for n in range(1, 13)
        ]
        if (
            all(monthly_values)
            and (
                means := np.array([np.mean(values) for values in monthly_values])
            ).sum()
            > 0
        ):
            profiles[code] = means / means.sum()
    rows = collect_sorted(jobs.seasonal_profile_clusters(spark, sample_dir))
    codes, cluster_ids, distances = map(np.array, zip(*rows))
    assert codes.tolist() == sorted(profiles) and set(cluster_ids) <= set(range(5))

    points = np.array([profiles[code] for code in codes])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids, axis=1), abs=1e-9
    )
    assert np.all(
        distances
        <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 1e-9
    )
    july_quintiles = np.array_split(points[np.argsort(points[:, 6], kind="stable")], 5)
    baseline_inertia = sum(
        np.sum((quintile - quintile.mean(axis=0)) ** 2) for quintile in july_quintiles
    )
    assert np.sum(distances**2) < 0.7 * baseline_inertia

    configure("spark.sql.shuffle.partitions", "3")
    rerun_rows = collect_sorted(jobs.seasonal_profile_clusters(spark, sample_dir))
    assert [row[:2] for row in rerun_rows] == [row[:2] for row in rows]


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    full_year = dict.fromkeys(range(12), 5)
    plant_series = [
        full_year,
        full_year,
        full_year | {3: None},
        dict.fromkeys(full_year, 0),
        dict.fromkeys(full_year, -1),
    ]
    payloads = [
        (code, awkward.FETCHED_AT, body(values), None)
        for code, values in enumerate(plant_series)
    ]
    data_dir = write_tables(tmp_path, series_payloads=payloads)
    rows = collect_sorted(jobs.seasonal_profile_clusters(spark, data_dir))
    assert rows == [(0, 0, 0.0), (1, 0, 0.0)]


def test_no_location_is_predicted_from_its_own_label(spark, awkward_dir):
    data = AuditData(spark, awkward_dir)
    features_df = facilities.flow_features(data.window_flows, data.meters)
    single_label = F.expr("if(location_id = 1, 10000000000, NULL)")
    locations_df = data.table("locations").withColumn("facility_id", single_label)
    rows = facilities.predict_types(features_df, locations_df, 7).collect()
    predictions = {row.location_id: (row.predicted_id, row.confidence) for row in rows}
    assert predictions[1] == (None, None)
    assert set(predictions.values()) == {(None, None), (10**10, 1.0)}


def test_predicts_rarest_facility_type_with_over_100_classes(spark):
    locations_df = spark.range(121 * 20 - 5).selectExpr(
        "id AS location_id", "id DIV 20 AS facility_id"
    )
    digit_exprs = ["double(facility_id % 11)", "double(facility_id DIV 11)"]
    feature_exprs = (
        f"{digit_exprs[n % 2]} AS {name}" for n, name in enumerate(facilities.FEATURES)
    )
    rows = facilities.predict_types(
        locations_df.selectExpr("location_id", *feature_exprs), locations_df, 7
    ).collect()
    correct_ids = {
        row.facility_id for row in rows if row.predicted_id == row.facility_id
    }
    assert 120 in correct_ids and len(correct_ids) > 100


def test_detects_flatline_and_new_meter_spike_outside_audit_window(spark, tmp_path):
    rng = random.Random(5)
    days = [date(2018, 6, 1) + timedelta(n) for n in range(90)]
    volumes = {
        (m, n): round(rng.gauss(1000, 80)) for m in range(1, 20) for n in range(90)
    }
    volumes |= {(1, n): 1000 for n in range(30, 50)}
    volumes |= {(0, n): 9000 if n == 85 else 900 + n for n in range(80, 90)}
    data_dir = write_tables(
        tmp_path,
        flows=[
            (m, days[n], volume, 0, datetime(2019, 1, 1))
            for (m, n), volume in volumes.items()
        ],
        location_roles=[(meter, meter, 1) for meter in range(20)],
        flow_roles=[(1, "delivery", -1)],
        locations=[(meter, 1, "", 2, None, "North") for meter in range(20)],
    )
    ranking = sorted(jobs.meter_anomaly_scores(spark, data_dir).collect())
    assert {
        (r.location_id, r.direction, r.first_day, r.last_day) for r in ranking[:2]
    } == {
        (1, "flat", days[30], days[49]),
        (0, "high", days[85], days[85]),
    }
    assert ranking[-1].score < 2.5


def test_outage_and_spike_outrank_weekly_seasonality_and_shared_weather_effects(
    spark, tmp_path
):
    rng = random.Random(4)
    days = [date(2015, 1, 1) + timedelta(n) for n in range(730)]
    posted_at = datetime(2017, 1, 1)

    def simulate_volume(meter, n):
        weekend_factor = 0.3 if meter == 1 and days[n].weekday() >= 5 else 1
        weather_factor = 3 if 400 <= n < 410 else 1
        fault_factor = (
            0 if meter == 2 and 200 <= n < 208 else 10 if (meter, n) == (3, 600) else 1
        )
        return round(
            1000
            * weekend_factor
            * weather_factor
            * fault_factor
            * rng.lognormvariate(0, 0.1)
        )

    data_dir = write_tables(
        tmp_path,
        flows=[
            (m, days[n], simulate_volume(m, n), None, posted_at)
            for m in range(40)
            for n in range(730)
        ],
        location_roles=[(meter, meter, 1) for meter in range(40)],
        flow_roles=[(1, "delivery", -1)],
        locations=[(meter, 1, "", 2, None, "North") for meter in range(40)],
    )
    first, second, *others = sorted(
        jobs.meter_anomaly_scores(spark, data_dir).collect()
    )
    assert {
        (r.location_id, r.direction, r.first_day, r.last_day) for r in (first, second)
    } == {
        (2, "low", days[200], days[207]),
        (3, "high", days[600], days[600]),
    }
    assert all(row.score < second.score / 2 for row in others)


def test_anomaly_ranking_avoids_shuffling_daily_rows_and_is_independent_of_block_size(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(6)
    days = [date(2015, 1, 1) + timedelta(n) for n in range(120)]
    meter_days = [
        (meter, day) for meter in range(60) for day in days if rng.random() < 0.9
    ]
    data_dir = write_tables(
        tmp_path,
        flows=[
            (m, day, round(rng.gauss(100, 9)), 0, datetime(2016, 1, 1))
            for m, day in meter_days
        ],
        location_roles=[(meter, meter, 1) for meter in range(60)],
        flow_roles=[(1, "delivery", -1)],
        locations=[
            (meter, 1, "", 2, None, "North" if meter else None) for meter in range(60)
        ],
    )
    with shuffled_rows() as shuffle_counts:
        baseline_rows = collect_sorted(jobs.meter_anomaly_scores(spark, data_dir))
    assert baseline_rows and max(shuffle_counts) < len(meter_days) / 4
    monkeypatch.setattr(anomalies, "DAYS_PER_BLOCK", 300)
    small_block_rows = collect_sorted(jobs.meter_anomaly_scores(spark, data_dir))
    for row, expected in zip(small_block_rows, baseline_rows, strict=True):
        assert row[:-2] == expected[:-2] and row[-2:] == pytest.approx(expected[-2:])
