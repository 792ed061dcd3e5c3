"""Jobs that train a model, apply it, and write an evaluation report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterproof.models import (
    anomalies,
    facilities,
    mapping_errors,
    matcher,
    nowcast,
    seasons,
)
from meterproof.operators import mapping, scoring
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.scratch import materialize
from meterproof.sources.workspace import Workspace

FIRST_TEST_DAY = date(2019, 7, 1)
FIRST_NOWCAST_MONTH = date(2018, 1, 1)


def mapping_error_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    first_test_day: date = FIRST_TEST_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each plant's mapping is wrong, to prioritize reviews.

    Writes ``mapping_error_quality``, comparing the model with the baseline score on the test set.
    """
    data = AuditData(spark, data_dir, settings)
    monthly_series = scoring.outer_join_monthly_series(data.volumes, data.reported_ever)
    features = mapping_errors.plant_features(monthly_series, settings.threshold)
    labels = mapping.get_plant_labels(data.table("review_checks"))
    predictions = mapping_errors.predict_errors(features, labels, first_test_day)
    report = mapping_errors.quality_report(predictions)
    Workspace(spark, out_dir).publish("mapping_error_quality", report)
    return predictions.select("plant_code", "split", "p_wrong")


def learned_location_matcher(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    first_test_day: date = FIRST_TEST_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict, for every plant, the probability that each meter in its county supplies it.

    Writes ``matcher_hit_rates``: how often a test plant's top-ranked meter is an approved one.
    """
    data = AuditData(spark, data_dir, settings)
    features = matcher.pair_features(data.counties)
    review_checks = data.table("review_checks")
    predictions = matcher.predict_matches(
        features, data.findings, review_checks, first_test_day
    )
    report = matcher.hit_rates(predictions)
    Workspace(spark, out_dir).publish("matcher_hit_rates", report)
    return predictions.select("plant_code", "location_id", "split", "p_match")


def consumption_nowcast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    first_month: date = FIRST_NOWCAST_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate consumption from ``first_month`` onward, holding out those months' reports.

    Writes ``nowcast_errors``: the holdout error of the model and of a least-squares baseline.
    """
    aligned = AuditData(spark, data_dir, settings).aligned
    predictions = materialize(nowcast.nowcast(aligned, first_month))
    report = nowcast.error_report(predictions)
    Workspace(spark, out_dir).publish("nowcast_errors", report)
    return predictions.drop("baseline")


def seasonal_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    n_clusters: int = 5,
) -> DataFrame:
    """Cluster plants by seasonal consumption profile, to compare each with its peers."""
    profiles = seasons.compute_seasonal_profiles(
        AuditData(spark, data_dir, settings).reported_ever
    )
    return seasons.cluster_profiles(profiles, n_clusters, settings.seed)


def facility_type_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each meter's facility type from its flows, to impute or validate recorded types.

    Writes ``facility_confusion``: the number of locations by recorded and predicted type.
    """
    data = AuditData(spark, data_dir, settings)
    features = facilities.flow_features(data.window_flows, data.meters)
    predictions = materialize(
        facilities.predict_types(features, data.table("locations"), settings.seed)
    )
    report = facilities.confusion_matrix(predictions)
    Workspace(spark, out_dir).publish("facility_confusion", report)
    return predictions


def meter_anomaly_scores(
    spark: SparkSession, data_dir: str, *, min_score: float = 0
) -> DataFrame:
    """Rank the periods in which a meter deviates from its own baseline and from its peers.

    Reads all flows, and returns the full ranking unless it is filtered by ``min_score``.
    """
    data = AuditData(spark, data_dir)
    peers = data.by_location(anomalies.peer_groups(data.table("locations")))
    daily_volumes = anomalies.daily_location_volumes(
        data.table("flows"), data.meters.then(peers)
    )
    return anomalies.rank_anomalous_runs(anomalies.score_days(daily_volumes), min_score)
