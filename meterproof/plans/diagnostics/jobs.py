"""Jobs that diagnose plant scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterproof.matching import weights
from meterproof.models import bootstrap, robust_line
from meterproof.operators import fits, mapping, scoring, snapshot_file, variants
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.scratch import materialize

YEARLY_CUTOFFS = tuple(date(year, 1, 1) for year in range(2015, 2020))


def regression_fit(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each fit's slope, intercept and sign, to detect reversed meters and unit errors."""
    return fits.regression_fit(
        AuditData(spark, data_dir, settings).aligned, settings.threshold
    )


def robust_fit(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Fit an outlier-resistant linear regression of metered on reported volume for each plant."""
    scored = AuditData(spark, data_dir, settings).scored_months
    return robust_line.fit_plants(scored.filter(fits.HAS_RESIDUALS_CONDITION))


def residual_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find the outlier months that reduce a plant's agreement score."""
    return fits.residual_outliers(AuditData(spark, data_dir, settings).scored_months)


def rolling_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compute agreement over a rolling 12-month window, to show when a mapping was valid."""
    return fits.rolling_agreement(AuditData(spark, data_dir, settings).aligned)


def lagged_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find each plant's best-fitting lag in months, to detect reports dated early or late."""
    data = AuditData(spark, data_dir, settings)
    return fits.lagged_agreement(
        scoring.outer_join_monthly_series(data.volumes, data.reported_ever)
    )


def deseasonalized_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Identify plants that are confirmed only because both series share the same seasonality."""
    scored = AuditData(spark, data_dir, settings).scored_months
    return fits.deseasonalized_agreement(scored, settings.threshold)


def agreement_break(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find the change-point month in the relationship between a suspect plant and its meters."""
    scored = AuditData(spark, data_dir, settings).scored_months
    return fits.agreement_break(scored, settings.threshold)


def score_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Bootstrap a 90% confidence interval per score, to find verdicts sensitive to a few months."""
    scored = AuditData(spark, data_dir, settings).scored_months
    return bootstrap.score_intervals(scored, settings.threshold, settings.seed)


def location_contribution(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Measure how each meter of a multi-meter plant raises or lowers the plant's score."""
    data = AuditData(spark, data_dir, settings)
    snapshot = materialize(data.snapshot)
    aligned = scoring.align_monthly_series(snapshot, data.reported)
    return variants.compute_location_contribution(snapshot, aligned, settings.threshold)


def location_weights(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Estimate the fraction of each meter's volume that a multi-meter plant consumes."""
    data = AuditData(spark, data_dir, settings)
    snapshot = materialize(data.snapshot)
    scored = scoring.scored_months(
        scoring.align_monthly_series(snapshot, data.reported)
    )
    return weights.location_weights(snapshot, scored, settings.window)


def mode_disagreement(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Show where no-notice volume causes the snapshot audit and the live audit to disagree."""
    data = AuditData(spark, data_dir, settings)
    return variants.compare_audit_modes(
        data.attributed, data.pairs, data.reported, settings.threshold
    )


def verdicts_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    cutoffs: Sequence[date] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Replay the audit as of past dates, to show how late-arriving postings change verdicts."""
    data = AuditData(spark, data_dir, settings)
    return variants.verdicts_as_of(
        data.window_flows, data.meter_plants, data.reported, cutoffs, settings.threshold
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Show the trade-off between confirmed plants and analyst-labeled errors at each threshold."""
    data = AuditData(spark, data_dir, settings)
    labels = mapping.get_plant_labels(data.table("review_checks"))
    return variants.sweep_thresholds(data.verdicts, labels)


def rejected_link_impact(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Show how removing the links that analysts rejected changes each affected plant's verdict."""
    data = AuditData(spark, data_dir, settings)
    return variants.rescore_without_rejected_links(
        data.volumes, data.findings, data.reported, settings.threshold
    )


def revision_impact(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare each plant's verdict on its initial reports with that on its revised reports."""
    data = AuditData(spark, data_dir, settings)
    revised_verdicts = scoring.compute_plant_verdicts(
        data.volumes, data.revised, settings.threshold
    )
    return variants.compare_verdicts(data.verdicts, revised_verdicts)


def archive_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare verdicts on the archived snapshot with verdicts on current flows.

    This distinguishes mappings that were always wrong from those that have regressed.
    """
    data = AuditData(spark, data_dir, settings)
    archive = snapshot_file.get_valid_rows(
        snapshot_file.parse_snapshot_lines(data.snapshot_lines())
    )
    reported = materialize(data.reported_ever)
    threshold = settings.threshold
    verdict_dfs = (
        scoring.compute_plant_verdicts(df, reported, threshold)
        for df in (archive, data.volumes)
    )
    return variants.compare_verdicts(*verdict_dfs)
