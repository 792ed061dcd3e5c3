"""Predict the probability that a plant's mapping is wrong, using analyst findings as labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import correlation
from meterproof.models.logistic import area_under_roc, split_by_date, with_probability
from meterproof.operators import fits, scoring
from meterproof.sources.scratch import materialize

FEATURES = {
    "has_no_overlap": "double(r IS NULL)",
    "misfit": "nvl2(r, 1 - pow(greatest(r, 0D), 2), 0D)",
    "misfit_at_best_lag": "coalesce(1 - best_r2, 1 - r * r, 0D)",
    "usual_gap": "coalesce(median_gap, 0D)",
}


def plant_features(monthly_volumes: DataFrame, threshold: float) -> DataFrame:
    """Compute the ``FEATURES`` and the audit's baseline score, ``plain_doubt``, for each plant.

    Takes the output of ``scoring.outer_join_monthly_series``. The median gap between measured and
    reported volume is robust to typos, and the best lag to misdated reports: both problems lower a
    score even when the mapping is correct.
    """
    relative_gap = "try_divide(abs(measured - reported), abs(measured) + abs(reported))"
    plants = scoring.aggregate_metered_plants(
        monthly_volumes,
        *scoring.outcome(threshold),
        correlation("reported", "measured").alias("r"),
        F.expr(f"median(nanvl({relative_gap}, 1D)) AS median_gap"),
    )
    lag_scores = fits.lagged_agreement(monthly_volumes).select("plant_code", "best_r2")
    return plants.join(lag_scores, "plant_code", "left").selectExpr(
        "plant_code",
        "coalesce(1 - r2, 0.5D) AS plain_doubt",
        *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
    )


def predict_errors(
    features: DataFrame, labels: DataFrame, first_test_day: date
) -> DataFrame:
    """Add ``split``, ``label`` and ``p_wrong``.

    The model is trained on findings assigned before ``first_test_day``.
    """
    columns = {
        "split": split_by_date("assigned_on", first_test_day),
        "label": F.expr("double(NOT mapping_ok)"),
    }
    examples = materialize(
        features.join(labels, "plant_code", "left").withColumns(columns)
    )
    return with_probability(examples, list(FEATURES), "p_wrong")


def quality_report(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of the baseline score on the test split."""
    return area_under_roc(
        predictions.filter("split = 'test'"), ["p_wrong", "plain_doubt"]
    )
