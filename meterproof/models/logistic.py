"""Train a binary classifier on earlier reviews and evaluate it on later ones."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

L2_PENALTY = 0.01
AUC_DECIMALS = 5


def split_by_date(date_col: str, first_test_day: date) -> Column:
    """Return ``train`` before ``first_test_day``, ``test`` from then on, ``unlabelled`` if null."""
    is_train = F.col(date_col) < first_test_day
    return F.when(is_train, "train").when(~is_train, "test").otherwise("unlabelled")


def with_probability(
    examples: DataFrame,
    feature_cols: Sequence[str],
    output_col: str,
    l2_penalty: float = L2_PENALTY,
) -> DataFrame:
    """Add the probability that ``label`` is 1, from a logistic regression on the ``train`` split.

    If the training rows don't contain both classes, no model is fitted and every row gets 0.5.
    The model is applied as a column expression, which is much faster than scoring ML vectors.
    """
    training = examples.filter("split = 'train'")
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        return examples.withColumn(output_col, F.lit(0.5))
    vectors = training.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(regParam=l2_penalty, tol=1e-4, maxIter=50).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    terms = (F.col(feature) * weight for feature, weight in zip(feature_cols, weights))
    return examples.withColumn(
        output_col, 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def area_under_roc(examples: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Return ``ranking, n_examples, auc`` for each score column. Scores must be from 0 to 1.

    Ties count as half. Scores are binned first, so each window partition has one row per bin.
    """
    bins = (
        examples.unpivot("label", list(score_cols), "ranking", "score")
        .groupBy("ranking", F.round("score", AUC_DECIMALS).alias("score"))
        .agg(
            F.expr("count_if(label = 1) AS n_yes"),
            F.expr("count_if(label = 0) AS n_no"),
        )
    )
    negatives_below = (
        F.sum("n_no").over(Window.partitionBy("ranking").orderBy("score"))
        - F.col("n_no") / 2
    )
    return (
        bins.withColumn("n_beaten", negatives_below)
        .groupBy("ranking")
        .agg(
            F.expr("sum(n_yes + n_no) AS n_examples"),
            F.expr(
                "try_divide(sum(n_yes * n_beaten), double(sum(n_yes)) * sum(n_no)) AS auc"
            ),
        )
    )
