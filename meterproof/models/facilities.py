"""A meter's type of site, recognised from the rhythm and direction of its flows."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import month_start
from meterproof.operators.skew import Lookup
from meterproof.sources.scratch import materialize

N_FOLDS = 3
# Levels of a tree beyond those that it needs to give every type a leaf.
EXTRA_TREE_DEPTH = 3

FEATURES = {
    "size": "log1p(sum(gross) / count(DISTINCT month))",
    "net_share": "try_divide(sum(-sign * net), sum(gross))",
    "n_directions": "double(max(sign) - min(sign))",
    "winter_share": "try_divide(sum(if(month(month) IN (12, 1, 2), -sign * net, 0)), sum(gross))",
    "summer_share": "try_divide(sum(if(month(month) IN (6, 7, 8), -sign * net, 0)), sum(gross))",
    "weekend_level": "try_divide(sum(weekend_gross), sum(try_divide(gross, n_rows) * n_weekend))",
    "daily_unrest": "avg(try_divide(spread * n_rows, gross))",
    "monthly_unrest": "try_divide(stddev_pop(gross), avg(gross))",
    "idle_share": "try_divide(sum(n_idle), sum(n_rows))",
}


def flow_features(flows: DataFrame, meters: Lookup) -> DataFrame:
    """``location_id`` and the ``FEATURES``, from flows and the signs of their roles alone."""
    months = (
        flows.selectExpr(
            "*",
            "double(scheduled) + nvl(no_notice, 0) AS volume",
            "weekday(gas_day) >= 5 AS is_weekend",
        )
        .groupBy("location_role_id", month_start("gas_day").alias("month"))
        .agg(
            F.expr("count(volume) AS n_rows"),
            F.expr("sum(volume) AS net"),
            F.expr("sum(abs(volume)) AS gross"),
            F.expr("stddev_pop(volume) AS spread"),
            F.expr("count_if(volume = 0) AS n_idle"),
            F.expr("count(volume) FILTER (WHERE is_weekend) AS n_weekend"),
            F.expr("sum(abs(volume)) FILTER (WHERE is_weekend) AS weekend_gross"),
        )
    )
    features = (
        F.expr(f"round(nvl({sql}, 0D), 6) AS {name}") for name, sql in FEATURES.items()
    )
    return meters.join_totals(months).groupBy("location_id").agg(*features)


def predict_types(features: DataFrame, locations: DataFrame, seed: int) -> DataFrame:
    """``location_id, facility_id, predicted_id, confidence`` by cross-fitted random forests.

    Locations are dealt into folds, and each fold is predicted by a forest grown on the others. So
    no prediction has seen its own label, and a wrong entry cannot vouch for itself.
    """
    types = locations.select("location_id", "facility_id")
    fold = F.pmod(F.xxhash64("location_id", F.lit(seed)), F.lit(N_FOLDS))
    examples = materialize(features.join(types, "location_id").withColumn("fold", fold))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )

    @inheritable_thread_target(features.sparkSession)
    def predict_fold(number: int) -> DataFrame:
        training = vectors.filter(f"fold <> {number} AND facility_id IS NOT NULL")
        return _fit_and_predict(training, vectors.filter(f"fold = {number}"), seed)

    with ThreadPoolExecutor(N_FOLDS) as threads:
        return reduce(DataFrame.union, threads.map(predict_fold, range(N_FOLDS)))


def _fit_and_predict(training: DataFrame, unseen: DataFrame, seed: int) -> DataFrame:
    commonest = (
        training.groupBy("facility_id").count().orderBy(F.desc("count"), "facility_id")
    )
    types = [row.facility_id for row in commonest.collect()]
    if not types:
        blanks = ["bigint(NULL) AS predicted_id", "double(NULL) AS confidence"]
        return unseen.selectExpr("location_id", "facility_id", *blanks)
    known = F.lit(types).cast("array<bigint>")
    # A forest that is not told how many classes there are refuses more than a hundred.
    classes = {"ml_attr": {"type": "nominal", "num_vals": len(types)}}
    label = (F.array_position(known, F.col("facility_id")) - 1).cast("double")
    labelled = training.select("features", label.alias("label", metadata=classes))
    depth = len(types).bit_length() + EXTRA_TREE_DEPTH
    forest = RandomForestClassifier(
        numTrees=24, maxDepth=depth, minInstancesPerNode=2, bootstrap=False, seed=seed
    )
    return (
        forest.fit(labelled)
        .transform(unseen)
        .select(
            "location_id",
            "facility_id",
            F.get(known, F.col("prediction").cast("int")).alias("predicted_id"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """How many locations have each pair of recorded and predicted type."""
    pairs = predictions.groupBy("facility_id", "predicted_id")
    return pairs.agg(F.count("*").alias("n_locations"))
