"""Steps that request and parse each plant's monthly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.functions import dates
from meterproof.operators import series
from meterproof.plans.data import AuditData
from meterproof.sources.scratch import materialize
from meterproof.sources.service import series_requests


def series_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series id to request for each mapped plant."""
    return series_requests(AuditData(spark, data_dir).pairs)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and summarize the first series in each response, without validating it."""
    return series.decode_entries(
        AuditData(spark, data_dir).table("series_payloads")
    ).selectExpr(
        "plant_code",
        "has_entry",
        "entry.start AS start_period",
        "entry.end AS end_period",
        "bigint(greatest(array_size(entry.data), 0)) AS n_pairs",
    )


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response's periods into months; a period that invalidates the response is null."""
    entries = series.decode_entries(AuditData(spark, data_dir).table("series_payloads"))
    pairs = entries.select("plant_code", F.explode("entry.data").alias("pair"))
    period = F.get("pair", 0)
    month = dates.parse_period(period)
    return pairs.select("plant_code", period.alias("period"), month.alias("month"))


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly values from all valid responses without storing them."""
    return series.points(AuditData(spark, data_dir).reported_ever).drop("pos")


def chronological_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each plant's points oldest first by reversing the order returned by the service."""
    points = materialize(series.points(AuditData(spark, data_dir).reported_ever))
    return points.orderBy("plant_code", "pos")
