"""Parse a delivered snapshot CSV line by line, so a malformed line does not affect the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import parse_leading_date
from meterproof.functions.text import parse_id, parse_number
from meterproof.operators.columns import with_columns_evaluated_once
from meterproof.operators.skew import repartition_if_small
from meterproof.sources.reports import SNAPSHOT_LAYOUT

VALUE_COLUMNS = list(SNAPSHOT_LAYOUT.columns)
NULL_VOLUME_TOKENS = ["", "NaN"]


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``csv_line`` into the four typed ``VALUE_COLUMNS``, or set ``problem`` if invalid.

    Blank lines and header lines are dropped wherever they appear.
    """
    line = F.col("csv_line")
    data_lines = lines.filter((F.trim(line) != "") & (line != SNAPSHOT_LAYOUT.header))
    day, location, plant, volume = (
        F.expr(f"trim(get(fields, {i}))") for i in range(len(VALUE_COLUMNS))
    )
    typed = with_columns_evaluated_once(
        repartition_if_small(data_lines).withColumn("fields", F.split(line, ",")),
        month=parse_leading_date(day),
        location_id=parse_id(location),
        plant_code=parse_id(plant),
        measured=parse_number(volume),
    )
    problem = (
        F.when(F.size("fields") != len(VALUE_COLUMNS), "field_count")
        .when(F.expr("month IS NULL"), "bad_date")
        .when(F.expr("location_id IS NULL OR plant_code IS NULL"), "bad_id")
        .when(
            F.expr("measured IS NULL") & ~volume.isin(NULL_VOLUME_TOKENS), "bad_number"
        )
    )
    value_exprs = [
        f"if(problem IS NULL, {name}, NULL) AS {name}" for name in VALUE_COLUMNS
    ]
    return typed.withColumn("problem", problem).selectExpr(
        *lines.columns, *value_exprs, "problem"
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NULL").drop("csv_line", "problem")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("problem IS NOT NULL").drop(*VALUE_COLUMNS)
