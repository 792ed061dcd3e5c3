"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row however often it is used.

    Spark inlines a column's expression into every filter on it, and into the loop of a later
    ``explode``. The optimizer does not inline through a generator, so these columns are wrapped in
    one that yields a single row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))
