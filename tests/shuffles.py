"""Test helper for counting the rows a job shuffles to produce its output tables."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def shuffled_rows():
    """Yield a list that collects the row count of each shuffle stage for writes in the block."""
    row_counts = []

    def with_shuffle_counts(write):
        def count_and_write(writer, *args, **kwargs):
            writer._df.collect()
            explain = writer._spark._jvm.PythonSQLUtils.explainString
            plan = explain(writer._df._jdf.queryExecution(), "formatted")
            row_counts.extend(
                map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan))
            )
            return write(writer, *args, **kwargs)

        return count_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_shuffle_counts(getattr(DataFrameWriter, method_name)),
            )
        yield row_counts
