"""Builders for small test tables, API responses and log lines."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterproof.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples, given a flat DDL schema or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
        for i, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(list(rows), schema), SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), f"{folder}/{name}.parquet"
        )
    return str(folder)


def month(offset):
    """Return the first day of the month ``offset`` months after January 2014."""
    return date(2014 + offset // 12, offset % 12 + 1, 1)


def entry(values, **fields):
    """Build a reporting service series entry from values keyed by month offset."""
    data = [
        [f"{month(offset):%Y%m}", value]
        for offset, value in sorted(values.items(), reverse=True)
    ]
    return {
        "lat": "30.5",
        "lon": -90.25,
        "start": "201401",
        "end": "201805",
        "data": data,
    } | fields


def body(values, **fields):
    return json.dumps({"series": [entry(values, **fields)]})


def log_line(loc_id, plant_code, r2, day="2019-01-31"):
    return (
        f"loc_id : {loc_id} | plant_code : {plant_code} | R2 : {r2} | date_att: {day}"
    )


def collect_sorted(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
