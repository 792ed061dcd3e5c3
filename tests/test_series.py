"""Tests for validating and flattening API responses. Malformed payloads are synthetic."""

import json
from collections import Counter
from datetime import datetime

from meterproof.operators import series
from meterproof.plans.data import AuditData
from tests.builders import (
    body,
    entry,
    make_dataframe,
    month,
    collect_sorted,
    write_tables,
)

VALID_PAYLOAD = body({0: 7})
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
PAYLOADS_BY_ERROR = {
    None: [
        VALID_PAYLOAD,
        BOM + VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\r\n",
        body({}),
        VALID_PAYLOAD.replace('"lat"', '"note": 1, "note": 2, "lat"'),
        body({0: 7}, lat=-1e2, start=201401, end=""),
        body({}, data=[[201401, {"not": "a number"}]]),
        json.dumps({"x": [{}], "series": [entry({0: 7}), 5, None, {"data": [1, [2]]}]}),
    ],
    "fetch_failed": [None],
    "no_entry": [
        "",
        "null",
        "<html>",
        "{}",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + " x",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + '],"x":[1',
        VALID_PAYLOAD + '],"closed":true} junk',
        VALID_PAYLOAD + ',{"seal":"SEAL"}]} junk',
        VALID_PAYLOAD + '],"bodies":[{"seal":"SEAL"},' + VALID_PAYLOAD,
        BOM + BOM + VALID_PAYLOAD,
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("7", "NaN"),
        '{"series": []}',
        '{"series": null}',
        json.dumps({"series": entry({0: 7})}),
        json.dumps({"Series": [entry({0: 7})]}),
    ],
    "bad_field": [
        '{"series": [null]}',
        '{"series": [5]}',
        json.dumps({"series": [json.dumps(entry({0: 7}))]}),
        VALID_PAYLOAD.replace('"end"', '"finish"'),
        *(body({0: 7}, lon=value) for value in (None, "", "W", "NaN", True, [1])),
        *(
            body({}, data=data)
            for data in (None, "", {}, [1], [None], [["201401"]], [[1, 2, 3]])
        ),
    ],
    "bad_period": [
        *(
            body({}, data=[[period, 1]])
            for period in (None, "2014", "201413", "2014Q1", " 201401")
        ),
        body({}, data=[["201401", 1], ["20140115", 1]]),
    ],
}


def parse_response_bodies(spark, bodies, error=None):
    rows = [
        (code, datetime(2018, 12, 1), payload, error)
        for code, payload in enumerate(bodies)
    ]
    return series.parse_payloads(make_dataframe(spark, rows, "series_payloads"))


def test_malformed_payloads_are_classified_by_error_type(spark):
    expected = {
        payload: error_type
        for error_type, payloads in PAYLOADS_BY_ERROR.items()
        for payload in payloads
    }
    assert (
        dict(parse_response_bodies(spark, expected).select("body", "problem").collect())
        == expected
    )


def test_fetch_error_invalidates_well_formed_payload(spark):
    assert series.extract_metadata(
        parse_response_bodies(spark, [VALID_PAYLOAD], "HTTP 500")
    ).collect() == [(0, "fetch_failed", None, None, None, None, None, None)]


def test_parses_numeric_and_quoted_values_and_counts_pos_from_end(spark):
    parsed_df = parse_response_bodies(
        spark, [body({0: 7, 1: None, 2: "12.5", 3: "W", 4: 1.5e20, 5: True})]
    )
    expected_values = [7.0, None, 12.5, None, 1.5e20, None]
    assert collect_sorted(series.explode_reported_series(parsed_df)) == [
        (0, month(n), value, n + 1) for n, value in enumerate(expected_values)
    ]
    assert series.extract_metadata(parsed_df).collect() == [
        (0, None, 30.5, -90.25, "201401", "201805", 6, 3)
    ]


def test_empty_series_is_valid_response_with_no_points(spark):
    reported_df = series.explode_reported_series(
        parse_response_bodies(spark, [body({}), "{"])
    )
    assert collect_sorted(reported_df) == [(0, None, None, None)]
    assert series.points(reported_df).isEmpty()


def test_revisions_keep_partition_size_bounded_for_many_responses(spark, tmp_path):
    n_plants, refetched_payload = 30_000, body({0: 8})
    data_dir = write_tables(
        tmp_path,
        series_payloads=[
            (code, datetime(2019, 1, 1), VALID_PAYLOAD, None)
            for code in range(n_plants)
        ],
        series_refetches=[
            (n, n, datetime(2019, 2, 1), refetched_payload, None)
            for n in range(0, n_plants, 2)
        ],
    )
    revised_df = AuditData(spark, data_dir).revised
    points = collect_sorted(
        revised_df.selectExpr("plant_code", "reported", "spark_partition_id()")
    )
    assert [point[:2] for point in points] == [
        (code, 8 - code % 2) for code in range(n_plants)
    ]
    assert max(Counter(partition_id for _, _, partition_id in points).values()) <= 3000
