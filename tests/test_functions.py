"""Tests for column expressions against literal expected values. Malformed inputs are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterproof.functions import dates, stats, text
from meterproof.operators import ledger
from meterproof.settings import DateWindow, Settings
from tests.builders import make_dataframe


def assert_column_mapping(spark, column_fn, cases, data_type="string"):
    df = make_dataframe(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_parse_id_accepts_only_ascii_digits(spark):
    valid = {"7": 7, "007": 7, "9" * 18: 10**18 - 1}
    invalid = dict.fromkeys([None, "", " 7", "7\n", "+7", "-7", "7.0", "1" * 19, "٧"])
    assert_column_mapping(spark, text.parse_id, valid | invalid)


def test_parse_number_accepts_only_decimal_notation(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "7.5e-05": 7.5e-05}
    invalid = dict.fromkeys(
        [None, "", ".", "nan", "NaN", "Infinity", "1d", "0x1p3", " 1", "1e"]
    )
    assert_column_mapping(spark, text.parse_number, valid | invalid)


def test_parse_period_uses_first_six_characters(spark):
    valid = {"201402": date(2014, 2, 1), "20141231": date(2014, 12, 1)}
    invalid = dict.fromkeys(
        [None, "2014", "20141", "201400", "201413", "2014Q1", "000001"]
    )
    assert_column_mapping(spark, dates.parse_period, valid | invalid)


def test_date_parsing_requires_valid_complete_dates(spark):
    invalid = dict.fromkeys(
        ["2019-02-29", "2019-2-3", "2019", "2019-01-01 10:00", "0000-01-01"]
    )
    assert_column_mapping(
        spark, dates.parse_date, {"2016-02-29": date(2016, 2, 29)} | invalid
    )
    assert_column_mapping(
        spark,
        dates.parse_leading_date,
        {"2019-01-05 10:00": date(2019, 1, 5), "": None},
    )


def test_extract_labelled_field_returns_text_between_first_two_colons_of_segment(spark):
    cases = {
        "a:1|b :\t2 ": "2",
        "|:x:y": "x",
        "a:1|b:": "",
        "a:1|b": None,
        "a:1": None,
        "": None,
    }
    assert_column_mapping(
        spark, lambda line: text.extract_labelled_field(line, 2), cases
    )


def test_id_list_parsing_preserves_order(spark):
    cases = {"12;11;12": [12, 11, 12], "x; 1;2": [2], "": [], None: None}
    assert_column_mapping(spark, text.split_ids, cases)
    assert_column_mapping(
        spark, text.first_id, {"12;11": 12, "5": 5, "x;1": None, ";1": None, None: None}
    )


def test_strips_only_one_leading_byte_order_mark(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {f"{bom}{bom}a": f"{bom}a", f"a{bom}": f"a{bom}", bom: "", None: None}
    assert_column_mapping(spark, text.strip_byte_order_mark, cases)


@pytest.mark.parametrize(
    ("r2", "verdict", "written", "status"),
    [
        (0.5, "confirmed", "0.5000", "good"),
        (0.49996, "issue", "0.5000", "good"),
        (0.4998, "issue", "0.4998", "bad"),
        (0.03125, "issue", "0.0312", "bad"),
        (None, "undefined", "undefined", "N/A"),
        (float("nan"), "pending", "NaN", "N/A"),
    ],
)
def test_verdict_uses_raw_score_and_status_uses_formatted_score(
    spark, r2, verdict, written, status
):
    score = F.lit(r2).cast("double")
    formatted_score = text.format_score(score)
    parsed_score = text.parse_number(formatted_score)
    columns = [
        stats.classify_score(score, 0.5),
        formatted_score,
        stats.label_status(parsed_score, 0.5),
    ]
    assert spark.range(1).select(*columns).first() == (verdict, written, status)


def test_steady_sum_is_independent_of_row_order(spark):
    values = {1: [0.1, 0.2, 0.3], 2: [0.3, 0.2, 0.1], 3: [1e-30], 4: [1e30], 5: [None]}
    rows = [(key, value) for key in values for value in values[key]]
    totals_df = (
        make_dataframe(spark, rows, "key int, x double")
        .groupBy("key")
        .agg(stats.steady_sum("x"))
    )
    assert dict(totals_df.collect()) == {1: 0.6, 2: 0.6, 3: 1e-30, 4: 1e30, 5: None}


IDS = st.integers(0, 10**18 - 1)
SCORES = st.none() | st.integers(0, 10_000).map(lambda n: n / 10_000)
VERDICTS = st.tuples(st.lists(IDS, max_size=4), IDS, SCORES, st.dates(date(1900, 1, 1)))


@settings(max_examples=5, deadline=None, database=None)
@given(verdicts=st.lists(VERDICTS, min_size=10, max_size=30))
def test_log_line_format_and_parse_round_trip(spark, verdicts):
    df = spark.createDataFrame(
        verdicts, "ids array<bigint>, code bigint, r2 double, day date"
    )
    log_line = text.format_log_line(text.join_ids(df.ids), df.code, df.r2, df.day)
    lines_df = df.select(log_line.alias("log_line")).selectExpr(
        "*", "1L AS line_id", "'x' AS log_name"
    )
    parsed_df = ledger.to_ledger_rows(lines_df).select(
        "location_ids", "plant_code", "r2", "run_date"
    )
    assert parsed_df.collect() == verdicts


def test_settings_reject_invalid_values():
    assert DateWindow(date(2014, 1, 31), date(2015, 1, 1)).n_months == 13
    with pytest.raises(ValueError, match="before it starts"):
        DateWindow(date(2014, 1, 2), date(2014, 1, 1))
    with pytest.raises(ValueError, match="threshold"):
        Settings(threshold=50)
