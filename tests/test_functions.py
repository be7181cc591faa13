"""Example-based tests of scalar column functions, and property-based checks against Python."""

import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stressledger.functions import metrics, numbers, paths, serials, stress
from stressledger.functions.sql import sql_literal_list
from stressledger.sources.tables import create_local_dataframe

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
numeric_text_strategy = st.lists(
    st.text("0123456789.eE+- fx\n", max_size=6), min_size=200, max_size=200
)


def evaluate_column_function(spark, function, inputs, schema="a string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_local_dataframe(spark, rows, schema)
    return [row[0] for row in df.select(function(*df.columns)).collect()]


def assert_function_outputs(spark, function, cases, schema="a string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, schema)))
        == cases
    )


def parse_finite_float(text):
    if not re.fullmatch(r" *[0-9.eE+-]+ *", text):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def test_to_reading_parses_only_finite_decimals(spark):
    assert_function_outputs(
        spark,
        numbers.to_reading,
        {
            "-3.5846e-9": -3.5846e-9,
            " .5 ": 0.5,
            "5.": 5.0,
            "+1E3": 1000.0,
            "1e308": 1e308,
            "1e309": None,
            "9" * 400: None,
            "untest": None,
            "1F": None,
            "NaN": None,
            "0x1p3": None,
            "１": None,
            "\t1": None,
            "1\n": None,
            "": None,
            ".": None,
            None: None,
        },
    )


def test_checked_int_allows_only_lossless_casts(spark):
    assert_function_outputs(
        spark,
        numbers.checked_int,
        {
            "007": 7,
            "1.0": 1,
            "1e2": 100,
            " -3 ": -3,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "1.5": None,
            "1e999": None,
            "retest": None,
            None: None,
        },
    )


@fast_settings
@given(numeric_text_strategy)
def test_number_parsing_matches_python(spark, cells):
    expected_floats = [parse_finite_float(cell) for cell in cells]
    expected_ints = [
        n if n is not None and n.is_integer() and -(2**31) <= n < 2**31 else None
        for n in expected_floats
    ]
    assert evaluate_column_function(spark, numbers.to_reading, cells) == expected_floats
    assert evaluate_column_function(spark, numbers.checked_int, cells) == expected_ints


@fast_settings
@given(st.lists(st.text(), min_size=20, max_size=20))
def test_literals_round_trip_through_sql_parser(spark, texts):
    texts = [*texts, "it's", "back\\", "${spark.app.name}", r"A", "%_\\%", "a''b"]
    assert (
        spark.range(1).selectExpr(f"array({sql_literal_list(texts)})").first()[0]
        == texts
    )


def test_folder_date_uses_only_immediate_parent_folder(spark):
    assert_function_outputs(
        spark,
        paths.folder_date,
        {
            "20210301_a/t.xlsx": date(2021, 3, 1),
            "old/20200229/t.xlsx": date(2020, 2, 29),
            "20210230/t.xlsx": None,
            "2021115/1.xlsx": None,
            "20210301/sub/t.xlsx": None,
            "20210301.xlsx": None,
            "２０２１０３０１/t.xlsx": None,
            "00000101/t.xlsx": None,
        },
    )


def test_file_kind_classifies_paths(spark):
    assert_function_outputs(
        spark,
        paths.file_kind,
        {
            "a/x.XLS": "result",
            "a/_x.xls": "result",
            "a/~$作業伝票 2.XLSX": "ticket",
            "x.XLS": None,
            "作業伝票/x.xlsx": None,
            "a/作業伝票.xlsx.bak": None,
            "a/xXLS": None,
        },
    )


def test_result_suffix_is_added_once(spark):
    assert_function_outputs(
        spark,
        paths.ensure_result_suffix,
        {
            "a": "a.XLS",
            "a.XLS": "a.XLS",
            "a.xls": "a.xls.XLS",
            "aXLSb": "aXLSb",
            "XLS": "XLS.XLS",
            "": ".XLS",
            None: None,
        },
    )


def test_align_serial_parts_fills_chip_position_first(spark):
    cases = {
        "W01-2-3": ("01", "2", "3"),
        "4-7": ("4", None, "7"),
        "12": (None, None, "12"),
        "1-2-x": ("1", None, "2"),
        "1-x-3": ("1", None, "3"),
        "1-x": (None, None, "1"),
        "x": (None, None, None),
        "W１２-3": ("12", None, "3"),
        "1-2-3-4": None,
    }
    digits = evaluate_column_function(spark, serials.serial_digits, cases)
    assert evaluate_column_function(
        spark, serials.align_serial_parts, digits, "a array<string>"
    ) == [*cases.values()]


def test_strip_last_segment_splits_on_last_hyphen_even_within_lot(spark):
    assert_function_outputs(
        spark,
        serials.strip_last_segment,
        {"L1_1-2-3": "L1_1-2", "L-2_12": "L", "L1_5": "L1_5"},
    )


def test_load_time_accepts_only_two_timestamp_formats(spark):
    assert_function_outputs(
        spark,
        stress.load_time,
        {
            "2022-04-08 08:00:05": datetime(2022, 4, 8, 8, 0, 5),
            "2021/3/14 2:30": datetime(2021, 3, 14, 2, 30),
            "2022-04-08 8:00:00": None,
            "2022/2/30 8:00": None,
            "2022/4/8 24:00": None,
            "午前": None,
        },
    )


def test_clock_seconds_ignore_daylight_saving_time(spark):
    times = [datetime(2021, 3, 14, hour, 30) for hour in (1, 2, 3)]
    seconds = evaluate_column_function(
        spark, stress.to_clock_seconds, times, "a timestamp_ntz"
    )
    assert [second - seconds[0] for second in seconds] == [0, 3600, 7200]
    assert (
        evaluate_column_function(spark, stress.from_clock_seconds, seconds, "a bigint")
        == times
    )


def test_metric_sign_scaling_and_detection_floor(spark):
    schema = "name string, value double"
    assert_function_outputs(
        spark, metrics.abs_leakage, {("IGSS", -1.0): 1.0, ("IDSS2", -1.0): -1.0}, schema
    )
    assert_function_outputs(
        spark,
        metrics.scale_resistance,
        {("Ron-", -0.25): -250, ("ron+", 0.25): 0.25},
        schema,
    )
    floor_cases = {
        ("IDSS_600V", 1e-9): 3.04e-8,
        ("IGSS+", 5e-8): 5e-8,
        ("IDSS_IGSS", 0.0): 4e-8,
        ("IGSS+", None): None,
        ("Vth", 0.0): None,
    }
    assert_function_outputs(spark, metrics.detection_floor, floor_cases, schema)


def test_limit_value_converts_to_base_units(spark):
    cases = {
        "500nA": 5e-7,
        "300mR": 0.3,
        "1.2kV": 1200,
        "6 V": 6,
        "1e-5": 1e-5,
        "-2p": -2e-12,
    }
    assert evaluate_column_function(spark, metrics.limit_value, cases) == pytest.approx(
        [*cases.values()], 1e-15, 0
    )
    assert_function_outputs(
        spark,
        metrics.limit_value,
        dict.fromkeys(["---", "", "1MV", "1ua", "mA", "1e999", None]),
    )


def test_reading_equal_to_limit_passes(spark):
    cases = {
        (5e-7, 500 * 1e-9, None): False,
        (5.1e-7, None, 5e-7): True,
        (-1.0, 0.0, 1.0): True,
        (1.0, None, None): None,
        (None, 0.0, 1.0): None,
    }
    assert_function_outputs(
        spark, metrics.breaks_limits, cases, "value double, low double, high double"
    )
