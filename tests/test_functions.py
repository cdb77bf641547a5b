"""Tests comparing column expressions with plain Python reference results."""

from __future__ import annotations

import math
import random
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gelsieve.functions import literals
from gelsieve.functions.cells import clean_header, finite, to_id, to_label, to_number
from gelsieve.functions.dates import half_year_start, utc_date
from gelsieve.functions.formulation import formulation_key, round_setting
from gelsieve.functions.score import weighted_score
from gelsieve.operators.frames import create_local_dataframe
from tests.awkward import INVALID_NUMBERS, EDGE_CASE_TEXTS


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(spark, zip(values), f"cell {data_type}")
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def reference_parse_number(cell):
    stripped = cell.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII):
        return None
    return float(stripped) if math.isfinite(float(stripped)) else None


def test_to_number_accepts_only_decimal_literals(spark):
    cells = [" 7\t", ".5", "12.", "+1e2", "-3E-1\r\n", None, *INVALID_NUMBERS]
    expected = [7.0, 0.5, 12.0, 100.0, -0.3] + [None] * (1 + len(INVALID_NUMBERS))
    assert evaluate(spark, to_number("cell"), cells) == expected


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0123456789.eE+- \ndf", max_size=7), min_size=100, max_size=200)
)
def test_to_number_matches_python_reference(spark, cells):
    assert evaluate(spark, to_number("cell"), cells) == [
        reference_parse_number(cell) for cell in cells
    ]


def test_to_id_truncates_toward_zero(spark):
    cells = [
        "7.9",
        "-7.9",
        "-0.5",
        "9007199254740991",
        "9007199254740992",
        "-1e30",
        "new",
    ]
    assert evaluate(spark, to_id("cell"), cells) == [
        7,
        -7,
        0,
        2**53 - 1,
        None,
        None,
        None,
    ]


def test_to_label_returns_binary_label_or_null(spark):
    cells = ["1", "1.99", "0.5", "-0.99", "-1", "2", "yes", None]
    assert evaluate(spark, to_label("cell"), cells) == [
        1,
        1,
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_nan_and_infinity_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite("cell"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_rounding_matches_numpy_on_every_tie(spark):
    df = spark.range(100_001).select((F.col("id") / 1000).alias("value"))
    rounded = df.select(round_setting("value", 2).alias("value")).toArrow()["value"]
    np.testing.assert_array_equal(rounded, np.round(np.arange(100_001) / 1000, 2))


@pytest.mark.parametrize("decimals", [0, 3, 6])
def test_formulation_key_formats_ratios_of_any_magnitude_like_python(spark, decimals):
    rng = random.Random(1)
    ratios = [
        rng.uniform(-1, 1) * 10**power for power in range(-8, 38) for _ in range(40)
    ]
    rounded = np.round([0.0, -0.0, *ratios], decimals).tolist()
    df = create_local_dataframe(
        spark, [(-4, ratio, 1234.5) for ratio in rounded], "k long, r double, s double"
    )
    keys = df.select(formulation_key(["k"], ("r", decimals), ("s", 2))).collect()
    assert [key for (key,) in keys] == [
        f"-4|{ratio:.{decimals}f}|1234.50" for ratio in rounded
    ]


def test_formulation_key_is_null_if_any_component_is_null(spark):
    df = create_local_dataframe(
        spark, [(None, 1.0, 1.0), (1, None, 1.0)], "k long, r double, s double"
    )
    assert df.filter(formulation_key(["k"], ("r", 3), ("s", 2)).isNotNull()).isEmpty()


def test_clean_header_normalizes_whitespace(spark):
    cells = ["  Boiling \t\n Point ", "p-  or n-", " ", None]
    assert evaluate(spark, clean_header("cell"), cells) == [
        "Boiling Point",
        "p- or n-",
        None,
        None,
    ]


def test_weighted_score_uses_unnormalized_values(spark):
    df = create_local_dataframe(
        spark, [(2.0, -1.0, 3.0), (2.0, None, 3.0)], "m double, v double, y double"
    )
    scores = df.select(weighted_score({"m": 0.2, "v": -0.05, "y": -0.1})).collect()
    assert [score for (score,) in scores] == [0.2 * 2 + 0.05 - 0.1 * 3, None]


def test_date_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        "2023-06-30 23:59:59.9Z",
        "2023-07-01 00:00:00Z",
        "1969-12-31 23:59:59.5Z",
    ]
    timestamp_col = F.col("cell").cast("timestamp")
    assert evaluate(
        spark,
        F.array(utc_date(timestamp_col), half_year_start(timestamp_col)),
        timestamps,
    ) == [
        [date(2023, 6, 30), date(2023, 1, 1)],
        [date(2023, 7, 1), date(2023, 7, 1)],
        [date(1969, 12, 31), date(1969, 7, 1)],
    ]


def test_literals_round_trip_through_sql_parser(spark):
    numbers = [0.1, -1e-300, 1e22, 5e-324, math.inf, -math.inf]
    strings = [*EDGE_CASE_TEXTS, "${spark.app.name}", None]
    df = spark.range(1).selectExpr(
        *map(literals.double, numbers), *map(literals.text, strings)
    )
    assert list(df.first()) == [*numbers, *strings]
