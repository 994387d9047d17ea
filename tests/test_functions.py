"""Column functions on small literal inputs, including odd values."""

from __future__ import annotations

import datetime as dt
import math
from pyspark.sql import functions as F

from tasador.functions import dates, text


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_capture_time_from_names(spark):
    # Made-up page file names.
    names = [
        ("properties_40.4_-3.7_1000_homes_sale_20241017144407.json",),
        ("properties_40.4_-3.7_1000_homes_sale_20241127202117 (1).json",),  # an uploaded copy
        ("properties_40.4_-3.7_1000_homes_sale_20241332000000.json",),      # month 13
        ("no_digits.json",),
    ]
    digits = _one(spark, dates.capture_digits("n"), names, "n string")
    assert digits == ["20241017144407", "", "20241332000000", ""]
    times = _one(spark, dates.timestamped_capture("n"), names, "n string")
    assert times == [dt.datetime(2024, 10, 17, 14, 44, 7), None, None, None]


def test_quarter_end_period_for_every_month(spark):
    rows = [(dt.datetime(2019 + m % 7, m, 15, 12),) for m in range(1, 13)] + [(None,)]
    got = _one(spark, dates.quarter_end_period("t"), rows, "t timestamp")
    want = [f"{2019 + m % 7}{3 * math.ceil(m / 3):02d}" for m in range(1, 13)] + [None]
    assert got == want


def test_period_parts(spark):
    rows = [("202409",), ("201802",), ("202513",), ("abc",), (None,)]
    years = _one(spark, dates.period_year("p"), rows, "p string")
    quarters = _one(spark, dates.period_quarter("p"), rows, "p string")
    assert years == [2024, 2018, 2025, None, None]
    assert quarters == [3, 1, None, None, None]


def test_integer_and_flag_casts(spark):
    rows = [("2",), ("2.0",), ("2.5",), ("",), ("abc",), (None,)]
    assert _one(spark, text.to_int_strict(F.col("s")), rows, "s string") == [2, 2, None, None, None, None]
    flags = [("true",), ("false]",), (",true",), ("1",), ("0",), ("maybe",), (None,)]
    assert _one(spark, text.clean_flag("s"), flags, "s string") == [True, False, True, True, False, None, None]


def test_plain_decimal(spark):
    rows = [(25000000.0,), (1.5e-05,), (3634.6154,), (float("nan"),), (None,), (-0.5,), (1.5e-20,), (-3e25,), (1.2345678e9,),
            (12345678.75,)]
    got = _one(spark, text.plain_decimal(F.col("x")), rows, "x double")
    assert got == ["25000000.0", "0.000015", "3634.6154", "NaN", None, "-0.5", "0." + "0" * 19 + "15",
                   "-3" + "0" * 25 + ".0", "1234567800.0", "12345678.75"]


def test_space_of_any_kind_is_stripped(spark):
    assert _one(spark, text.strip_space("s"), [("\t a b\n ",), ("",), (None,)], "s string") == ["a b", "", None]


def test_header_names():
    raw = ["﻿Región (nombre)", "a b", "a_b", "Valor=miles €", "Hogares, número", "x\ty", "Total"]
    cleaned = text.dedupe_names([text.sanitize_name(n) for n in raw])
    assert cleaned == ["Región__nombre_", "a_b", "a_b_2", "Valor_miles_€", "Hogares__número", "x_y", "Total"]


def test_constant_columns_under_both_null_rules(spark):
    from tasador.operators.profile import distinct_counts, drop_constant_columns

    rows = [(1, 0.0, "a", None, [1]), (2, -0.0, None, None, [1]), (3, float("nan"), "a", None, [2])]
    df = spark.createDataFrame(rows, "id int, x double, half string, none string, list array<int>")
    counts = {r["column_name"]: r["distinct_values"] for r in distinct_counts(df, ()).collect()}
    assert counts == {"id": 3, "x": 2, "half": 1, "none": 0, "list": 2}
    assert drop_constant_columns(df)[1].columns == ["id", "x", "list"]
    assert drop_constant_columns(df, keep=["none"], count_null=True)[1].columns == ["id", "x", "half", "none", "list"]
    assert {r[1] for r in distinct_counts(df.limit(0), ()).collect()} == {0}


def test_approximate_distinct_counts_are_near_the_exact_ones(spark, sf001):
    from tasador.operators.profile import approx_distinct_counts, distinct_counts

    sales = spark.read.parquet(f"{sf001}/asset_sales.parquet")
    exact = {r[0]: r[1] for r in distinct_counts(sales).collect()}
    near = {r[0]: r[1] for r in approx_distinct_counts(sales).collect()}
    assert near.keys() == exact.keys()
    assert all(abs(near[c] - n) <= 0.05 * n for c, n in exact.items())


def test_compared_tables_list_each_column_of_one_side_only(spark):
    from tasador.operators.profile import compare_tables

    tables = {"a": spark.createDataFrame([(1, None), (2, "x")], "id int, name string"),
              "b": spark.createDataFrame([(1, 2.0)], "id int, Name double")}
    assert sorted(map(tuple, compare_tables(tables).collect())) == [
        ("a", "b", "Name", "b", 1), ("a", "b", "name", "a", 1)]
