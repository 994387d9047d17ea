"""Columns that only one of two tables has."""

from __future__ import annotations

from tasador.operators.profile import compare_tables


def test_columns_of_one_table_only(spark):
    a = spark.createDataFrame([(1, None, "x"), (2, 5, "y")], "id int, size int, name string")
    b = spark.createDataFrame([(1, None)], "id int, Size int")
    got = sorted(tuple(r) for r in compare_tables({"b": b, "a": a}).collect())
    assert got == [("a", "b", "Size", "b", 0), ("a", "b", "name", "a", 2), ("a", "b", "size", "a", 1)]
