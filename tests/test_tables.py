"""Stored tables keep the values of later rows."""

from __future__ import annotations

from tasador.sources.tables import overwrite_evolving


def test_a_fraction_widens_a_stored_whole_number(spark, tmp_path):
    root = str(tmp_path)
    overwrite_evolving(spark.createDataFrame([(1, "a")], "n long, old string"), root, "silver", "t")
    path = overwrite_evolving(spark.createDataFrame([(1.7,)], "n double"), root, "silver", "t")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1.7, None)]
