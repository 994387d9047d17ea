"""The log of listing changes against snapshots rebuilt for every day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tasador.operators.changelog import publish_changes, sets_after
from tasador.plans.changes import PUBLISH_LISTING_CHANGES_SQL, run_publish_listing_changes
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


def test_few_sets_cover_all_runs():
    for run in range(1, 300):
        sets = sets_after(run, 4)
        assert sum(span for _, span in sets) == run and len(sets) <= 3 * 5
        # A set takes in whole older sets only.
        older = sets_after(run - 1, 4)
        taken = [span for n, span in older if n > run - sets[0][1]]
        assert sum(taken) == sets[0][1] - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_days_at_once(spark, scale, tmp_path):
    path = os.path.join(data_root(), scale)
    assert_same_rows(run_publish_listing_changes(spark, path, str(tmp_path)), duck(path), PUBLISH_LISTING_CHANGES_SQL)


def test_separate_runs_and_a_repeated_one(spark, sf0001, tmp_path):
    pages, root = spark.read.parquet(f"{sf0001}/listing_pages.parquet"), str(tmp_path / "log")
    days = sorted(r[0] for r in pages.select(F.to_date("file_modified")).distinct().collect())
    ends = [days[len(days) * i // 5] for i in range(1, 5)] + [days[-1]]
    for end in ends:
        got = publish_changes(pages.where(F.to_date("file_modified") <= F.lit(end)), root, fan=2)
    assert_same_rows(got, duck(sf0001), PUBLISH_LISTING_CHANGES_SQL)
    assert not (tmp_path / "log/state/merge=6").exists()
    # A run that stopped before it recorded its pages is repeated without effect on the log.
    (tmp_path / "log/pages/merge=5").rename(tmp_path / "stopped")
    assert_same_rows(publish_changes(pages, root, fan=2), duck(sf0001), PUBLISH_LISTING_CHANGES_SQL)
