"""Listings kept as a log of changes.

A run stores the state of the listings that its pages touched, as a small set sorted by
listing, and never rewrites the rest. Reading merges the sets. So that there are never many,
every run whose number divides by a power of ``fan`` merges the sets of that many runs into
its own: a listing is rewritten only as often as the number of runs has digits.

    state/merge=<n>      the set of run n and of the runs it took in
    changes/merge=<n>    the published changes of run n
    pages/merge=<n>      the page files that run n read

A run counts once its pages are recorded, which is its last step. One that stopped earlier
is repeated under the same number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.operators import kept
from tasador.operators.listings import typed_sightings
from tasador.schemas import LISTING_COLUMNS, ddl

#: The published columns. The distance depends on the search, not on the listing.
COLUMNS = [(name, kind) for name, _, kind in LISTING_COLUMNS if name != "distance"]
VALUES = [name for name, _ in COLUMNS if name != "property_code"]
#: Where a value was last seen, and the value.
SEEN = "struct<k: struct<readable_date: timestamp, file_name: string, position: int>, v: {}>"
STATE = ddl([("property_code", "string")] + [(name, SEEN.format(kind)) for name, kind in COLUMNS if name != "property_code"])
CHANGES = "run_day date, change string, " + ddl(COLUMNS)


def sets_after(run: int, fan: int) -> list[tuple[int, int]]:
    """The sets that hold the state after a run, newest first: the run that wrote each, and how
    many runs it covers."""
    sets = []
    while run:
        span = 1
        while run % (span * fan) == 0:
            span *= fan
        sets.append((run, span))
        run -= span
    return sets


def merge_states(states: DataFrame) -> DataFrame:
    """One state per listing: each value that was seen last."""
    return states.groupBy("property_code").agg(*[F.max(c).alias(c) for c in VALUES])


def _read_sets(spark: SparkSession, root: str, runs: list[int]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).parquet(*[f"{root}/state/merge={n}" for n in runs])


def daily_states(pages: DataFrame) -> DataFrame:
    """What the pages of each day say of each listing: the last known value of every column."""
    sightings = typed_sightings(pages, [name for name, _ in COLUMNS], carried=("file_modified",)).where("property_code is not null")
    place = F.struct("readable_date", "file_name", "position").alias("k")
    return sightings.groupBy("property_code", F.to_date("file_modified").alias("run_day")).agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(place, F.col(c).alias("v")))).alias(c) for c in VALUES])


def _snapshot_row() -> Column:
    """The listing's row in the snapshot; NULL while its floor is unknown."""
    values = {c: F.col(f"{c}.v") for c in VALUES}
    values["status"] = F.coalesce(values["status"], F.lit("original"))
    for flag in ("exterior", "isparkingspaceincludedinprice"):
        values[flag] = F.coalesce(values[flag], F.lit(False))
    return F.when(F.col("floor").isNotNull(), F.struct(*[v.alias(c) for c, v in values.items()]))


def publish_changes(pages: DataFrame, root: str, fan: int = 4) -> DataFrame:
    """Takes in the pages that no earlier run has read and returns all changes published so far:
    for each day, the listings whose snapshot row is new (``added``) or differs (``changed``).

    Days that wait are taken in together and published one by one. A day is to be complete when
    it is taken in; pages found later with an older date still change the state and are published
    under their own date. Without new pages nothing is written."""
    spark = pages.sparkSession
    new = kept.new_pages(pages, root)
    if not new.isEmpty():
        _take_in(new, root, fan)
    return kept.stored(spark, f"{root}/changes", f"{CHANGES}, merge int").where(
        F.col("merge") <= kept.merges_done(spark, root)).drop("merge")


def _take_in(new: DataFrame, root: str, fan: int) -> None:
    spark = new.sparkSession
    run = kept.merges_done(spark, root) + 1
    daily_states(new).write.mode("overwrite").parquet(f"{root}/batches/merge={run}")
    batch = spark.read.parquet(f"{root}/batches/merge={run}")
    older = _read_sets(spark, root, [n for n, _ in sets_after(run - 1, fan)])
    known = merge_states(older.join(batch.select("property_code").distinct(), "property_code", "left_semi"))

    days = Window.partitionBy("property_code").orderBy(F.asc_nulls_first("run_day"))
    steps = known.withColumn("run_day", F.lit(None).cast("date")).unionByName(batch).select(
        "property_code", "run_day", F.lead("property_code").over(days).isNull().alias("newest"),
        *[F.max(c).over(days).alias(c) for c in VALUES])
    steps.write.mode("overwrite").parquet(f"{root}/steps/merge={run}")
    steps = spark.read.parquet(f"{root}/steps/merge={run}")

    rows = steps.select("property_code", "run_day", _snapshot_row().alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(days)).where("run_day is not null and now is not null and not now <=> before")
    (rows.select("run_day", F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"), "property_code", "now.*")
     .write.mode("overwrite").parquet(f"{root}/changes/merge={run}"))

    span = sets_after(run, fan)[0][1]
    taken_in = _read_sets(spark, root, [n for n, _ in sets_after(run - 1, fan) if n > run - span])
    state = steps.where("newest").drop("newest", "run_day")
    state = merge_states(state.unionByName(taken_in)) if span > 1 else state
    state.sortWithinPartitions("property_code").write.mode("overwrite").parquet(f"{root}/state/merge={run}")
    new.select(*kept.PAGE_KEY).write.mode("overwrite").parquet(f"{root}/pages/merge={run}")
