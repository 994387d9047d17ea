"""History and gold tables brought up to date from new pages, quarter by quarter.

Both tables stay between runs. A run takes the pages that arrived in one calendar month
and rewrites only the quarters its captures fall in; it logs what it changed there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.dates import quarter_end_period
from tasador.operators import gold as G
from tasador.operators import kept
from tasador.operators.listings import apply_listing_defaults
from tasador.plans.upsert import kept_path
from tasador.schemas import LISTING_COLUMN_NAMES, LISTING_COLUMNS, ddl
from tasador.sources.tables import read_source

HISTORY_NAMES = [*LISTING_COLUMN_NAMES, "extracted_date", "readable_date", "period"]
STORED = (f"{ddl([(name, kind) for name, _, kind in LISTING_COLUMNS])}, extracted_date string, readable_date timestamp, "
          "period string, file_name string, position int")
GOLD = ddl(G.GOLD_COLUMNS)
LOG = "run_month date, period string, rows_added bigint, rows_replaced bigint, gold_rows bigint"


def merge_history(rows: DataFrame) -> DataFrame:
    """One row per listing and capture: that with the smallest file name, then position."""
    values = [c for c in [*HISTORY_NAMES, "file_name", "position"] if c not in ("property_code", "extracted_date")]
    return rows.groupBy("property_code", "extracted_date").agg(
        F.min_by(F.struct(*values), F.struct("file_name", "position")).alias("v")).select("property_code", "extracted_date", "v.*")


def history_rows(sightings: DataFrame) -> DataFrame:
    """History rows from typed sightings, with the place each was taken from."""
    return merge_history(apply_listing_defaults(sightings).withColumn("period", quarter_end_period("readable_date")))


HISTORY = kept.KeptTable(STORED, None, history_rows, merge_history, "cast(period as int)")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """(period, rows_added, rows_replaced) for the periods in which history rows changed."""
    old = before.select(F.col("property_code").alias("old_code"), F.col("extracted_date").alias("old_date"),
                        F.struct(*HISTORY_NAMES).alias("old"))
    pairs = after.join(old, F.col("property_code").eqNullSafe(F.col("old_code")) & (F.col("extracted_date") == F.col("old_date")),
                       "left")
    differs = F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.struct(*HISTORY_NAMES))
    return (pairs.groupBy("period").agg(F.count_if(F.col("old").isNull()).alias("rows_added"),
                                        F.count_if(differs).alias("rows_replaced"))
            .where("rows_added + rows_replaced > 0"))


def kept_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history."""
    return kept.current_rows(spark, root, STORED).select(*HISTORY_NAMES)


def kept_gold(spark: SparkSession, root: str) -> DataFrame:
    """The stored combined gold table."""
    written = kept.stored(spark, f"{root}/buckets", "bucket int, merge int").where(F.col("merge") <= kept.merges_done(spark, root))
    newest = written.groupBy("bucket").agg(F.max("merge").alias("merge"))
    captures = kept.stored(spark, f"{root}/gold", f"{GOLD}, merge int").withColumn("bucket", F.col("period").cast("int"))
    return G.union_vintages([captures.join(F.broadcast(newest), ["bucket", "merge"], "left_semi").select(*G.GOLD_COLUMN_NAMES),
                             kept.stored(spark, f"{root}/gold_2018", GOLD)])


def refresh_changed_periods(pages: DataFrame, sales: DataFrame, root: str, region: str = "Madrid") -> DataFrame:
    """Merges the pages that no earlier run has read into the tables at ``root``, one run
    for each month they arrived in, and returns the log of all runs.

    The 2018 sales are a closed set and stored once. A run that was stopped is repeated as
    a whole; without new pages nothing is written. If a month's pages come in several
    runs, the log adds them up."""
    spark = pages.sparkSession
    if not kept.merges_done(spark, root):
        G.gold_from_sales(sales, region=region).write.mode("overwrite").parquet(f"{root}/gold_2018")
    sold = kept.stored(spark, f"{root}/gold_2018", GOLD).groupBy("period").agg(F.count("*").alias("sold"))
    month = F.trunc("file_modified", "month")
    waiting = kept.new_pages(pages, root).select(month.alias("m")).distinct().orderBy("m").collect()  # one row per month
    for (first,) in waiting:

        def record(number: int, before: DataFrame, after: DataFrame, first=first) -> None:
            gold = G.gold_from_history(after, province=region)
            gold.write.mode("overwrite").parquet(f"{root}/gold/merge={number}")
            counts = spark.read.schema(GOLD).parquet(f"{root}/gold/merge={number}").groupBy("period").agg(F.count("*").alias("seen"))
            (changed_rows(before, after).join(counts, "period", "left").join(sold, "period", "left")
             .select(F.lit(first).alias("run_month"), "period", "rows_added", "rows_replaced",
                     (F.coalesce("seen", F.lit(0)) + F.coalesce("sold", F.lit(0))).alias("gold_rows"))
             .write.mode("overwrite").parquet(f"{root}/log/merge={number}"))

        arrived = pages.where((F.col("file_modified") >= F.lit(first)) & (F.col("file_modified") < F.add_months(F.lit(first), 1)))
        kept.merge_pages(kept.new_pages(arrived, root), root, HISTORY, record)
    log = kept.stored(spark, f"{root}/log", f"{LOG}, merge int").where(F.col("merge") <= kept.merges_done(spark, root))
    return log.groupBy("run_month", "period").agg(
        F.sum("rows_added").alias("rows_added"), F.sum("rows_replaced").alias("rows_replaced"),
        F.max_by("gold_rows", "merge").alias("gold_rows"))


def run_refresh_changed_periods(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Brings the kept history and gold tables of these sources up to date."""
    return refresh_changed_periods(read_source(spark, source_dir, "listing_pages"), read_source(spark, source_dir, "asset_sales"),
                                   kept_path(spark, source_dir, "history_by_period", root))
