"""Listing-feed jobs: landed pages to sightings, history and snapshot, and the
reports built on them. Each ``run_*`` job reads its sources from a folder of
Parquet tables, writes its own table under the warehouse, and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import listings as L
from tasador.session import warehouse
from tasador.sources.tables import read_source, write_and_reload


def pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed pages table."""
    return read_source(spark, source_dir, "listing_pages")


def run_explode_page_listings(spark: SparkSession, source_dir: str,
                              root: str | None = None) -> DataFrame:
    """Stores the sightings table: one row per listing shown on a page."""
    out = L.explode_page_listings(pages(spark, source_dir))
    return write_and_reload(out, root or warehouse(spark), "silver", "listing_sightings")


def run_listing_history(spark: SparkSession, source_dir: str,
                        root: str | None = None) -> DataFrame:
    """Stores the cleaned history, partitioned by quarter period."""
    out = L.listing_history(pages(spark, source_dir))
    return write_and_reload(out, root or warehouse(spark), "silver", "listing_history",
                            partition_by=["period"])


def run_listing_snapshot(spark: SparkSession, source_dir: str,
                         root: str | None = None) -> DataFrame:
    """Stores the per-listing snapshot, kept apart from the history."""
    out = L.listing_snapshot(pages(spark, source_dir))
    return write_and_reload(out, root or warehouse(spark), "silver", "listing_snapshot")


def listing_price_drops(history: DataFrame) -> DataFrame:
    """Every capture whose price fell below the listing's previous priced capture.

    The window is partitioned by listing; a listing has at most one row per
    capture, so no partition grows beyond the number of captures.
    """
    from pyspark.sql import Window

    priced = history.where(F.col("price").isNotNull()) \
        .select("property_code", "readable_date", "price")
    w = Window.partitionBy("property_code").orderBy("readable_date")
    with_prev = priced.withColumn("previous_price", F.lag("price").over(w))
    drops = with_prev.where(F.col("price") < F.col("previous_price"))
    return drops.select(
        "property_code", "readable_date", "previous_price", "price",
        (F.lit(100.0) * (F.col("previous_price") - F.col("price")) / F.col("previous_price"))
        .alias("drop_pct"),
    )


def run_listing_price_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_price_drops(L.listing_history(pages(spark, source_dir), ["price"]))


def new_listings_per_period(history: DataFrame) -> DataFrame:
    """Listings first seen in each quarter, by the operation of that first capture."""
    first = history.groupBy("property_code").agg(
        F.min_by(F.struct("period", "operation"), F.col("readable_date")).alias("f"))
    return first.groupBy(F.col("f.period").alias("period"), F.col("f.operation").alias("operation")) \
        .agg(F.count(F.lit(1)).alias("new_listings"))


def run_new_listings_per_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_listings_per_period(L.listing_history(pages(spark, source_dir), ["operation"]))


def district_price_summary(history: DataFrame) -> DataFrame:
    """Sale listings by municipality, district and quarter."""
    sale = history.where(F.col("operation") == "sale")
    ratio = F.when(F.col("price").isNotNull() & (F.col("size") > 0), F.col("price") / F.col("size"))
    return sale.groupBy("municipality", "district", "period").agg(
        F.count_distinct("property_code").alias("listings"),
        F.count(F.lit(1)).alias("captures"),
        F.avg(ratio).alias("avg_price_per_sqm"),
    )


def run_district_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return district_price_summary(L.listing_history(
        pages(spark, source_dir), ["municipality", "district", "operation", "price", "size"]))


def approx_district_price_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of price per m² per district, by the
    mergeable quantile sketch of ``percentile_approx`` (rank error about
    1 / accuracy of the group size)."""
    rows = snapshot.where((F.col("operation") == "sale") & F.col("price").isNotNull()
                          & (F.col("size") > 0))
    value = F.col("price") / F.col("size")
    q = rows.groupBy("municipality", "district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("municipality", "district", "listings",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def run_approx_district_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_district_price_quantiles(L.listing_snapshot(pages(spark, source_dir)))
