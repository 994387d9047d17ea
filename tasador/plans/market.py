"""Market reports on the listing tables: time on market, gross rental yield, prices
by district zone and over the same homes, comparable listings, and what drives the price
model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.functions.dates import timestamped_capture, wall_seconds
from tasador.functions.text import strip_space
from tasador.operators import spatial as S
from tasador.operators.listings import json_array_elements, listing_history, listing_snapshot
from tasador.operators.nearest import nearest_points
from tasador.plans.geo import located_sales
from tasador.plans.gold import gold_table
from tasador.schemas import FEATURES, LABEL
from tasador.session import scratch
from tasador.sources.tables import read_source


def listing_time_on_market(history: DataFrame) -> DataFrame:
    """Days between a listing's first and last capture, summarised by the
    municipality, district, operation and quarter of its first capture."""
    first = F.struct("municipality", "district", "operation", "period")
    per_listing = history.groupBy("property_code").agg(
        F.min_by(first, F.col("readable_date")).alias("f"),
        F.min("readable_date").alias("first_seen"), F.max("readable_date").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"))
    days = (wall_seconds("last_seen") - wall_seconds("first_seen")) / F.lit(86400.0)
    rows = per_listing.select("f.*", days.alias("days"), "captures")
    return rows.groupBy("municipality", "district", "operation", F.col("period").alias("first_period")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("days").alias("avg_days_on_market"),
        F.max("days").alias("max_days_on_market"),
        F.avg("captures").alias("avg_captures"),
    )


def run_listing_time_on_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_time_on_market(listing_history(
        read_source(spark, source_dir, "listing_pages"), ["municipality", "district", "operation"]))


def rental_yield_by_district(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median asking rent and sale price per m² per district, and the gross
    yield they imply (12 months of rent over the sale price). Medians come
    from the mergeable ``percentile_approx`` sketch."""
    rows = snapshot.where(F.col("price").isNotNull() & (F.col("size") > 0)
                          & F.col("operation").isin("sale", "rent"))
    value = F.col("price") / F.col("size")
    g = rows.groupBy("municipality", "district").agg(
        F.count_if(F.col("operation") == "sale").alias("sale_listings"),
        F.count_if(F.col("operation") == "rent").alias("rent_listings"),
        F.percentile_approx(F.when(F.col("operation") == "sale", value), 0.5, accuracy).alias("sale_per_sqm"),
        F.percentile_approx(F.when(F.col("operation") == "rent", value), 0.5, accuracy).alias("rent_per_sqm"),
    )
    return g.withColumn("gross_yield_pct", F.try_divide(F.lit(1200.0) * F.col("rent_per_sqm"),
                                                         F.col("sale_per_sqm")))


def run_rental_yield_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return rental_yield_by_district(listing_snapshot(read_source(spark, source_dir, "listing_pages")))


def listings_per_zone(snapshot: DataFrame, zones: DataFrame) -> DataFrame:
    """Current listings placed in the district polygons of their municipality
    by coordinates: listings per zone and operation, and the average asking
    price per m²; listings outside every zone form the NULL zone."""
    pts = snapshot.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("property_code", "municipality", "operation", "price", "size", "latitude", "longitude")
    keys = ["property_code", "operation", "price", "size"]
    placed = S.assign_zones(pts, zones, keys, "municipality", "longitude", "latitude")
    ratio = F.when(F.col("price").isNotNull() & (F.col("size") > 0), F.col("price") / F.col("size"))
    return placed.groupBy(F.col("municipality").alias("city"), "zone_id", "operation").agg(
        F.count(F.lit(1)).alias("listings"), F.avg(ratio).alias("avg_price_per_sqm"))


def run_listings_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return listings_per_zone(listing_snapshot(read_source(spark, source_dir, "listing_pages")),
                             read_source(spark, source_dir, "district_zones"))


def run_price_model_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the saved price model needs each feature: its share of the extra held-out
    error that arises when a feature is replaced by its average."""
    from tasador.plans.training import held_out_rows, saved_price_model

    model, folder = saved_price_model(spark, source_dir), scratch(spark, "feature-importance")
    held_out_rows(spark, source_dir).write.parquet(folder)  # the pages are parsed once
    rows = spark.read.parquet(folder)
    means = rows.agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    # Each row as it is, and once for each feature with that feature's average.
    rows = rows.withColumn("averaged", F.explode(F.array(*[F.lit(f) for f in ["", *FEATURES]])))
    rows = rows.withColumns({f: F.when(F.col("averaged") == f, F.lit(means[f])).otherwise(F.col(f)) for f in FEATURES})
    error = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)))
    errors = {name: e or 0.0 for name, e in model.transform(rows).groupBy("averaged").agg(error).collect()}
    extra = {f: max(0.0, errors.get(f, 0.0) - errors.get("", 0.0)) for f in FEATURES}
    total = sum(extra.values()) or 1.0
    return spark.createDataFrame([(f, e / total) for f, e in extra.items()], "feature string, importance double")


def price_cut_share_by_district(history: DataFrame) -> DataFrame:
    """Share of sale listings with at least one price cut, per municipality,
    district and quarter: a cut is a capture priced below the listing's
    previous priced capture (as in the price-drop report)."""
    from tasador.plans.listings import listing_price_drops

    sale = history.where(F.col("operation") == "sale")
    cuts = listing_price_drops(sale).select("property_code", "readable_date").withColumn("cut", F.lit(True))
    marked = sale.join(cuts, ["property_code", "readable_date"], "left")
    g = marked.groupBy("municipality", "district", "period").agg(
        F.count_distinct("property_code").alias("listings"),
        F.count_distinct(F.when(F.col("cut"), F.col("property_code"))).alias("listings_with_cut"))
    return g.withColumn("cut_share", F.try_divide(F.col("listings_with_cut").cast("double"), F.col("listings")))


def run_price_cut_share_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_cut_share_by_district(listing_history(
        read_source(spark, source_dir, "listing_pages"), ["municipality", "district", "operation", "price"]))


def search_page_saturation(pages: DataFrame) -> DataFrame:
    """Per saved search (trimmed, lower-cased) and capture day: pages, pages
    whose search matched more than one page of 50 (only page 1 is kept),
    listings shown and matches reported, to size what the feed drops."""
    p = pages.select(F.lower(strip_space("alertName")).alias("alert_key"),
                     F.to_date(timestamped_capture(F.col("file_name"))).alias("capture_day"),
                     "totalPages", "total",
                     F.size(json_array_elements(F.col("elementList"))).alias("shown")) \
        .where(F.col("capture_day").isNotNull())
    return p.groupBy("alert_key", "capture_day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("totalPages") > 1).alias("saturated_pages"),
        F.sum(F.when(F.col("shown") >= 0, F.col("shown"))).cast("bigint").alias("listings_shown"),
        F.sum("total").cast("bigint").alias("matches_reported"))


def run_search_page_saturation(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_page_saturation(read_source(spark, source_dir, "listing_pages"))


def like_for_like_price_change(gold: DataFrame) -> DataFrame:
    """Price change between successive periods over the homes offered in both, so that
    a changed mix of listings doesn't count: the geometric mean of their price ratios,
    in percent. A home's price in a period is the mean over its rows there."""
    rows = gold.where(F.col("listing_id").isNotNull() & F.col("period").isNotNull()
                      & (F.col("price") > 0) & ~F.isnan("price"))
    prices = rows.groupBy("listing_id", "period").agg(F.ln(F.avg("price")).alias("log_price"))
    earlier = Window.partitionBy("listing_id").orderBy("period")
    steps = prices.select(
        "period", F.lag("period").over(earlier).alias("seen_before"),
        (F.col("log_price") - F.lag("log_price").over(earlier)).alias("step"))
    # A table has few periods, so that one task can put them in order.
    periods = rows.select("period").distinct().select(
        "period", F.lag("period").over(Window.orderBy("period")).alias("previous_period"))
    matched = F.col("seen_before") == F.col("previous_period")
    return steps.join(F.broadcast(periods), "period").groupBy("period", "previous_period").agg(
        F.count_if(matched).alias("matched_listings"),
        (F.lit(100.0) * F.expm1(F.avg(F.when(matched, F.col("step"))))).alias("change_pct"))


def run_like_for_like_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return like_for_like_price_change(gold_table(spark, source_dir))


def asking_price_vs_2018_by_zone(snapshot: DataFrame, sales: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean price per m² of every district zone in the 2018 sales and in the current sale
    listings of the province named like the city, and the change in percent."""
    then = located_sales(sales, "PRICE", "CONSTRUCTEDAREA").select(
        F.lit(True).alias("old"), F.col("region").alias("place"), F.col("LONGITUDE").alias("x"),
        F.col("LATITUDE").alias("y"), F.col("PRICE").alias("price"), F.col("CONSTRUCTEDAREA").cast("double").alias("area"))
    now = snapshot.where(F.col("operation") == "sale").select(
        F.lit(False).alias("old"), F.col("province").alias("place"), F.col("longitude").alias("x"),
        F.col("latitude").alias("y"), "price", F.col("size").alias("area"))
    points = then.unionByName(now).where((F.col("area") > 0) & ~F.isnan("area") & F.col("price").isNotNull()
                                         & ~F.isnan("price") & ~F.isnan("x") & ~F.isnan("y"))
    value, old = F.col("price") / F.col("area"), F.col("old")
    zones = zones.dropDuplicates(["city", "zone_id"])
    found = points.join(S.zone_boxes(zones), S.in_zone("place", "x", "y")).groupBy(
        F.col("_z_city").alias("city"), F.col("_z_id").alias("zone_id")).agg(
        F.count_if(old).alias("sales_2018"), F.count_if(~old).alias("listings_now"),
        F.avg(F.when(old, value)).alias("price_per_sqm_2018"), F.avg(F.when(~old, value)).alias("price_per_sqm_now"))
    change = F.try_divide(F.lit(100.0) * (F.col("price_per_sqm_now") - F.col("price_per_sqm_2018")),
                          F.col("price_per_sqm_2018"))
    return zones.select("city", "zone_id", "zone_name").join(found, ["city", "zone_id"], "left").select(
        "city", "zone_id", "zone_name", F.coalesce("sales_2018", F.lit(0)).alias("sales_2018"),
        F.coalesce("listings_now", F.lit(0)).alias("listings_now"), "price_per_sqm_2018", "price_per_sqm_now",
        change.alias("change_pct"))


def run_asking_price_vs_2018_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return asking_price_vs_2018_by_zone(listing_snapshot(read_source(spark, source_dir, "listing_pages")),
                                        read_source(spark, source_dir, "asset_sales"),
                                        read_source(spark, source_dir, "district_zones"))


def nearest_comparables(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other sale listings with as many rooms, for every sale listing with
    a place, price and size, and what they ask per m²."""
    sale = snapshot.where((F.col("operation") == "sale") & F.col("price").isNotNull() & (F.col("size") > 0)).select(
        "property_code", "rooms", "latitude", "longitude", (F.col("price") / F.col("size")).alias("price_per_sqm"))
    folder = scratch(snapshot.sparkSession, "comparables")
    sale.write.parquet(folder)  # the snapshot is built once
    sale = snapshot.sparkSession.read.parquet(folder)
    near = nearest_points(sale, k, "property_code", "rooms", "latitude", "longitude")
    prices = sale.select(F.col("property_code").alias("near_id"), "price_per_sqm")
    return near.join(prices, "near_id").select(F.col("id").alias("property_code"), "rank",
                                               F.col("near_id").alias("comparable_code"), "distance_m", "price_per_sqm")


def run_nearest_comparables(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_comparables(listing_snapshot(read_source(spark, source_dir, "listing_pages")))
