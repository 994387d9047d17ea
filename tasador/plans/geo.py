"""Spatial jobs: proximity features, search grids, radius search and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.operators import spatial as S
from tasador.operators.listings import typed_sightings
from tasador.sources.tables import read_source

# Columns the proximity table leaves out before dropping incomplete rows:
# sparse or identifier-like columns that would otherwise remove most sales.
PROXIMITY_DROPPED = ["CONSTRUCTIONYEAR", "FLATLOCATIONID", "FLOORCLEAN", "AMENITYID",
                     "BUILTTYPEID_1", "BUILTTYPEID_2", "BUILTTYPEID_3", "CADASTRALQUALITYID",
                     "CADCONSTRUCTIONYEAR", "CADDWELLINGCOUNT", "CADMAXBUILDINGFLOOR"]


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = cond & c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def sales_proximity_features(sales: DataFrame, pois: DataFrame, region: str = "Madrid") -> DataFrame:
    """One city's complete, de-duplicated sales with the distance to the
    nearest POI of each category, minimised over all rows of an ``ASSETID``.

    The rows are hash-partitioned once by ``ASSETID``: the de-duplication and
    the per-asset minimum (a window over ``ASSETID``) both reuse that
    partitioning, so the plan has a single shuffle. POIs join on the region
    column as a size-checked broadcast.
    """
    rows = sales.where(F.col("region") == region).repartition("ASSETID").dropDuplicates() \
        .drop(*PROXIMITY_DROPPED)
    rows = complete_rows(rows)
    with_dist = S.with_nearest_poi(rows, pois, "region")
    cols = [f"min_distance_to_{c}" for c in sorted(S.PROXIMITY_CATEGORIES)]
    per_asset = Window.partitionBy("ASSETID")
    return with_dist.select(*rows.columns, *[F.min(c).over(per_asset).alias(c) for c in cols])


def run_sales_proximity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_proximity_features(read_source(spark, source_dir, "asset_sales"),
                                    read_source(spark, source_dir, "poi_sets"))


def run_listing_poi_proximity(spark: SparkSession, source_dir: str, region: str = "Madrid") -> DataFrame:
    """Nearest-POI distances for every current listing with coordinates."""
    from tasador.operators.listings import listing_snapshot

    snap = listing_snapshot(read_source(spark, source_dir, "listing_pages")) \
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("property_code", "latitude", "longitude")
    out = S.with_nearest_poi(snap, read_source(spark, source_dir, "poi_sets"), region,
                             lat="latitude", lon="longitude")
    return out.select("property_code", *[f"min_distance_to_{c}" for c in sorted(S.PROXIMITY_CATEGORIES)])


def run_pairwise_poi_distances(spark: SparkSession, source_dir: str, region: str = "Madrid") -> DataFrame:
    """Every distinct sale of the region with coordinates, paired with every
    POI of the region."""
    sales = located_sales(read_source(spark, source_dir, "asset_sales").where(F.col("region") == region))
    pois = S.poi_points(read_source(spark, source_dir, "poi_sets"), region) \
        .withColumn("poi_region", F.lit(region))
    pairs = S.pairwise_distances(sales, pois, "region", "poi_region", "LATITUDE", "LONGITUDE")
    return pairs.select("ASSETID", "PERIOD", "category", "poi_index", "distance_m")


def collect_search_grid(origins: DataFrame, rows: int = 9, cols: int = 5) -> DataFrame:
    g = S.search_grid(origins, rows=rows, cols=cols)
    return g.select("origin_id", F.col("grid_row").cast("int"), F.col("grid_col").cast("int"),
                    F.col("centre_latitude").alias("latitude"),
                    F.col("centre_longitude").alias("longitude"))


def run_collect_search_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return collect_search_grid(read_source(spark, source_dir, "search_origins"))


def latest_positions(pages: DataFrame) -> DataFrame:
    """One row per listing: coordinates and operation from its latest
    sighting that has both coordinates."""
    s = typed_sightings(pages, ["latitude", "longitude", "operation"])
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = F.when(has, F.struct("readable_date", "file_name", "position"))
    latest = s.groupBy("property_code").agg(
        F.max_by(F.struct("latitude", "longitude", "operation"), order).alias("l"))
    return latest.where(F.col("l").isNotNull()).select("property_code", "l.*") \
        .where(F.col("latitude").isNotNull())


def radius_listing_search(origins: DataFrame, pages: DataFrame) -> DataFrame:
    """Listings of each search's operation within the search radius of each
    grid centre (haversine)."""
    grid = S.search_grid(origins).select(
        "origin_id", F.col("grid_row").cast("int").alias("grid_row"),
        F.col("grid_col").cast("int").alias("grid_col"), "centre_latitude", "centre_longitude",
        F.col("operation").alias("search_operation"), F.col("distance").alias("radius"))
    bounds = grid.agg(F.max("radius").alias("r"), F.max(F.abs("centre_latitude")).alias("lat")).first()
    if bounds["r"] is None:
        return grid.sparkSession.createDataFrame(
            [], "origin_id bigint, grid_row int, grid_col int, property_code string, distance_m double")
    listings = latest_positions(pages)
    pairs = S.radius_join(grid, listings, float(bounds["r"]), "centre_latitude", "centre_longitude",
                          "latitude", "longitude", float(bounds["lat"]),
                          extra_condition=F.col("operation") == F.col("search_operation"))
    return pairs.where(F.col("distance_m") <= F.col("radius")) \
        .select("origin_id", "grid_row", "grid_col", "property_code", "distance_m")


def run_radius_listing_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return radius_listing_search(read_source(spark, source_dir, "search_origins"),
                                 read_source(spark, source_dir, "listing_pages"))


def located_sales(sales: DataFrame, *values: str) -> DataFrame:
    """Each asset's sale in each period once, with its city, coordinates and the named
    columns; sales without usable coordinates are left out. Only these columns are
    read and shuffled: sales that agree in asset and period are copies."""
    x, y = F.col("LONGITUDE"), F.col("LATITUDE")
    return sales.select("ASSETID", "PERIOD", "region", "LATITUDE", "LONGITUDE", *values) \
        .where(x.isNotNull() & ~F.isnan(x) & y.isNotNull() & ~F.isnan(y)).dropDuplicates(["ASSETID", "PERIOD"])


def assign_sales_to_zones(sales: DataFrame, zones: DataFrame) -> DataFrame:
    pts = located_sales(sales)
    return S.assign_zones(pts, zones, ["ASSETID", "PERIOD"], "region", "LONGITUDE", "LATITUDE") \
        .select("ASSETID", "PERIOD", "region", "zone_id")


def run_assign_sales_to_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_sales_to_zones(read_source(spark, source_dir, "asset_sales"),
                                 read_source(spark, source_dir, "district_zones"))


def sales_price_by_zone(sales: DataFrame, zones: DataFrame) -> DataFrame:
    """Sales count and average price per m² by city, zone and quarter.

    Price and area travel with each sale through the zone assignment (they
    are part of the distinct row), so the sales are de-duplicated once and
    never joined back."""
    pts = located_sales(sales, "PRICE", "CONSTRUCTEDAREA")
    assigned = S.assign_zones(pts, zones, ["ASSETID", "PERIOD", "PRICE", "CONSTRUCTEDAREA"],
                              "region", "LONGITUDE", "LATITUDE")
    ok = F.col("PRICE").isNotNull() & ~F.isnan("PRICE") & (F.col("CONSTRUCTEDAREA") > 0)
    return assigned.groupBy("region", "zone_id", "PERIOD").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(F.when(ok, F.col("PRICE") / F.col("CONSTRUCTEDAREA"))).alias("avg_price_per_sqm"),
    )


def run_sales_price_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_price_by_zone(read_source(spark, source_dir, "asset_sales"),
                               read_source(spark, source_dir, "district_zones"))
