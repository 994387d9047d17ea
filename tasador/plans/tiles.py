"""Asking prices as map tiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.operators.listings import listing_snapshot
from tasador.plans.listings_sql import SNAPSHOT_CTE
from tasador.session import warehouse
from tasador.sources.tables import read_source, write_and_reload

TILE = ["operation", "zoom", "tile_x", "tile_y"]


def price_tiles(snapshot: DataFrame, first_zoom: int = 10, last_zoom: int = 16) -> DataFrame:
    """Listings and median price per m² of every map tile with a listing, at each zoom level.

    Equal values of a tile are counted together before they are ranked, and ranked as a sorted
    stream, so a tile may hold any number of listings."""
    value = F.col("price") / F.col("size")
    rows = snapshot.where("price is not null and not isnan(price) and size > 0 and latitude between -85 and 85 "
                          "and longitude >= -180 and longitude < 180")
    n, lat = F.pow(F.lit(2.0), F.col("zoom")), F.radians("latitude")
    x = F.floor(n * (F.col("longitude") + 180) / 360)
    y = F.floor(n * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    spots = rows.select("operation", "latitude", "longitude", value.alias("value"),
                        F.explode(F.sequence(F.lit(first_zoom), F.lit(last_zoom))).alias("zoom"))
    counted = spots.groupBy("operation", "zoom", x.cast("int").alias("tile_x"), y.cast("int").alias("tile_y"), "value").agg(
        F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*TILE).orderBy("value"))
    ranked = counted.select("*", up_to.alias("up_to"), F.sum("n").over(Window.partitionBy(*TILE)).alias("listings"))
    # The two middle ranks are the same for an odd number of listings.
    low, high = F.floor((F.col("listings") + 1) / 2), F.floor((F.col("listings") + 2) / 2)
    holds = [(F.col("up_to") >= rank) & (F.col("up_to") - F.col("n") < rank) for rank in (low, high)]
    middle = [F.max(F.when(h, F.col("value"))) for h in holds]
    return ranked.where(holds[0] | holds[1]).groupBy(*TILE, "listings").agg(((middle[0] + middle[1]) / 2).alias("median_price_per_sqm"))


def run_price_map_tiles(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stores the tiles of the current listings by zoom level, sorted by tile, and returns them."""
    tiles = price_tiles(listing_snapshot(read_source(spark, source_dir, "listing_pages")))
    ordered = tiles.repartition("zoom").sortWithinPartitions("zoom", "tile_x", "tile_y")
    return write_and_reload(ordered, root or warehouse(spark), "gold", "price_tiles", partition_by=["zoom"])


PRICE_MAP_TILES_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT operation, zoom::INTEGER AS zoom, floor(pow(2, zoom) * (longitude + 180) / 360)::INTEGER AS tile_x,
  floor(pow(2, zoom) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2)::INTEGER AS tile_y,
  count(*) AS listings, median(price / size) AS median_price_per_sqm
FROM snapshot, range(10, 17) AS r(zoom)
WHERE price IS NOT NULL AND NOT isnan(price) AND size > 0 AND latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
GROUP BY ALL"""
