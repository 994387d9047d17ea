"""Exact nearest points without comparing all pairs.

Space is cut into cubes of doubling sizes. A point searches around the smallest cube of
its own that holds enough candidates: none of its nearest can be farther away than that
cube's diagonal. Places on the globe lie in space too, so neither the poles nor the date
line is a special case, and a shorter straight line means a shorter way along the surface.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.geo import EARTH_RADIUS_KM, haversine_m
from tasador.session import scratch

RADIUS_M = EARTH_RADIUS_KM * 1000.0
#: Edge of the smallest cubes, in metres; where points lie denser, each meets more of them.
FINEST_M = 50.0 / 16
#: Edges double up to this level; cubes are then wider than any coordinate.
TOP = 24
AXES = ("x", "y", "z")
FINE = [f"fine_{a}" for a in AXES]
CUBE = [f"cube_{a}" for a in AXES]


def on_globe(lat: str, lon: str) -> dict[str, Column]:
    """The coordinates in metres of a place on the globe."""
    phi, theta = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(theta) * RADIUS_M, "y": F.cos(phi) * F.sin(theta) * RADIUS_M, "z": F.sin(phi) * RADIUS_M}


def _fine() -> dict[str, Column]:
    """The smallest cube of a point."""
    return {f"fine_{a}": F.floor(F.col(a) / FINEST_M).cast("int") for a in AXES}


def _cube(level: str) -> list[Column]:
    """The cube of a point at a level, from its smallest cube."""
    return [F.expr(f"shiftright(fine_{a}, {level})").alias(f"cube_{a}") for a in AXES]


def close_pairs(asking: DataFrame, offered: DataFrame, enough: int) -> DataFrame:
    """Pairs of rows of one ``group`` that hold, for every asking row, its ``enough`` nearest
    offered rows, or all if there are fewer.

    Both sides have group, x, y and z (metres); other columns are kept and must differ in
    name. Both are read several times, so they should be stored tables. Rows farther apart
    than the nearest can be are left out."""
    spark, folder = asking.sparkSession, scratch(asking.sparkSession, "full-cubes")
    each_level = F.explode(F.sequence(F.lit(0), F.lit(TOP)))
    asking, offered = asking.withColumns(_fine()), offered.withColumns(_fine())
    full = (offered.groupBy("group", *FINE).count().withColumn("level", each_level)
            .groupBy("group", "level", *_cube("level")).agg(F.sum("count").alias("held")).where(F.col("held") >= enough))
    (asking.select("group", *FINE).distinct().withColumn("level", each_level).select("*", *_cube("level"))
     .join(full, ["group", "level", *CUBE], "left_semi").groupBy("group", *FINE).agg(F.min("level").alias("level"))
     .write.parquet(folder))
    smallest = spark.read.parquet(folder)
    levels = sorted({TOP, *[r[0] for r in smallest.select("level").distinct().collect()]})
    # Cubes twice as wide as the one found: those next to a point's own reach past the diagonal.
    edge = F.lit(FINEST_M) * F.pow(F.lit(2.0), F.col("level"))
    wide = edge * 2
    step = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    asking = asking.join(smallest, ["group", *FINE], "left")
    # Without a full cube all candidates count: at the top they lie in the cubes next to the origin.
    everywhere = F.col("level").isNull()
    asking = asking.withColumns({"everywhere": everywhere, "level": F.coalesce("level", F.lit(TOP))})
    # The full cube's farthest corner; a metre more than covers rounding.
    corner = [F.greatest(F.col(a) - low, low + edge - F.col(a)) for a in AXES for low in [F.expr(f"shiftright(fine_{a}, level)") * edge]]
    asking = asking.withColumn("reach", F.when(~F.col("everywhere"), F.sqrt(sum(c * c for c in corner)) + 1.0))
    for a in AXES:
        own = F.expr(f"shiftright(fine_{a}, level + 1)")
        asking = asking.withColumn("step", step).withColumn(f"cube_{a}", own + F.col("step")).withColumn(
            f"gap_{a}", F.greatest(F.col(f"cube_{a}") * wide - F.col(a), F.col(a) - (F.col(f"cube_{a}") + 1) * wide, F.lit(0.0)))
    near = sum(F.col(f"gap_{a}") * F.col(f"gap_{a}") for a in AXES) <= F.col("reach") * F.col("reach")
    asking = asking.where(near | F.col("everywhere")).drop(*FINE, *[f"gap_{a}" for a in AXES], "step", "everywhere")
    found = offered.withColumn("level", F.explode(F.array(*[F.lit(i) for i in levels]))).select("*", *_cube("level + 1")).drop(*FINE)
    found = found.withColumnsRenamed({a: f"near_{a}" for a in AXES})
    apart = sum((F.col(a) - F.col(f"near_{a}")) * (F.col(a) - F.col(f"near_{a}")) for a in AXES)
    return (asking.join(found, ["group", "level", *CUBE]).where(F.col("reach").isNull() | (apart <= F.col("reach") * F.col("reach")))
            .drop("level", *CUBE, *AXES, *[f"near_{a}" for a in AXES], "reach"))


def nearest_points(points: DataFrame, k: int, id_col: str, group_col: str, lat: str, lon: str) -> DataFrame:
    """(id, rank, near_id, distance_m): for every point the ``k`` nearest others of its
    group by great-circle distance, equal distances by id, or all if there are fewer.

    Ids are distinct; rows with a null in any of the four columns take no part. At one
    spot only the ``k`` + 1 smallest ids can be anyone's nearest, so any number of points
    may share a spot."""
    spark = points.sparkSession
    folder = scratch(spark, "nearest-points")
    (points.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
     .dropna().withColumns(on_globe("lat", "lon")).write.parquet(f"{folder}/points"))
    placed = spark.read.parquet(f"{folder}/points")
    at_spot = Window.partitionBy("group", "lat", "lon").orderBy("id")
    (placed.withColumn("place", F.row_number().over(at_spot)).where(F.col("place") <= k + 1).drop("place")
     .withColumnsRenamed({"id": "near_id", "lat": "near_lat", "lon": "near_lon"}).write.parquet(f"{folder}/near"))
    pairs = close_pairs(placed, spark.read.parquet(f"{folder}/near"), k + 1).where("id <> near_id").select(
        "id", "near_id", haversine_m("lat", "lon", "near_lat", "near_lon").alias("distance_m"))
    ranked = Window.partitionBy("id").orderBy("distance_m", "near_id")
    return (pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("id", "rank", "near_id", "distance_m"))
