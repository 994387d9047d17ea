"""Connected components of a graph whose edges and groups may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.session import scratch


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node of (u, v) edges with the smallest of its neighbours and itself."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (u, v) edges; the root is the smallest node
    of the component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Components end
    as stars. Only the number and a checksum of the edges reach the driver. Each
    round is a written table, so a lost executor costs one round. Edges with a null
    end and loops are ignored; no edges give no rows."""
    spark = edges.sparkSession
    folder = scratch(spark, "components")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    last, rounds = None, 0
    while True:
        edges.write.parquet(f"{folder}/{rounds}")
        edges = spark.read.parquet(f"{folder}/{rounds}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        last, rounds = state, rounds + 1
        both = edges.union(edges.select("v", "u"))
        large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        near = _nearest(large)
        edges = (large.join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(near.select("u", "m")).where("u > v").distinct())
