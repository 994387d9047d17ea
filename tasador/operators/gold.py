"""The gold feature table: 2024 listing captures and 2018 sales of one city,
aligned on eight model columns plus a listing identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLD_COLUMNS = [
    ("listing_id", "string"), ("bathrooms", "int"), ("isparkingspaceincludedinprice", "int"),
    ("latitude", "double"), ("longitude", "double"), ("price", "double"), ("rooms", "int"),
    ("size", "double"), ("period", "string"),
]
GOLD_COLUMN_NAMES = [c for c, _ in GOLD_COLUMNS]
# Numeric gold features and the price, in report order.
GOLD_NUMERIC = ["bathrooms", "isparkingspaceincludedinprice", "latitude", "longitude",
                "price", "rooms", "size"]

# 2018 sales names of the gold columns; the rest are the lower-cased names.
SALES_TO_GOLD = {
    "ASSETID": "listing_id", "BATHNUMBER": "bathrooms", "ROOMNUMBER": "rooms",
    "CONSTRUCTEDAREA": "size", "ISPARKINGSPACEINCLUDEDINPRICE": "isparkingspaceincludedinprice",
    "LATITUDE": "latitude", "LONGITUDE": "longitude", "PRICE": "price", "PERIOD": "period",
}


def _flag_to_int(c) -> F.Column:
    """1 for true or 1, 0 for false or 0, NULL otherwise."""
    text = c.cast("string")
    return F.when(F.lower(text).isin("true", "1"), 1).when(F.lower(text).isin("false", "0"), 0) \
        .cast("int")


def gold_from_history(history: DataFrame, province: str = "Madrid",
                      operation: str = "sale") -> DataFrame:
    """2024 side: sale captures in the province, one row per listing and capture."""
    rows = history.where((F.col("operation") == operation) & (F.col("province") == province))
    return rows.select(
        F.col("property_code").alias("listing_id"),
        F.col("bathrooms").cast("int").alias("bathrooms"),
        _flag_to_int(F.col("isparkingspaceincludedinprice")).alias("isparkingspaceincludedinprice"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("price").cast("double").alias("price"),
        F.col("rooms").cast("int").alias("rooms"),
        F.col("size").cast("double").alias("size"),
        F.col("period").cast("string").alias("period"),
    )


def gold_from_sales(sales: DataFrame, region: str = "Madrid") -> DataFrame:
    """2018 side: the region's sales, renamed to the gold columns."""
    rows = sales.where(F.col("region") == region).withColumnsRenamed(SALES_TO_GOLD)
    return rows.select(
        F.col("listing_id").cast("string").alias("listing_id"),
        F.col("bathrooms").cast("int").alias("bathrooms"),
        _flag_to_int(F.col("isparkingspaceincludedinprice")).alias("isparkingspaceincludedinprice"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("price").cast("double").alias("price"),
        F.col("rooms").cast("int").alias("rooms"),
        F.col("size").cast("double").alias("size"),
        F.col("period").cast("string").alias("period"),
    )


def union_vintages(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name of frames already cast to one schema."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
