"""Model inputs: typed features from the gold table and a stable split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.dates import period_quarter, period_year
from tasador.schemas import FEATURES, LABEL


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """0-99 bucket of a key: the first 8 hex digits of md5('<seed>:' || key),
    read as an unsigned integer, modulo 100. Identical in any engine and
    independent of row order or partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def assign_split(df: DataFrame, key: str = "listing_id", train_percent: int = 80,
                 seed: int = 42) -> DataFrame:
    """Adds ``bucket`` and ``split`` ('train' below ``train_percent``, else 'test')."""
    b = split_bucket(key, seed)
    return df.withColumn("bucket", b) \
        .withColumn("split", F.when(F.col("bucket") < train_percent, "train").otherwise("test"))


def training_rows(gold: DataFrame) -> DataFrame:
    """Gold rows as model rows: ``isparking`` from the parking flag, ``year``
    and ``quarter`` from the period; rows with a NULL or NaN label or feature
    are skipped."""
    rows = gold.select(
        "listing_id", "period",
        F.col("bathrooms").cast("double").alias("bathrooms"),
        F.col("isparkingspaceincludedinprice").cast("double").alias("isparking"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("rooms").cast("double").alias("rooms"),
        F.col("size").cast("double").alias("size"),
        period_year("period").cast("double").alias("year"),
        period_quarter("period").cast("double").alias("quarter"),
        F.col("price").cast("double").alias(LABEL),
    )
    ok = F.lit(True)
    for c in [LABEL, *FEATURES]:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return rows.where(ok)


def split_rows(gold: DataFrame, train_percent: int = 80, seed: int = 42):
    """(train, test) model rows, split on ``listing_id`` so that no listing
    is on both sides."""
    rows = assign_split(training_rows(gold), "listing_id", train_percent, seed)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
