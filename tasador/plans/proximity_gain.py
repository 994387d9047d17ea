"""How much the distances to points of interest improve the price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.dates import period_quarter, period_year
from tasador.ml import features as MF
from tasador.ml import models as M
from tasador.plans.geo import run_sales_proximity_features
from tasador.schemas import LABEL
from tasador.session import warehouse
from tasador.sources.tables import table_path, write_and_reload

BASE = ["BATHNUMBER", "ISPARKINGSPACEINCLUDEDINPRICE", "LATITUDE", "LONGITUDE", "ROOMNUMBER", "CONSTRUCTEDAREA", "year", "quarter"]
DISTANCES = ["min_distance_to_Castellana", "min_distance_to_City_Center", "min_distance_to_Metro"]
RESULT = "feature_set string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double"


def proximity_price_gain(sales: DataFrame, root: str, rounds: int = 100) -> DataFrame:
    """Held-out errors of boosted trees on the sales' own features and on these with the
    distances. Both models see the same rows, and an asset's sales stay on one side of the
    split. The rows and both models are stored under ``root``.

    A distance that no row has is left out; a row that lacks one of the others takes no
    part in either model. Without rows on both sides the errors are null."""
    spark = sales.sparkSession
    known = sales.agg(*[F.count(c).alias(c) for c in DISTANCES]).first()
    distances = [c for c in DISTANCES if known[c]]
    period = F.col("PERIOD").cast("string")
    rows = MF.assign_split(sales.select(
        "ASSETID", *BASE[:-2], *distances, F.col("PRICE").alias(LABEL), period_year(period).alias("year"),
        period_quarter(period).alias("quarter")).dropna(), "ASSETID")
    rows = write_and_reload(rows, root, "gold", "proximity_model_rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    counts = train.count(), test.count()
    out = []
    for name, features in (("base", BASE), ("proximity", BASE + distances)):
        errors = (None, None, None)
        if all(counts):
            model = M.fit(train, M.boosted_trees(rounds=rounds), features)
            M.save(model, table_path(root, "models", f"price_gain_{name}"))
            errors = M.regression_metrics(model.transform(test)).select("rmse", "mae", "r2").first()
        out.append((name, *counts, *errors))
    return spark.createDataFrame(out, RESULT)


def run_proximity_price_gain(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stores the sales with their distances, then fits both models on them."""
    root = root or warehouse(spark)
    sales = write_and_reload(run_sales_proximity_features(spark, source_dir), root, "gold", "sales_proximity")
    return proximity_price_gain(sales, root)
