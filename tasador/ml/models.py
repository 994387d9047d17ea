"""Candidate price regressors, fitting, evaluation and scoring on MLlib.

Every model is saved as a ``PipelineModel`` that includes its feature
assembly, so scoring needs only the eight feature columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.schemas import FEATURES, LABEL

SEED = 42


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")


def linear() -> LinearRegression:
    """Ordinary least squares with intercept, no regularisation."""
    return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, standardization=False,
                            solver="normal")


def decision_tree(depth: int = 5, bins: int = 32) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=depth,
                                 maxBins=bins, seed=SEED)


def random_forest(trees: int = 100, depth: int = 5) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees,
                                 maxDepth=depth, seed=SEED)


def boosted_trees(rounds: int = 100, depth: int = 5, step: float = 0.1) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss."""
    return GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=rounds, maxDepth=depth,
                        stepSize=step, lossType="squared", seed=SEED)


def candidates() -> dict[str, object]:
    """The compared regressors by label. Two labels name the same boosted
    trees, as both were compared under those names."""
    return {
        "LinearRegression": linear(),
        "DecisionTree": decision_tree(),
        "RandomForest": random_forest(),
        "XGBoost": boosted_trees(),
        "GradientBoosting": boosted_trees(),
    }


def fit(train: DataFrame, estimator, features: list[str] = FEATURES) -> PipelineModel:
    return Pipeline(stages=[assembler(features), estimator]).fit(train)


def regression_metrics(scored: DataFrame, label: str = LABEL, pred: str = "prediction") -> DataFrame:
    """RMSE, MAE and R² = 1 - SSE/SST in one aggregation (SST about the
    scored rows' mean)."""
    err = F.col(pred) - F.col(label)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    return stats.select("n", F.sqrt("mse").alias("rmse"), "mae",
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"))


def mean_baseline_rmse(train: DataFrame, test: DataFrame, label: str = LABEL) -> float | None:
    """RMSE on the test rows of predicting the training mean."""
    mean = train.agg(F.avg(label)).first()[0]
    if mean is None:
        return None
    return test.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))).first()[0]


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
