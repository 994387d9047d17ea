"""Price-model jobs: split, fit, compare, select, record, evaluate and score.

The gold table is stored first and training reads it back, so model fitting
starts from a scan instead of re-parsing the listing feed on every pass.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.ml import features as MF
from tasador.ml import models as M
from tasador.ml.requests import parse_requests, request_instances, score_requests
from tasador.ml.runs import record_run
from tasador.operators.listings import listing_snapshot
from tasador.plans.gold import gold_table, run_gold_price_features
from tasador.schemas import FEATURES, LABEL
from tasador.session import scratch, warehouse
from tasador.sources.tables import read_source, table_path, write_and_reload

PRICE_MODEL = "price_gbt"
DEFAULT_RUN = "boost_model_v1"


def model_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return table_path(root or warehouse(spark), "models", name)


def stored_split(spark: SparkSession, source_dir: str, root: str | None = None):
    """Writes the gold tables and returns the (train, test) model rows read
    back from the combined one."""
    gold = run_gold_price_features(spark, source_dir, root=root)
    rows = write_and_reload(MF.assign_split(MF.training_rows(gold)), root or warehouse(spark),
                            "gold", "model_rows")
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def held_out_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The test side of the current gold rows; writes no table."""
    return MF.assign_split(MF.training_rows(gold_table(spark, source_dir))).where(F.col("split") == "test")


def run_price_split_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train or test side of every gold listing, by a stable hash of its id."""
    ids = gold_table(spark, source_dir).select("listing_id").distinct()
    return MF.assign_split(ids).select("listing_id", "bucket", "split")


def run_fit_linear_price(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Least-squares coefficients on the training split; the model is saved
    with its feature assembly."""
    train, _ = stored_split(spark, source_dir, root)
    model = M.fit(train, M.linear())
    M.save(model, model_path(spark, "price_linear", root))
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + \
        [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _metric_row(name: str, metrics) -> tuple:
    return (name, metrics["rmse"], metrics["mae"], metrics["r2"])


def train_price_model(spark: SparkSession, source_dir: str, run_name: str = DEFAULT_RUN,
                      root: str | None = None, rounds: int = 100, depth: int = 5):
    """Fits the boosted-trees model, saves it, appends its run record and
    returns (metrics row as dict, run rows)."""
    root = root or warehouse(spark)
    train, test = stored_split(spark, source_dir, root)
    model = M.fit(train, M.boosted_trees(rounds=rounds, depth=depth))
    M.save(model, model_path(spark, PRICE_MODEL, root))
    # Record which sources the saved model was trained on.
    spark.createDataFrame([(source_dir,)], "source_dir string").write.mode("overwrite") \
        .parquet(model_path(spark, PRICE_MODEL + "_source", root))
    m = M.regression_metrics(model.transform(test)).first().asDict()
    m["train_rows"] = train.count()
    m["test_rows"] = test.count()
    runs = record_run(
        spark, table_path(root, "runs", "model_runs"), run_name,
        {"rmse_xgb": m["rmse"], "mae_xgb": m["mae"], "r2_xgb": m["r2"]},
        {"seed": str(M.SEED), "feature_cols": ",".join(FEATURES), "maxIter": str(rounds),
         "maxDepth": str(depth)},
    )
    return m, runs


def run_train_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    m, _ = train_price_model(spark, source_dir)
    return spark.createDataFrame(
        [("gbt", m["train_rows"], m["test_rows"], m["rmse"], m["mae"], m["r2"])],
        "model string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double")


def run_record_model_run(spark: SparkSession, source_dir: str) -> DataFrame:
    _, runs = train_price_model(spark, source_dir, run_name=DEFAULT_RUN)
    return runs


def saved_price_model(spark: SparkSession, source_dir: str, root: str | None = None):
    """The saved boosted-trees model of these sources, training it first if
    none is stored (or the stored one was trained on other sources)."""
    path = model_path(spark, PRICE_MODEL, root)
    try:
        trained_on = spark.read.parquet(model_path(spark, PRICE_MODEL + "_source", root)).first()[0]
        if trained_on == source_dir:
            return M.load(path)
    except AnalysisException:  # no model yet
        pass
    # Nothing usable saved yet: fit and save it now.
    train_price_model(spark, source_dir, root=root)
    return M.load(path)


def compare_price_models(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Fits every candidate on one stored split, saves each under its name,
    and lists the held-out errors. Candidates with identical settings (the two
    boosted-tree labels) are fitted once: with a fixed seed they are the same
    model."""
    train, test = stored_split(spark, source_dir, root)
    results, fitted = [], {}
    for name, est in M.candidates().items():
        sig = (type(est).__name__, tuple(sorted((p.name, repr(v)) for p, v in est.extractParamMap().items())))
        if sig not in fitted:
            model = M.fit(train, est)
            fitted[sig] = (model, M.regression_metrics(model.transform(test)).first())
        model, metrics = fitted[sig]
        M.save(model, model_path(spark, f"candidate_{name}", root))
        results.append(_metric_row(name, metrics))
    return spark.createDataFrame(results, "model string, rmse double, mae double, r2 double")


def run_compare_price_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares the candidates and stores the comparison, tagged with its source."""
    out = compare_price_models(spark, source_dir).withColumn("source_dir", F.lit(source_dir))
    return write_and_reload(out, warehouse(spark), "runs", "model_comparison").drop("source_dir")


def run_select_best_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The candidate with the lowest RMSE (ties by name), recorded as the
    model to serve. Candidates are always compared on the current rows."""
    results = run_compare_price_models(spark, source_dir)
    best = results.orderBy("rmse", "model").limit(1).select("model", "rmse")
    root = warehouse(spark)
    serving = best.withColumn("model_path", F.concat(
        F.lit(table_path(root, "models", "candidate_")), F.col("model")))
    return write_and_reload(serving, root, "runs", "serving_model").select("model", "rmse")


def run_model_error_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out error of the saved model per period."""
    model = saved_price_model(spark, source_dir)
    test = held_out_rows(spark, source_dir)
    err = F.col("prediction") - F.col(LABEL)
    return model.transform(test).groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def current_listing_features(snapshot: DataFrame, province: str = "Madrid") -> DataFrame:
    """Model features of current sale listings, dated by their latest capture."""
    rows = snapshot.where((F.col("operation") == "sale") & (F.col("province") == province)).select(
        "property_code", F.col("price").cast("double").alias("asking"),
        F.col("bathrooms").cast("double").alias("bathrooms"),
        F.col("isparkingspaceincludedinprice").cast("int").cast("double").alias("isparking"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("rooms").cast("double").alias("rooms"),
        F.col("size").cast("double").alias("size"),
        F.year("last_capture").cast("double").alias("year"),
        F.quarter("last_capture").cast("double").alias("quarter"),
    )
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return rows.where(ok)


def run_score_current_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fair-price estimate for each current sale listing, and how far the
    asking price sits from it; stored as the scored listings table."""
    model = saved_price_model(spark, source_dir)
    snap = listing_snapshot(read_source(spark, source_dir, "listing_pages"), keep_last_capture=True)
    scored = model.transform(current_listing_features(snap)).select(
        "property_code", F.col("asking").alias("price"), F.col("prediction").alias("predicted"),
        F.try_divide(F.lit(100.0) * (F.col("asking") - F.col("prediction")), F.col("prediction"))
        .alias("gap_pct"))
    scored = scored.withColumn("gap_pct", F.when(F.col("predicted") != 0, F.col("gap_pct")))
    return write_and_reload(scored, warehouse(spark), "gold", "scored_listings")


def run_score_price_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores every valid stored request instance with the saved model and
    quarantines malformed bodies and instances with a reason."""
    model = saved_price_model(spark, source_dir)
    scored, bad = score_requests(read_source(spark, source_dir, "scoring_requests"), model)
    root = warehouse(spark)
    write_and_reload(bad, root, "quarantine", "scoring_requests")
    return write_and_reload(scored, root, "gold", "scored_requests")


def feature_drift(training: DataFrame, requests: DataFrame, features: list[str] = FEATURES, slices: int = 256) -> DataFrame:
    """How far requests differ from the training rows, per feature: both means, and the
    largest gap between the two cumulative distributions (the Kolmogorov-Smirnov distance).

    Equal values are counted before anything is put in order. Each feature's values are
    then cut into slices at estimated quantiles: sums over whole slices give every slice
    its starting count, so no task orders all values of a feature. The result is exact
    wherever the cuts fall."""
    spark = training.sparkSession

    def values(rows: DataFrame, side: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
        return rows.select(F.inline(pairs)).select("feature", "x", F.lit(1 - side).alias("a"), F.lit(side).alias("b"))

    folder = scratch(spark, "feature-drift")
    values(training, 0).unionByName(values(requests, 1)).where(F.col("x").isNotNull()).groupBy("feature", "x").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    cuts = counts.groupBy("feature").agg(
        F.percentile_approx("x", [i / slices for i in range(1, slices)], 10 * slices).alias("cuts"))
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("training_rows"), F.sum("b").alias("request_rows"),
        F.try_divide(F.sum(F.col("x") * F.col("a")), F.sum("a")).alias("training_mean"),
        F.try_divide(F.sum(F.col("x") * F.col("b")), F.sum("b")).alias("request_mean"))
    sliced = counts.join(F.broadcast(cuts), "feature").select(
        "feature", "x", "a", "b", F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("slice"))
    earlier = Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("feature", "slice").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "slice", F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("a0"),
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("b0"))
    so_far = Window.partitionBy("feature", "slice").orderBy("x")
    share_a = F.try_divide(F.col("a0") + F.col("at_most_a"), F.col("training_rows"))
    share_b = F.try_divide(F.col("b0") + F.col("at_most_b"), F.col("request_rows"))
    gaps = (sliced.select("feature", "slice", F.sum("a").over(so_far).alias("at_most_a"),
                          F.sum("b").over(so_far).alias("at_most_b"))
            .join(F.broadcast(starts), ["feature", "slice"]).join(F.broadcast(totals), "feature")
            .groupBy("feature").agg(F.max(F.abs(share_a - share_b)).alias("max_gap")))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.coalesce("request_rows", F.lit(0)).alias("request_rows"), "training_mean", "request_mean", "max_gap")


def run_request_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares the valid stored requests with the rows that train the price model."""
    train, _ = MF.split_rows(gold_table(spark, source_dir))
    sent = request_instances(parse_requests(read_source(spark, source_dir, "scoring_requests")))
    return feature_drift(train, sent.where(F.col("instance_error").isNull()))
