"""Gold jobs: combine both vintages of Madrid data and report on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import gold as G
from tasador.operators.listings import listing_history
from tasador.session import warehouse
from tasador.sources.tables import read_source, write_and_reload

#: What the gold table takes from the listing history.
HISTORY_COLUMNS = ["operation", "province", "bathrooms", "isparkingspaceincludedinprice", "latitude", "longitude",
                   "price", "rooms", "size"]


def gold_inputs(spark: SparkSession, source_dir: str, region: str = "Madrid"):
    """The two gold sides, computed from the sources: (2024, 2018)."""
    history = listing_history(read_source(spark, source_dir, "listing_pages"), HISTORY_COLUMNS)
    sales = read_source(spark, source_dir, "asset_sales")
    return G.gold_from_history(history, province=region), G.gold_from_sales(sales, region=region)


def gold_table(spark: SparkSession, source_dir: str, region: str = "Madrid",
               with_vintage: bool = False) -> DataFrame:
    """Gold rows computed on the fly (no tables written)."""
    new, old = gold_inputs(spark, source_dir, region)
    if with_vintage:
        new = new.withColumn("vintage", F.lit("2024"))
        old = old.withColumn("vintage", F.lit("2018"))
    return G.union_vintages([new, old])


def run_gold_price_features(spark: SparkSession, source_dir: str, region: str = "Madrid",
                            root: str | None = None) -> DataFrame:
    """Writes the 2018, 2024 and combined gold tables; returns the combined one."""
    root = root or warehouse(spark)
    new, old = gold_inputs(spark, source_dir, region)
    stored_new = write_and_reload(new, root, "gold", "features_2024", evolving=True)
    stored_old = write_and_reload(old, root, "gold", "features_2018", evolving=True)
    combined = G.union_vintages([stored_new, stored_old])
    return write_and_reload(combined, root, "gold", "features_combined", evolving=True)


def reconcile_gold_counts(new: DataFrame, old: DataFrame) -> DataFrame:
    """Row counts of both inputs and of their union, from one pass over each."""
    counts = old.select(F.lit("2018").alias("source")).unionByName(
        new.select(F.lit("2024").alias("source")))
    per_source = counts.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    combined = G.union_vintages([new, old]).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("combined").alias("source"), "rows")
    # Sources with no rows still get a row of zero.
    names = per_source.sparkSession.createDataFrame([("2018",), ("2024",)], "source string")
    filled = names.join(per_source, "source", "left") \
        .select("source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    return filled.unionByName(combined)


def run_reconcile_gold_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    new, old = gold_inputs(spark, source_dir)
    return reconcile_gold_counts(new, old)


def gold_periods(gold: DataFrame) -> DataFrame:
    return gold.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))


def run_gold_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_periods(gold_table(spark, source_dir))


def quarterly_price_per_sqm(gold: DataFrame) -> DataFrame:
    """Average price per m² per quarter over both vintages."""
    ok = F.col("price").isNotNull() & ~F.isnan("price") & F.col("size").isNotNull() \
        & ~F.isnan("size") & (F.col("size") > 0)
    return gold.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(ok, F.col("price") / F.col("size"))).alias("avg_price_per_sqm"),
    )


def run_quarterly_price_per_sqm(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_price_per_sqm(gold_table(spark, source_dir))


def _present(c: str):
    col = F.col(c).cast("double")
    return col.isNotNull() & ~F.isnan(col)


def feature_correlations(gold: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of each pair of columns over rows where both are
    present; NULL with fewer than two pairs or a constant column.

    Each row is unpivoted to one (pair, x, y) row per column pair and a
    grouped aggregate computes every pair at once. The grouped form keeps the
    aggregation buffer to four statistics, whatever the number of columns.
    """
    cols = cols or G.GOLD_NUMERIC
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    rows = []
    for a, b in pairs:
        both = _present(a) & _present(b)
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.when(both, F.col(a).cast("double")).alias("x"),
                             F.when(both, F.col(b).cast("double")).alias("y")))
    stats = gold.select(F.inline(F.array(*rows))).groupBy("col_a", "col_b").agg(
        F.count("x").alias("pairs"), F.covar_samp("x", "y").alias("c"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    names = gold.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    out = names.join(stats, ["col_a", "col_b"], "left")
    ok = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return out.select("col_a", "col_b", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                      F.when(ok, F.try_divide(F.col("c"), F.col("sx") * F.col("sy"))).alias("correlation"))


def run_feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_correlations(gold_table(spark, source_dir))


def vintage_feature_profile(gold_tagged: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, min and max of each feature per vintage, in one grouped pass."""
    cols = cols or G.GOLD_NUMERIC
    aggs = []
    for c in cols:
        v = F.when(_present(c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"mean_{c}"),
                 F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    wide = gold_tagged.groupBy("vintage").agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"),
                     F.col(f"mean_{c}").alias("mean"), F.col(f"min_{c}").alias("min"),
                     F.col(f"max_{c}").alias("max")) for c in cols]
    return wide.select("vintage", F.inline(F.array(*rows)))


def run_vintage_feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return vintage_feature_profile(gold_table(spark, source_dir, with_vintage=True))
