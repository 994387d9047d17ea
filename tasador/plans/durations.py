"""How long listings stay on offer, with those still on offer counted as such."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.operators.listings import is_timestamped, land_keys, listing_history, typed_elements, typed_sightings
from tasador.plans.listings_sql import HISTORY_CTE
from tasador.sources.tables import read_source


def _search() -> Column:
    """The part of a page file's name that all pages of one search share."""
    return F.regexp_replace("file_name", r"_\d{14}\.json$", "")


def last_complete_pages(pages: DataFrame) -> DataFrame:
    """(search, checked): when a usable page last showed all matches of a search."""
    usable = is_timestamped(F.col("file_name")) & typed_elements(F.col("elementList"), {"propertyCode"}).isNotNull()
    return (land_keys(pages.where(F.col("totalPages") <= 1).where(usable)).groupBy(_search().alias("search"))
            .agg(F.max("readable_date").alias("checked")))


def listing_durations(pages: DataFrame) -> DataFrame:
    """One row per listing: operation and municipality at its last capture, whole days from its
    first to its last capture, and whether it has departed. It has if a search that once showed
    it was complete later on."""
    listings = listing_history(pages, ["operation", "municipality"]).where("property_code is not null").groupBy("property_code").agg(
        F.min("readable_date").alias("first"), F.max("readable_date").alias("last"),
        F.max_by(F.struct("operation", "municipality"), "readable_date").alias("v"))
    checks = (typed_sightings(pages, []).select("property_code", _search().alias("search")).distinct()
              .join(last_complete_pages(pages), "search").groupBy("property_code").agg(F.max("checked").alias("checked")))
    days = F.floor((F.unix_micros("last") - F.unix_micros("first")) / F.lit(86_400_000_000)).cast("int")
    return listings.join(checks, "property_code", "left").select(
        "property_code", "v.operation", "v.municipality", days.alias("days"),
        F.coalesce(F.col("checked") > F.col("last"), F.lit(False)).alias("departed"))


def survival_curve(durations: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per operation and municipality: one row for each duration at which
    a listing departed, with the share of listings expected to stay longer."""
    groups = ["operation", "municipality"]
    counted = durations.groupBy(*groups, "days").agg(F.count("*").alias("n"), F.count_if("departed").alias("departed"))
    longer = Window.partitionBy(*groups).orderBy(F.desc("days"))
    shorter = Window.partitionBy(*groups).orderBy("days")
    at_risk = counted.withColumn("at_risk", F.sum("n").over(longer)).where("departed > 0")
    share = F.product(1 - F.col("departed") / F.col("at_risk")).over(shorter)
    return at_risk.select(*groups, "days", "at_risk", "departed", share.alias("share_remaining"))


def run_listing_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the listings are still on offer after each number of days, by municipality."""
    return survival_curve(listing_durations(read_source(spark, source_dir, "listing_pages")))


LISTING_SURVIVAL_CURVE_SQL = "WITH " + HISTORY_CTE + r""",
searches AS (
  SELECT regexp_replace(file_name, '_\d{14}\.json$', '') AS search, max(readable_date) AS checked
  FROM usable WHERE totalPages <= 1 GROUP BY ALL
),
shown AS (SELECT DISTINCT property_code, regexp_replace(file_name, '_\d{14}\.json$', '') AS search FROM typed),
checks AS (SELECT property_code, max(checked) AS checked FROM shown JOIN searches USING (search) GROUP BY ALL),
listings AS (
  SELECT property_code, arg_max({'o': operation, 'm': municipality}, readable_date) AS v,
    floor((epoch_us(max(readable_date)) - epoch_us(min(readable_date))) / 86400000000)::INTEGER AS days, max(readable_date) AS last
  FROM history WHERE property_code IS NOT NULL AND readable_date IS NOT NULL GROUP BY ALL
),
durations AS (
  SELECT v.o AS operation, v.m AS municipality, days, coalesce(checked > last, false) AS gone
  FROM listings LEFT JOIN checks USING (property_code)
),
counted AS (
  SELECT operation, municipality, days, count(*) AS n, count(*) FILTER (gone) AS departed
  FROM durations GROUP BY operation, municipality, days
),
risks AS (
  SELECT operation, municipality, days, departed,
    (sum(n) OVER (PARTITION BY operation, municipality ORDER BY days DESC))::BIGINT AS at_risk
  FROM counted
)
SELECT operation, municipality, days, at_risk, departed,
  product(1 - departed / at_risk) OVER (PARTITION BY operation, municipality ORDER BY days) AS share_remaining
FROM risks WHERE departed > 0"""
