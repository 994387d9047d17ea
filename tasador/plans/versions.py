"""A stored version history of the listings: each stretch of captures in which a listing's
price and status stayed the same.

A version keeps the captures it consists of. A merge takes the versions of the touched
buckets apart, adds the new captures and puts versions together again, so a page that
arrives late splits, extends or joins them as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.operators import kept
from tasador.plans.upsert import LISTING_BUCKET, kept_path
from tasador.sources.tables import read_source

VERSIONS = ("property_code string, version int, price double, status string, valid_from timestamp, valid_to timestamp, "
            "seen array<struct<extracted_date: string, readable_date: timestamp, file_name: string, position: int>>")


def versions_of(sightings: DataFrame) -> DataFrame:
    """Versions from typed sightings. Of several sightings in one capture the smallest file
    name, then the lowest position counts; listings without a code are left out."""
    captures = (sightings.where(F.col("property_code").isNotNull()).groupBy("property_code", "extracted_date")
                .agg(F.min_by(F.struct("readable_date", "file_name", "position", "price", "status"),
                              F.struct("file_name", "position")).alias("c"))
                .select("property_code", "extracted_date", "c.*"))
    in_time = Window.partitionBy("property_code").orderBy("readable_date", "extracted_date")
    value = F.struct("price", "status")
    numbered = (captures.withColumn("changed", (~F.lag(value).over(in_time).eqNullSafe(value)).cast("int"))
                .withColumn("version", F.sum("changed").over(in_time).cast("int")))
    versions = numbered.groupBy("property_code", "version").agg(
        F.min("price").alias("price"), F.min("status").alias("status"), F.min("readable_date").alias("valid_from"),
        F.collect_list(F.struct("extracted_date", "readable_date", "file_name", "position")).alias("seen"))
    following = Window.partitionBy("property_code").orderBy("version")
    return versions.select("property_code", "version", "price", "status", "valid_from",
                           F.lead("valid_from").over(following).alias("valid_to"), "seen")


def merge_versions(versions: DataFrame) -> DataFrame:
    """Versions over the captures of all given ones."""
    return versions_of(versions.select("property_code", "price", "status", F.inline("seen")))


LISTING_VERSIONS = kept.KeptTable(VERSIONS, ["price", "status"], versions_of, merge_versions, LISTING_BUCKET)


def merge_new_pages(pages: DataFrame, root: str) -> DataFrame:
    """Merges the pages that no earlier merge has read into the version table at ``root``
    and returns it, with the number of captures of each version."""
    found = kept.merge_new_pages(pages, root, LISTING_VERSIONS)
    return found.withColumn("captures", F.size("seen").cast("bigint")).drop("seen")


def run_listing_versions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Brings the version history of these sources up to date with their newly landed pages."""
    return merge_new_pages(read_source(spark, source_dir, "listing_pages"),
                           kept_path(spark, source_dir, "listing_versions", root))
