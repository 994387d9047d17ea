"""A stored latest-state table of the listings, kept up to date from new pages only.

The state of a listing is mergeable: first and last capture (min / max), the
set of capture keys seen (a union, so ``times_seen`` stays exact when a late
file repeats a capture), and the latest sighting's price and status chosen by
the greatest (capture time, file name, position). Merging batches in any
order, or a page twice, therefore gives the same table as one rebuild.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import kept
from tasador.session import warehouse
from tasador.sources.tables import read_source, table_path

BUCKETS = 64
#: The bucket of a listing, as SQL.
LISTING_BUCKET = f"cast(pmod(xxhash64(property_code), {BUCKETS}) as int)"
STATE = ("property_code string, first_seen timestamp, last_seen timestamp, seen_dates array<string>, "
         "latest struct<k: struct<readable_date: timestamp, file_name: string, position: int>, "
         "v: struct<price: double, status: string>>")


def batch_state(sightings: DataFrame) -> DataFrame:
    """Listing state of a batch of typed sightings."""
    order = F.struct("readable_date", "file_name", "position")
    return sightings.groupBy("property_code").agg(
        F.min("readable_date").alias("first_seen"),
        F.max("readable_date").alias("last_seen"),
        F.collect_set("extracted_date").alias("seen_dates"),
        F.max(F.struct(order.alias("k"), F.struct("price", "status").alias("v"))).alias("latest"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    """One state per listing from any number of them; listings without a code are one."""
    return states.groupBy("property_code").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("seen_dates"))).alias("seen_dates"),
        F.max("latest").alias("latest"))


LISTING_STATE = kept.KeptTable(STATE, ["price", "status"], batch_state, merge_states, LISTING_BUCKET)


def merge_new_pages(pages: DataFrame, root: str) -> DataFrame:
    """Merges the pages that no earlier merge has read into the table at ``root`` and
    returns the table, one row per listing."""
    return snapshot_of(kept.merge_new_pages(pages, root, LISTING_STATE))


def snapshot_of(state: DataFrame) -> DataFrame:
    """The reported table: one row per listing."""
    return state.select("property_code", "first_seen", "last_seen",
                        F.size("seen_dates").cast("bigint").alias("times_seen"),
                        F.col("latest.v.price").alias("price"), F.col("latest.v.status").alias("status"))


def kept_path(spark: SparkSession, source_dir: str, name: str, root: str | None = None) -> str:
    """Where a kept table of these sources lies; each source folder has its own."""
    source = hashlib.md5(source_dir.encode()).hexdigest()[:12]
    return table_path(root or warehouse(spark), "silver", f"{name}_{source}")


def run_upsert_listing_snapshot(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Brings the listing state of these sources up to date with their newly landed pages.
    The state stays in the warehouse for the next run."""
    return merge_new_pages(read_source(spark, source_dir, "listing_pages"),
                           kept_path(spark, source_dir, "listing_state", root))
