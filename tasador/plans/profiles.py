"""Profiling jobs over the 2018 sales and the landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import profile as P
from tasador.operators.listings import json_array_elements
from tasador.operators.listings import land_keys
from tasador.schemas import ENVELOPE_COLUMNS
from tasador.session import warehouse
from tasador.sources.tables import read_source, write_and_reload


def sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "asset_sales")


def run_describe_sales(spark, source_dir):
    return P.describe_table(sales(spark, source_dir))


def run_null_counts(spark, source_dir):
    return P.null_counts(sales(spark, source_dir))


def run_missing_counts(spark, source_dir):
    return P.missing_counts(sales(spark, source_dir))


def run_distinct_counts(spark, source_dir):
    return P.distinct_counts(sales(spark, source_dir))


def run_approx_distinct_counts(spark, source_dir):
    return P.approx_distinct_counts(sales(spark, source_dir))


def run_cardinality_report(spark, source_dir):
    return P.cardinality_report(sales(spark, source_dir))


def run_value_domains(spark, source_dir, below: int = 1000):
    return P.value_domains(sales(spark, source_dir), below=below)


def run_columns_with_missing(spark, source_dir, root: str | None = None):
    """Reports the columns with missing values and stores the sales projected
    onto them, for follow-up cleaning."""
    df = sales(spark, source_dir)
    report = write_and_reload(P.columns_with_missing(df), root or warehouse(spark),
                              "silver", "sales_missing_report")
    cols = [r["column_name"] for r in report.collect()]
    write_and_reload(df.select(*[F.col(f"`{c}`") for c in cols]) if cols else df.limit(0),
                     root or warehouse(spark), "silver", "sales_columns_with_missing")
    return report


def landed_page_keys(spark, source_dir) -> DataFrame:
    """The landed pages with their capture keys, without the listing text."""
    return land_keys(read_source(spark, source_dir, "listing_pages")).drop("elementList")


def run_drop_constant_columns(spark, source_dir, root: str | None = None):
    """Reports constant page columns under both NULL conventions and stores
    the page table without those constant when NULL is ignored."""
    df = landed_page_keys(spark, source_dir)
    report, pruned = P.drop_constant_columns(
        df, keep=("file_name", "extracted_date", "readable_date"), count_null=False)
    write_and_reload(pruned, root or warehouse(spark), "silver", "pages_pruned")
    return report


def run_compare_table_columns(spark, source_dir):
    names = ["asset_sales", "poi_sets", "district_zones", "listing_pages"]
    return P.compare_tables({n: read_source(spark, source_dir, n) for n in names})


def run_populated_columns_by_alert(spark, source_dir):
    pages = read_source(spark, source_dir, "listing_pages")
    return P.populated_columns_by_group(pages, "alertName", ENVELOPE_COLUMNS)


def attribute_key_frequencies(pages: DataFrame) -> DataFrame:
    """How many listings carry each top-level key (lower-cased, so keys that
    differ only in case are one attribute), most frequent first. Every element
    of every list that is a JSON array counts; elements that are not objects
    carry no key."""
    elems = pages.select(F.explode(json_array_elements(F.col("elementList"))).alias("e"))
    keys = elems.select(F.explode(F.array_distinct(F.transform(F.json_object_keys("e"), F.lower)))
                        .alias("attribute"))
    return keys.groupBy("attribute").agg(F.count(F.lit(1)).alias("occurrences")) \
        .orderBy(F.desc("occurrences"), "attribute")


def run_attribute_key_frequencies(spark, source_dir):
    return attribute_key_frequencies(read_source(spark, source_dir, "listing_pages"))
