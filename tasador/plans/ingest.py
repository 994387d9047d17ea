"""Bronze-to-silver ingestion of the per-city files and the statistics files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators.statistics import long_fields
from tasador.schemas import POI_CATEGORIES, POI_DOCUMENT, SALES_COLUMNS, ZONE_RECORD, ddl
from tasador.sources.files import read_dataset_lines, read_labelled
from tasador.sources.tables import conform, table_path, write_and_reload
from pyspark.sql import types as T

SALES_FILE_COLUMNS = [(n, t) for n, t in SALES_COLUMNS if n != "region"]


def ingest_city_sales(spark: SparkSession, files_by_city: dict[str, str], root: str) -> DataFrame:
    """Each city's sales labelled ``region`` with its own name, unioned by
    column name, stored as the silver sales table (schema merged on overwrite)."""
    rows = read_labelled(spark, files_by_city, "region", ddl(SALES_FILE_COLUMNS))
    schema = T._parse_datatype_string(ddl(SALES_COLUMNS))
    return write_and_reload(conform(rows, schema), root, "silver", "sales_2018", evolving=True)


def ingest_city_polygons(spark: SparkSession, files_by_city: dict[str, str], root: str) -> DataFrame:
    """Each city's district polygons labelled ``city``, stored as silver."""
    rows = read_labelled(spark, files_by_city, "city", ZONE_RECORD)
    return write_and_reload(rows.select("zone_id", "zone_name", "geometry", "city"),
                            root, "silver", "district_polygons", evolving=True)


def ingest_city_pois(spark: SparkSession, files_by_region: dict[str, list[str]], root: str) -> DataFrame:
    """POI documents labelled ``Region`` (a region may have several files),
    stored as silver; a category missing from a file is NULL."""
    rows = read_labelled(spark, files_by_region, "Region", POI_DOCUMENT)
    return write_and_reload(rows.select("Region", *POI_CATEGORIES), root, "silver", "pois", evolving=True)


def ingest_open_statistics(spark: SparkSession, stats_root: str, names: list[str], root: str) -> DataFrame:
    """Reads each named dataset's file (missing folders skipped), cleans its
    header and stores every dataset as its own table, all values as text.

    Tables are stored long (dataset, line_number, column_name, value) and
    partitioned by dataset, so each dataset is its own folder and the
    differing headers need no common schema."""
    lines = read_dataset_lines(spark, stats_root, names)
    cells = long_fields(lines)
    path = table_path(root, "silver", "open_statistics")
    cells.write.mode("overwrite").partitionBy("dataset").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("dataset", "line_number", "column_name", "value")
