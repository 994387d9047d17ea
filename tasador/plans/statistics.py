"""Official statistics jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators.statistics import column_types, statistics_long_form, wide_table
from tasador.session import warehouse
from tasador.sources.tables import read_source, write_and_reload

STORED = "dataset string, position int, column_name string, column_type string, rows bigint, filled bigint, total double"


def run_open_statistics_long_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics lines as one typed long table."""
    return statistics_long_form(read_source(spark, source_dir, "open_statistics"))


def store_statistics_tables(lines: DataFrame, root: str, at_once: int = 8) -> DataFrame:
    """Stores each dataset as a table of its own under ``silver/statistics`` and returns a row per
    stored column, as read back. The tables are small and many, so several are written at once;
    only names, types and sums pass through the driver."""
    spark = lines.sparkSession

    def store(dataset: str, names: list[str], numeric: list[bool]) -> list[tuple]:
        table = write_and_reload(wide_table(lines.where(F.col("dataset") == dataset), names, numeric), root, "silver",
                                 f"statistics/{dataset}")
        columns = [F.col(f"`{c}`") for c in table.columns]
        sums = table.agg(F.count("*"), *[F.count(c) for c in columns],
                         *[F.sum(c) if n else F.lit(None) for c, n in zip(columns, numeric, strict=True)]).first()
        kinds = dict(table.dtypes)
        return [(dataset, i + 1, c, kinds[c], sums[0], sums[i + 1], sums[i + 1 + len(columns)]) for i, c in enumerate(table.columns)]

    with ThreadPoolExecutor(at_once) as pool:
        done = list(pool.map(lambda r: store(*r), column_types(lines).collect()))
    return spark.createDataFrame([row for rows in done for row in rows], STORED)


def run_store_statistics_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stores the statistics files as typed tables and lists their columns."""
    return store_statistics_tables(read_source(spark, source_dir, "open_statistics"), root or warehouse(spark))
