"""Removing lines that many sites share.

A line's spread is the number of distinct sites it occurs on. Each line's sites go
into a HyperLogLog sketch, which merges as Spark aggregates. Lines whose estimate is
too near the threshold to be sure get their sites counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.session import scratch

SKETCH_BITS = 12
#: White space at a line's ends that doesn't make it another line.
BLANK = " \t\r\x0b\x0c"


def line_key(line: Column) -> Column:
    """What equal lines have in common."""
    return F.xxhash64(F.btrim(line, F.lit(BLANK)))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_doc) for lines on at least ``min_sites`` sites; ``lines`` has one row
    per occurrence: doc_id, site and line. A null site counts as none."""
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
                                       F.min("doc_id").alias("first_doc"))
    doubt = max(1, math.ceil(4 * 1.04 / math.sqrt(1 << SKETCH_BITS) * min_sites))
    folder = scratch(lines.sparkSession, "line-spread")
    (spread.select("line", "first_doc", F.hll_sketch_estimate("sites").alias("estimate"))
     .where(F.col("estimate") >= min_sites - doubt).write.parquet(folder))
    spread = lines.sparkSession.read.parquet(folder)
    sure = spread.where(F.col("estimate") > min_sites + doubt).select("line", "first_doc")
    near = spread.where(F.col("estimate") <= min_sites + doubt).select("line", "first_doc")
    exact = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("n")).where(F.col("n") >= min_sites))
    return sure.union(near.join(exact, "line", "left_semi"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """``docs`` with the lines that occur on at least ``min_sites`` sites taken out of the
    text, except in the document with the smallest id that has them. All rows and
    columns stay.

    A text made of such lines alone is a copy of another rather than a page with
    boilerplate, and stays whole for a search for duplicates to judge. Lines match apart
    from white space at their ends; blank lines stay. A null or empty text is left as it
    is. Rows that share an id count as one document where a line is kept, but each row's
    text is judged on its own; a null id counts as one id, after all others. Columns may
    have any names."""
    spark = docs.sparkSession
    folder = scratch(spark, "lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    (docs.select(F.col(id_col).alias("doc_id"), F.col(site_col).cast("string").alias("site"),
                 F.explode(F.split(text_col, "\n")).alias("text"))
     .where(F.btrim("text", F.lit(BLANK)) != "")
     .select("doc_id", "site", line_key(F.col("text")).alias("line"))
     .write.parquet(folder))
    lines = spark.read.parquet(folder)
    found = (lines.join(widespread_lines(lines, min_sites), "line")
             .groupBy(F.col("doc_id").alias("marked_doc"))
             .agg(F.collect_set("line").alias("shared"),
                  F.collect_set(F.when(~F.col("doc_id").eqNullSafe(F.col("first_doc")), F.col("line"))).alias("marked")))
    split = F.split("text", "\n")
    has_own = F.exists(split, lambda x: (F.btrim(x, F.lit(BLANK)) != "") & ~F.array_contains("shared", line_key(x)))
    kept = F.array_join(F.filter(split, lambda x: ~F.array_contains("marked", line_key(x))), "\n")
    text = F.when((F.size("marked") > 0) & has_own, kept).otherwise(F.col("text"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("marked_doc")), "left").withColumn("text", text)
    return joined.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                           for c in docs.columns])
