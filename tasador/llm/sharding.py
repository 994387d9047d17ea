"""Shuffled training shards, written in two passes.

The first pass deals rows out to buckets that fit in memory, by seeded hashes. The
second shuffles each bucket (Fisher-Yates) and writes it. A shard is its buckets one
after another. Rows go to the shard whose hash with the row's id is highest, so one
more shard takes rows from the others and moves none between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_BYTES = 16


def text_bytes(text: str | Column) -> Column:
    """What a row takes: the UTF-8 bytes of its text and a fixed part for the rest."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_BYTES)


def shard_of(key: Column, n_shards: int, seed: int) -> Column:
    """The shard from 0 to ``n_shards`` - 1 whose hash with the key is highest."""
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                                   lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("hash"), s.alias("shard"))))
    return best["shard"]


def write_shards(docs: DataFrame, folder: str, n_shards: int, seed: int = 7, bucket_bytes: int = 48_000_000,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stores all rows, in random order, under ``folder`` as Parquet, a folder for each
    shard, and returns them as stored: the columns of ``docs`` in a struct ``row``, and
    shard, grown_shard (the shard if there were one more), bucket and position.

    A shard's rows in training order are those by bucket, then position; ``add_slots``
    numbers them. The id and the number of shards alone decide a row's shard; rows
    without an id go by their text. The order depends only on the rows and the seed,
    so a repeated task writes the same bucket again. ``bucket_bytes`` bounds what a
    task holds, up to the spread of the hash and the size of one document; equal rows
    share a bucket. Columns may have any names; an empty table gives no rows."""
    total = docs.select(F.sum(text_bytes(text_col))).first()[0] or 0
    buckets = max(1, -(-total // (n_shards * bucket_bytes)))
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.md5(F.coalesce(text_col, F.lit("")))))
    tie = F.xxhash64(key, text_col, F.lit(seed))
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        shard_of(key, n_shards, seed).alias("shard"),
                        shard_of(key, n_shards + 1, seed).alias("grown_shard"), tie.alias("tie"),
                        F.pmod(tie, F.lit(buckets)).cast("int").alias("bucket"))

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pa.compute.sort_indices(table, [("tie", "ascending")]))
        order = np.arange(table.num_rows)
        np.random.default_rng([seed, key[0].as_py(), key[1].as_py()]).shuffle(order)  # Fisher-Yates
        return table.take(pa.array(order)).drop_columns(["tie"]).append_column(
            "position", pa.array(np.arange(table.num_rows)))

    schema = T.StructType([*dealt.drop("tie").schema.fields, T.StructField("position", T.LongType())])
    (dealt.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard").parquet(folder))
    return docs.sparkSession.read.schema(schema).parquet(folder)


def add_slots(stored: DataFrame) -> DataFrame:
    """Adds slot, a row's place in its shard from 0, to what ``write_shards`` returns."""
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (stored.join(before, ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("position"))
            .drop("before"))
