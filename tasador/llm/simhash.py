"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits link when at most two bits differ. Cut into three segments,
two linked fingerprints agree in one segment wholly, and the next segment, which
differs in at most two bits, gives both a common Golay code word. The segment and
the code word together are a key of 33 bits, selective enough for billions of
fingerprints; rows that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import connected_components
from tasador.llm.golay import nearest_code_words
from tasador.session import scratch

MAX_BITS = 2
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _majority(words: list[bytes], shingle_words: int, seed: int, block: int = 200_000) -> int:
    """The bits that are set in over half the hashes of the words' shingles."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), block):
        hashes = np.array([xxh64_intdigest(text[a:b], seed) for a, b in
                           zip(first[at:at + block], last[at:at + block], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, bits) per document: the SimHash of its shingles of ASCII-lower-cased
    words, repeats included, as a signed 64-bit integer. Texts without a word, null
    ones too, get zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([_majority((t.as_py() or b"").lower().split(), shingle_words, seed)
                                            for t in texts], pa.int64())], ["doc_id", "text_hash", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), text_col).mapInArrow(
        run, "doc_id long, text_hash long, bits long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every key of each fingerprint."""
    for batch in batches:
        bits = batch.column(0).to_numpy().view(np.uint64)
        parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i, exact in enumerate(parts):
            words = nearest_code_words(parts[(i + 1) % len(parts)])
            rows, column = np.nonzero(words >= 0)
            key = (i << 34) | (exact[rows] << 12) | words[rows, column]
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0).take(pa.array(rows))], ["key", "bits"])


def _links(distinct: DataFrame, folder: str, crowd: int) -> DataFrame:
    """(u, v) links that connect the same fingerprints as all pairs within two bits.

    A key shared by up to ``crowd`` fingerprints has them compared in pairs. Those of
    larger keys meet in points instead: two fingerprints are within two bits just when
    some point is within one bit of both, and each point links its fingerprints to
    the smallest of them. So the number of links stays in proportion."""
    spark = distinct.sparkSession
    distinct.mapInArrow(_keys, "key long, bits long").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    sizes = keys.groupBy("key").count().where("count > 1")
    keys.join(sizes, "key").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    few = shared.where(F.col("count") <= crowd).select("key", "bits")
    pairs = (few.alias("a").join(few.alias("b"), "key")
             .where((F.col("a.bits") > F.col("b.bits")) &
                    (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS))
             .select(F.col("a.bits").alias("u"), F.col("b.bits").alias("v")))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(np.int64(np.uint64(1 << i)).item()) for i in range(64)])
    near = (shared.where(F.col("count") > crowd).select("bits").distinct()
            .select("bits", F.explode(flips).alias("flip"))
            .select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("point")))
    least = near.groupBy("point").agg(F.min("bits").alias("v"), F.count("*").alias("n")).where("n > 1").drop("n")
    return pairs.union(near.join(least, "point").where("bits > v").select("bits", "v")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42, crowd: int = 64, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, text_hash, its fingerprint ``bits``, component_id (the
    smallest id that links of at most two differing bits lead to, its own included) and
    ``root``, a fingerprint that stands for the component even where ids repeat.

    Equal fingerprints are searched once. Texts without a word share fingerprint zero
    and link like any other. A null id is never the smallest; repeated rows are
    returned as often as they occur; other columns are ignored."""
    spark = docs.sparkSession
    folder = scratch(spark, "simhash")
    fingerprints(docs, shingle_words, seed, id_col, text_col).write.parquet(f"{folder}/bits")
    marked = spark.read.parquet(f"{folder}/bits")
    groups = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(_links(groups.select("bits"), folder, crowd))
    rooted = (groups.join(roots, groups.bits == roots.node, "left")
              .select("bits", "least", F.coalesce("root", "bits").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("bits", "component_id", "root"), "bits").select(
        "doc_id", "text_hash", "bits", "component_id", "root")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id
    stays, and of several texts with that id the one with the smallest hash. So a copy of
    every text is left even where ids repeat. Rows equal in id and text are one document
    and stay or go together; rows without an id can't be told apart and all stay."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **how)
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    first = found.groupBy("root").agg(F.min(place).alias("first"))
    copies = found.join(first, "root").where(F.col("doc_id").isNotNull() & (place != F.col("first"))).select(
        F.col("doc_id").alias("copied_id"), F.col("text_hash").alias("copied_hash")).distinct()
    return without(docs, copies, id_col, text_col)


def without(docs: DataFrame, gone: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` less the rows whose id and text hash ``gone`` lists, in this order."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("row_id"),
                       F.xxhash64(text_col).alias("row_hash"))
    gone = gone.toDF("gone_id", "gone_hash")
    left = rows.join(gone, F.col("row_id").eqNullSafe(F.col("gone_id")) & (F.col("row_hash") == F.col("gone_hash")), "left_anti")
    return left.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
