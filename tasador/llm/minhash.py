"""Near-duplicate documents by the overlap of their word shingles.

MinHash samples of each document's shingle set are used twice. In bands they are keys under
which similar sets meet. Folded into a bitmap by parity (an odd sketch), they tell how alike
two sets are: the fewer bits differ, the more samples agree. Pairs whose bitmaps differ by
more than chance allows for similar sets are dropped; the others are compared in full.

A key may be shared by a large share of all documents, so its sets are never paired with
each other. They meet single members, until those outside the largest group of linked
sets have been compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import connected_components
from tasador.llm.slices import text_slices
from tasador.session import scratch

#: A pair with similarity 0.8 misses every band once in ten million times.
BANDS, ROWS = 40, 5
SKETCH_WORDS = 8
#: How many standard deviations a pair's sketches may differ beyond what its similarity makes likely.
DOUBT = 5
SLICE_BYTES = 3_000_000
MARKED = "doc_id long, n_shingles long, node long, keys array<long>, sketch array<long>"


@lru_cache(maxsize=8)
def _odd_numbers(purpose: str, count: int) -> np.ndarray:
    """Fixed random-looking odd numbers of 64 bits."""
    from xxhash import xxh64_intdigest

    return np.array([xxh64_intdigest(f"{purpose} {i}") | 1 for i in range(count)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of 64-bit numbers over all of them, one to one."""
    for factor in _odd_numbers("mix", 2):
        x = (x ^ (x >> np.uint64(32))) * factor
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a text with fewer words has
    its whole sequence as one, and one without words none."""
    from xxhash import xxh64_intdigest

    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))[coded.indices.to_numpy()]
    empty = np.fromiter((w == "" for w in words), bool, len(words))[coded.indices.to_numpy()]
    factors = _odd_numbers("place", shingle_words + 1)
    lengths = np.arange(shingle_words + 1, dtype=np.uint64) * factors[-1]  # tells short sequences from shingles
    whole = np.full(max(0, len(hashes) - shingle_words + 1), lengths[-1])
    for i in range(shingle_words):
        whole += hashes[i:i + len(whole)] * factors[i]
    whole = _mixed(whole)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
    for a, b in zip([0, *ends], ends, strict=False):
        if a == b or (b == a + 1 and empty[a]):
            yield np.empty(0, np.uint64)
        elif b - a < shingle_words:
            yield _mixed((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + lengths[b - a])
        else:
            yield np.unique(whole[a:b - shingle_words + 1])


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of many hash functions."""
    values, factors = (shingles >> np.uint64(32)).astype(np.uint32), _odd_numbers("sample", BANDS * ROWS).astype(np.uint32) | 1
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(least, (values[at:at + 512, None] * factors).min(0), out=least)
    return least


def _keys(samples: np.ndarray) -> np.ndarray:
    bands = samples.astype(np.uint64).reshape(BANDS, ROWS) * _odd_numbers("band", BANDS * ROWS).reshape(BANDS, ROWS)
    return _mixed(bands.sum(1, dtype=np.uint64) + _odd_numbers("key", BANDS)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which each sample flips one bit. Samples that two sets share cancel out
    when their bitmaps are combined by exclusive or."""
    places = _mixed(samples.astype(np.uint64) + _odd_numbers("flip", len(samples))) % np.uint64(64 * SKETCH_WORDS)
    flips = np.bincount(places.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def most_bits(similarity: float) -> int:
    """How many bits of the sketches of two sets at least this similar may differ."""
    samples, size = BANDS * ROWS, 64 * SKETCH_WORDS
    stay = (1 - 2 / size) ** (2 * samples * (1 - similarity))
    mean = size * (1 - stay) / 2
    of_samples = 2 * stay * (samples * similarity * (1 - similarity)) ** 0.5
    of_places = (mean * (1 - mean / size)) ** 0.5
    return int(mean + DOUBT * (of_samples ** 2 + of_places ** 2) ** 0.5)


def signatures(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Size, hash, band keys and sketch of each document's shingle set; an empty set has no hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sizes, nodes, keys, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                samples = _samples(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                nodes.append(None if samples is None else _set_hash(shingles))
                keys.append(None if samples is None else _keys(samples))
                sketches.append(None if samples is None else odd_sketch(samples))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(keys, longs), pa.array(sketches, longs)],
                                             ["doc_id", "n_shingles", "node", "keys", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, MARKED)


def _set_hash(shingles: np.ndarray) -> int:
    from xxhash import xxh64_intdigest

    return int(np.uint64(xxh64_intdigest(shingles.tobytes())).astype(np.int64))


def _full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of (doc_id, text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            found = [s for s in shingle_sets(batch.column(1), shingle_words) if len(s)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([_set_hash(s) for s in found], pa.int64()),
                                                  pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                                                 ["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "node long, shingles array<long>")


class _Linker:
    """Finds the links between sets that share keys, a part of the candidates at a time."""

    def __init__(self, nodes: DataFrame, sets: DataFrame, percent: int, folder: str) -> None:
        self.nodes, self.sets, self.percent, self.folder = nodes, sets, percent, folder
        self.spark, self.steps, self.roots = nodes.sparkSession, 0, None

    def compare(self, pairs: DataFrame) -> None:
        """Confirms (a, b) pairs of sets and joins what they link."""
        ends = [self.nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
                for x in "ab"]
        differ = sum((F.bit_count(F.col("s_a")[i].bitwiseXOR(F.col("s_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
        alike = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * self.percent) & (differ <= most_bits(self.percent / 100))
        likely = pairs.distinct().join(ends[0], "a").join(ends[1], "b").where(alike).select("a", "b")
        path = f"{self.folder}/{self.steps}"
        likely.write.parquet(f"{path}/likely")
        likely = self.spark.read.parquet(f"{path}/likely")
        full = [self.sets.select(F.col("node").alias(x), F.col("shingles").alias(f"f_{x}")) for x in "ab"]
        shared = F.size(F.array_intersect("f_a", "f_b"))
        enough = shared * 100 >= (F.size("f_a") + F.size("f_b") - shared) * self.percent
        likely.join(full[0], "a").join(full[1], "b").where(enough).select("a", "b").write.parquet(f"{path}/links")
        links = self.spark.read.parquet(f"{path}/links").select(F.col("a").alias("u"), F.col("b").alias("v"))
        self.steps += 1
        if self.roots is None or not links.isEmpty():
            known = links if self.roots is None else links.union(self.roots.select("node", "root"))
            self.roots = connected_components(known)

    def rooted(self, members: DataFrame) -> DataFrame:
        """``members`` with the root of each set's component so far."""
        return (members.join(self.roots.select("node", F.col("root").alias("known")), "node", "left")
                .withColumn("root", F.coalesce("known", "node")).drop("known"))


def _open_keys(linker: _Linker, members: DataFrame, name: str) -> DataFrame:
    """The (key, node, root) rows of keys that sets of several components share, with the
    largest of these components as ``top``."""
    path = f"{linker.folder}/{linker.steps}/{name}"
    linker.rooted(members).write.parquet(f"{path}-rooted")
    rooted = linker.spark.read.parquet(f"{path}-rooted")
    tops = (rooted.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("components"), F.sum("n").alias("members"))
            .where("components > 1").select("key", F.col("most.root").alias("top"), "members"))
    rooted.join(tops, "key").write.parquet(path)
    return linker.spark.read.parquet(path)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, crowd: int = 32, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles (the size of its set) and component_id, the
    smallest id that links lead to. Documents link if their sets share at least ``percent``
    of their union; words are lower-cased (A to Z).

    Equal sets are searched once. Keys of up to ``crowd`` sets have the pairs compared that
    aren't linked yet; larger keys follow the way described above. Documents without words,
    null texts too, link with nothing. A null id is never the smallest; repeated rows are
    returned as often as they occur; other columns are ignored; no documents give no rows."""
    spark = docs.sparkSession
    folder = scratch(spark, "minhash")
    signatures(docs, shingle_words, id_col, text_col).write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")

    (marked.where("node is not null").select("node", "doc_id", "n_shingles", "keys", "sketch").dropDuplicates(["node"])
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    keys = nodes.select("node", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    keys.join(sizes, "key").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Ids may repeat: sets are told apart by their hashes, so a further text does no harm.
    wanted = shared.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    some = F.coalesce("doc_id", F.lit(-1).cast("long"))
    texts = texts.withColumn("join_id", some).join(wanted.select(some.alias("join_id")).distinct(), "join_id", "left_semi")
    _full_sets(texts, shingle_words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    if _repeats(sets):
        sets.dropDuplicates(["node"]).write.parquet(f"{folder}/single-sets")
        sets = spark.read.parquet(f"{folder}/single-sets")

    linker = _Linker(nodes, sets, percent, f"{folder}/steps")
    linker.compare(shared.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")))
    rest = _open_keys(linker, shared.where("node <> first").select("key", "node"), "open")
    few = rest.where(F.col("members") <= crowd).select("key", "node", "root")
    many = rest.where(F.col("members") > crowd).select("key", "node")
    if not few.isEmpty():
        linker.compare(few.alias("x").join(few.alias("y"), "key").where("x.node < y.node and x.root <> y.root")
                       .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    _link_crowds(linker, many, crowd)

    rooted = linker.rooted(nodes.select("node"))
    placed = marked.join(rooted, "node", "left").select("doc_id", "n_shingles", "root")
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _repeats(sets: DataFrame) -> bool:
    return not sets.groupBy("node").count().where("count > 1").isEmpty()


def _link_crowds(linker: _Linker, members: DataFrame, slots: int) -> None:
    """Compares some sets with all others of their keys at a time, until all sets outside a key's
    largest component have had their turn. Each key proposes up to ``slots`` sets; a set has its
    turn in all of its keys at once, so no pair is compared again under another key."""
    had: DataFrame | None = None
    while not members.isEmpty():
        rest = _open_keys(linker, members, "crowds")
        outside = rest.where("root <> top")
        if had is not None:
            outside = outside.join(had, ["key", "node"], "left_anti")
        slot: Column = F.pmod(F.xxhash64("node", F.lit(linker.steps)), F.lit(slots))
        path = f"{linker.folder}/{linker.steps}/turns"
        chosen = outside.groupBy("key", slot.alias("slot")).agg(F.min("node").alias("node")).select("node").distinct()
        outside.join(chosen, "node", "left_semi").select("key", F.col("node").alias("a"), F.col("root").alias("a_root")).write.parquet(path)
        turns = linker.spark.read.parquet(path)
        if turns.isEmpty():
            return
        linker.compare(rest.join(turns, "key").where("root <> a_root").select("a", F.col("node").alias("b")))
        now = turns.select("key", F.col("a").alias("node"))
        had = now if had is None else had.union(now)
        members = rest.select("key", "node")
