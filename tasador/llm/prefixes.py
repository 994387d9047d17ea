"""The trie of conversation beginnings, which shows what a prompt cache could save.

Every beginning of a conversation is a node, named by a chained digest of its turns. Most
beginnings belong to one conversation alone. A count-min sketch over all digests never
counts too low, so where it says one, the node and all below it are this conversation's
own and are described on the spot. Only beginnings that may be shared are shuffled and
grouped; where the sketch counted too high, grouping finds a single member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import scratch

DIGEST = 16
ROOT = bytes(DIGEST)
SKETCH_ROWS = 3
SEGMENT = 1 << 16
PATHS = "conv_id long, digests binary, chars array<long>"
#: A node of a conversation: ``alone`` if no other has it, ``top`` where that begins, and ``next_alone`` just above.
NODES = "conv_id long, depth long, digest binary, parent binary, chars long, alone boolean, top boolean, next_alone boolean, last boolean"


def _paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: the digest of each of its beginnings and the length of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digests, chars = None, [ROOT], []
        started = False
        for batch in batches:
            done: list[tuple] = []
            for conv_id, real, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4)), strict=True):
                if started and conv_id != conv:
                    done.append((conv, b"".join(digests[1:]), chars))
                    digests, chars = [ROOT], []
                conv, started = conv_id, True
                if real:
                    role, text = (role or "").encode("utf-8", "surrogatepass"), text or ""
                    turn = b"%d %b%b" % (len(role), role, text.encode("utf-8", "surrogatepass"))
                    digests.append(blake2b(digests[-1] + turn, digest_size=DIGEST).digest())
                    chars.append(len(text))
            if done:
                yield _batch(done)
        if started:
            yield _batch([(conv, b"".join(digests[1:]), chars)])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["conv_id", "digests", "chars"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "real", "turn", "role", "text").mapInArrow(run, PATHS)


def _places(digests: np.ndarray, width: int) -> np.ndarray:
    """Where each digest is counted, in each row of a sketch."""
    halves = digests.view("<u8").reshape(-1, 2)
    return ((halves[:, :1] + np.arange(SKETCH_ROWS, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1)))
            % np.uint64(width)).astype(np.int64) + np.arange(SKETCH_ROWS) * width


def count_beginnings(paths: DataFrame, width: int) -> np.ndarray:
    """A count-min sketch of all digests; a counter stops at two. Each task fills a sketch of
    its own, and these are added up segment by segment, so the driver gets one of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            places = _places(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8), width).ravel()
            found, times = np.unique(places, return_counts=True)
            counts[found] = np.minimum(2, counts[found] + np.minimum(2, times))
        yield from _segments({i: counts[i * SEGMENT:(i + 1) * SEGMENT] for i in range(-(-len(counts) // SEGMENT))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.frombuffer(data, np.uint8)
                sums[i] = np.minimum(2, sums[i] + own) if i in sums else own
        yield from _segments(sums)

    def _segments(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, part in parts.items():
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([part.tobytes()], pa.binary())],
                                                 ["segment", "counts"])

    kind = "segment long, counts binary"
    total = np.zeros(SKETCH_ROWS * width, np.uint8)
    for row in paths.select("digests").mapInArrow(count, kind).repartition("segment").mapInArrow(add, kind).collect():
        total[row.segment * SEGMENT:(row.segment + 1) * SEGMENT] = np.frombuffer(row.counts, np.uint8)
    return total


def _screen(paths: DataFrame, counts: np.ndarray) -> DataFrame:
    """Every node of every conversation, the root included; from the first one that the sketch
    proves to be its own, all are."""
    shared = paths.sparkSession.sparkContext.broadcast(counts)
    width = len(counts) // SKETCH_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column(1).to_pylist()
            lengths = np.array([len(d) // DIGEST for d in data])
            least = shared.value[_places(np.frombuffer(b"".join(data), np.uint8), width)].min(1)
            at = 0
            for conv_id, own, n, chars in zip(batch.column(0).to_pylist(), data, lengths.tolist(), batch.column(2).to_pylist(), strict=True):
                ones = np.flatnonzero(least[at:at + n] == 1)
                first = int(ones[0]) + 1 if len(ones) else n + 1
                at += n
                digests = [ROOT, *(own[i:i + DIGEST] for i in range(0, len(own), DIGEST))]
                depth = np.arange(n + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id] * (n + 1), pa.int64()), pa.array(depth), pa.array(digests, pa.binary()),
                     pa.array([None, *digests[:-1]], pa.binary()), pa.array([0, *chars], pa.int64()), pa.array(depth >= first),
                     pa.array(depth == first), pa.array((depth == first - 1) & (depth < n)), pa.array(depth == n)], [c.split()[0] for c in NODES.split(", ")])

    return paths.mapInArrow(run, NODES)


def _ends(shared: DataFrame) -> DataFrame:
    """(digest, ends_sha256) of the nodes at which conversations end. A hash can't be computed in
    parts, so the ids of one node pass through one task, in order and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, state = None, None
        for batch in batches:
            done = []
            for own, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == digest:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    done.append((digest, state.hexdigest()))
                digest, state = own, sha256(b"%d" % conv_id)
            if done:
                yield _batch(done)
        if state:
            yield _batch([(digest, state.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        digests, hashes = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(hashes, pa.string())], ["digest", "ends_sha256"])

    return (shared.where("last").select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
            .mapInArrow(run, "digest binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 1 << 22) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included: conv_id (its
    smallest member), depth in turns, parent_conv_id, n_convs (members), n_children, n_leaves
    below or at it, saved_tokens (the characters that members after the first share with it, over
    all nodes below or at it) and ends_sha256 (of the ids that end here, ascending, with commas).

    ``turns`` has conv_id, turn, role and text; ``conversations`` adds the ids of those without
    turns. Turns follow their numbers, nulls first, then role and text; a null role or text is
    empty; repeated rows are further turns; turns without a conv_id are left out; other columns
    are ignored; without conversations there are no rows. ``width`` is the size of the sketch:
    with many more beginnings than that, more of them are shuffled, with the same result."""
    spark, folder = turns.sparkSession, scratch(turns.sparkSession, "prefixes")
    kinds = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("real"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("real"),
                                               *[F.lit(None).cast(kinds[c]).alias(c) for c in ("turn", "role", "text")]).distinct())
    _paths(rows.where("conv_id is not null")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    _screen(paths, count_beginnings(paths, width)).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    shared = nodes.where("not alone")
    (shared.groupBy("digest").agg(F.min("conv_id").alias("least"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
                                  F.count_if("next_alone").alias("own_children"), F.min("parent").alias("parent"),
                                  F.min("depth").alias("depth")).write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")

    # Each node's saving and each leaf is put down to its smallest member, then summed up its path.
    first = F.col("conv_id") == F.col("least")
    marked = shared.join(groups.select("digest", "least", "n_convs", "n_ends"), "digest").select(
        "digest", "conv_id", "depth", F.when(first, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("saved"),
        (F.col("next_alone") | (F.col("last") & first & (F.col("n_ends") == F.col("n_convs")))).cast("long").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = (marked.select("digest", F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaves"))
            .groupBy("digest").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))
    children = groups.where("depth > 0").groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("shared_children"))
    parents = groups.select(F.col("digest").alias("parent"), F.col("least").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    together = (groups.join(sums, "digest").join(children, "digest", "left").join(_ends(shared), "digest", "left")
                .join(parents, "parent", "left")
                .select(F.col("least").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                        (F.col("own_children") + F.coalesce("shared_children", F.lit(0))).alias("n_children"), "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")))

    alone = nodes.where("alone").select(
        "conv_id", "depth", "parent", F.lit(1).cast("long").alias("n_convs"), F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"), "top")
    tops = alone.where("top").join(parents, "parent")
    rest = alone.where("not top").withColumn("parent_conv_id", F.col("conv_id"))
    return together.unionByName(tops.select(together.columns)).unionByName(rest.select(together.columns))
