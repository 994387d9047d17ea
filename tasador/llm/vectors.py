"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges between
them. A small network learns which parts a vector's neighbours lie in. It assigns every
vector to its likeliest part and sends each query to as many likely parts as the sample
shows to be needed; there, exact distances rank the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import scratch


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
            block: int = 256) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (its position, ids, distances) of the ``k`` nearest rows but its own,
    by exact Euclidean distance, ties by id."""
    squares = (rows * rows).sum(1)
    for at in range(0, len(queries), block):
        part = queries[at:at + block]
        rough = squares - 2 * part @ rows.T + (part * part).sum(1)[:, None]
        limit = np.partition(rough, min(k, len(rows) - 1), axis=1)[:, min(k, len(rows) - 1)]
        slack = 1e-9 * (squares.max(initial=0) + (part * part).sum(1)) + 1e-300
        for i in range(len(part)):
            near = np.flatnonzero((rough[i] <= limit[i] + slack[i]) & (ids != query_ids[at + i]))
            gaps = np.sqrt(((rows[near] - part[i]) ** 2).sum(1))
            order = np.lexsort((ids[near], gaps))[:k]
            yield at + i, ids[near][order], gaps[order]


def neighbour_graph(sample: np.ndarray, k: int) -> np.ndarray:
    """The positions of each row's ``k`` nearest other rows."""
    places = np.arange(len(sample))
    return np.array([found for _, found, _ in nearest(sample, places, sample, places, k)])


def partition_graph(sample: np.ndarray, graph: np.ndarray, n_parts: int, passes: int = 8, slack: float = 0.1) -> np.ndarray:
    """A part from 0 to ``n_parts`` - 1 for each node, sizes equal but for ``slack``. Halves
    the rows along their widest direction until there are parts enough, then moves
    nodes to the part that holds most of their neighbours while it has room."""
    parts, groups = np.zeros(len(sample), np.int64), [np.arange(len(sample))]
    while len(groups) < n_parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = sample[group] - sample[group].mean(0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(centred @ axis, kind="stable")
        groups += [group[order[:len(group) // 2]], group[order[len(group) // 2:]]]
    for i, group in enumerate(groups):
        parts[group] = i
    sizes, most = np.bincount(parts, minlength=n_parts), int(np.ceil(len(sample) / n_parts * (1 + slack)))
    linked = [[] for _ in parts]
    for i, row in enumerate(graph.tolist()):
        linked[i] += row
        for j in row:
            linked[j].append(i)
    for _ in range(passes):
        moved = 0
        for i, around in enumerate(linked):
            votes = np.bincount(parts[around], minlength=n_parts)
            to = int(np.where(sizes < most, votes, -1).argmax())
            if votes[to] > votes[parts[i]]:
                sizes[parts[i]] -= 1
                sizes[to] += 1
                parts[i], moved = to, moved + 1
        if not moved:
            break
    return parts


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that gives the chance of each part."""

    scale: float
    layers: tuple[np.ndarray, np.ndarray]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return _forward(rows / self.scale, self.layers)[1]


def _forward(x: np.ndarray, layers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(np.hstack([x, np.ones((len(x), 1))]) @ layers[0], 0)
    out = np.hstack([hidden, np.ones((len(x), 1))]) @ layers[1]
    out = np.exp(out - out.max(1, keepdims=True))
    return hidden, out / out.sum(1, keepdims=True)


def fit_router(sample: np.ndarray, graph: np.ndarray, parts: np.ndarray, n_parts: int, hidden: int = 96,
               rounds: int = 25, seed: int = 5) -> Router:
    """Trains the network to give each sample row the parts of its neighbours and its own."""
    rng = np.random.default_rng(seed)
    scale = float(np.sqrt((sample ** 2).mean())) or 1.0
    x = sample / scale
    wanted = np.eye(n_parts)[np.hstack([parts[:, None], parts[graph]])].mean(1)
    layers = [rng.normal(size=(x.shape[1] + 1, hidden)) * np.sqrt(2 / x.shape[1]), rng.normal(size=(hidden + 1, n_parts)) * 0.05]
    m, v, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            inner, out = _forward(x[rows], layers)
            error = (out - wanted[rows]) / len(rows)
            back = (error @ layers[1][:-1].T) * (inner > 0)
            slopes = [np.hstack([x[rows], np.ones((len(rows), 1))]).T @ back, np.hstack([inner, np.ones((len(rows), 1))]).T @ error]
            for i, slope in enumerate(slopes):
                m[i], v[i] = 0.9 * m[i] + 0.1 * slope, 0.999 * v[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - 0.003 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return Router(scale, tuple(layers))


def probes_needed(router: Router, sample: np.ndarray, graph: np.ndarray, recall: float) -> int:
    """How many of a query's likeliest parts hold the share ``recall`` of its neighbours in
    the sample, when all rows lie in their own likeliest part."""
    chances = router.chances(sample)
    home = chances.argmax(1)
    place = np.argsort(np.argsort(-chances, axis=1), axis=1)
    found = place[np.arange(len(sample))[:, None], home[graph]]
    return 1 + int(np.searchsorted(np.cumsum(np.bincount(found.ravel(), minlength=chances.shape[1])) / found.size, recall))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) in double precision, without vectors that are null or zero, hold a
    null or a number that isn't finite, or differ from the most frequent length (of equally
    frequent ones, the longest)."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def search(vectors: DataFrame, queries: str, k: int = 10, max_sample: int = 8000, part_rows: int = 2500, max_parts: int = 256,
           recall: float = 0.97, block_rows: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every row that meets the condition ``queries`` on vec_id:
    (query_id, rank, vec_id, score), nearest first; the score is the Euclidean distance.

    The partitions are learnt from ``max_sample`` vectors at most, those whose ids have the
    smallest hashes; every vector is indexed. Queries visit enough parts for the share
    ``recall`` of neighbours in the sample, and more until ``k`` candidates are there. A
    part is compared in blocks of about ``block_rows`` vectors and queries, so equal
    vectors, which share a part, don't share a task. Unusable vectors take no part; repeated ids are all
    candidates; other columns are ignored; an empty table gives no rows."""
    spark = vectors.sparkSession
    folder = scratch(spark, "vectors")
    rows = usable(vectors, id_col, vector_col)
    total = rows.count()
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("vector").toArrow()
                     .column(0).combine_chunks()) if total else np.ones((1, 1))
    n_parts = int(np.clip(total // part_rows, 1, min(max_parts, max(1, len(sample) // 64))))
    router, probes = Router(1.0, (np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1)))), 1
    if n_parts > 1:
        graph = neighbour_graph(sample, k)
        router = fit_router(sample, graph, partition_graph(sample, graph, n_parts), n_parts)
        probes = probes_needed(router, sample, graph, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.chances(_matrix(batch.column(1))).argmax(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], ["vec_id", "vector", "part"])

    rows.mapInArrow(assign, "vec_id long, vector array<double>, part int").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    sizes = np.zeros(n_parts, np.int64)
    for row in index.groupBy("part").count().collect():  # one row per part
        sizes[row["part"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // block_rows))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-router.chances(_matrix(batch.column(1))), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            query, place = np.nonzero((np.arange(n_parts) < probes) | (before <= k))
            part = order[query, place]
            query, part = np.repeat(query, blocks[part]), np.repeat(part, blocks[part])
            first = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (part[1:] != part[:-1])])
            block = np.arange(len(part)) - np.repeat(first, np.diff(np.r_[first, len(part)]))
            taken = batch.select(["vec_id", "vector"]).take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part.astype(np.int32)), pa.array(block.astype(np.int32))],
                                             ["vec_id", "vector", "part", "block"])

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and stored.num_rows:
            own, ids = asked["vec_id"].to_numpy(), stored["vec_id"].to_numpy()
            pairs = nearest(_matrix(asked["vector"].combine_chunks()), own, _matrix(stored["vector"].combine_chunks()), ids, k)
            for i, found, gaps in pairs:
                out["query_id"].append(np.full(len(found), own[i]))
                out["vec_id"].append(found)
                out["score"].append(gaps)
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({n: np.concatenate([np.empty(0, kinds[n]), *v]).astype(kinds[n]) for n, v in out.items()})

    n_blocks = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("part") + 1)
    asked = index.where(queries).select("vec_id", "vector")
    turns = max(1, asked.count() * probes // (n_parts * block_rows))
    stored = index.withColumns({"block": F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"),
                                "turn": F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))})
    routed = (asked.mapInArrow(route, "vec_id long, vector array<double>, part int, block int")
              .withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int")))
    keys = ["part", "block", "turn"]
    found = routed.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
