"""Packing documents into training sequences of equal cost.

Attention over a piece costs its length squared, everything else its length. A
document gives as many full sequences as it fills; what remains waits in a pool.
A full pool is dealt out in descending order of length, each piece to the cheapest
sequence that still has room. Where none has, the piece is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import bulk_tokenizer, text_column

PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def capacities(n_tokens: int, sequence_tokens: int) -> np.ndarray:
    """Room of the sequences for ``n_tokens`` ids: full ones, then a power of two for
    each bit of the rest. Sequences as long as a power of two need no padding."""
    full, rest = divmod(n_tokens, sequence_tokens)
    return np.array([sequence_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1],
                    np.int64)


def balance(lengths: np.ndarray, sequence_tokens: int, linear: float) -> list[tuple[int, int, int, int, int]]:
    """Assigns pieces of the given lengths to sequences: (piece, start in the piece,
    length, sequence, offset) for each part. ``linear`` is the length at which a
    piece's linear cost equals its attention cost."""
    room = capacities(int(lengths.sum()), sequence_tokens)
    size, cost, out = room.copy(), np.zeros(len(room)), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = np.flatnonzero(room >= left)
            to = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
            length = min(left, int(room[to]))
            out.append((piece, start, length, to, int(size[to] - room[to])))
            room[to] -= length
            cost[to] += length * (linear + length)
            start, left = start + length, left - length
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, sequence_tokens: int = 2048,
                   linear: float = 4096.0, pool_tokens: int = 1_000_000, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every document's ids, ended by ``end_id``, as pieces of sequences: one row per
    piece with its place in the sequence and in its document, and its ids as
    little-endian unsigned 32-bit integers.

    Each task packs what it reads, so nothing is shuffled; a task holds
    ``pool_tokens`` ids and one document. Together the pieces fill their sequences
    exactly. A null text gives the end id alone; a repeated row is packed as often
    as it occurs; null ids stay null; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = bulk_tokenizer(tokenizer_path)
        end, next_id = np.array([end_id], np.uint32), TaskContext.get().partitionId() << 33
        pool: list[tuple[int | None, int, int, np.ndarray]] = []
        pooled = 0
        for batch in batches:
            rows: list[tuple] = []
            ready = 0
            texts = tokenizer.encode(text_column(batch, "text"))
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = np.concatenate([ids, end])
                full = len(ids) // sequence_tokens * sequence_tokens
                for start in range(0, full, sequence_tokens):
                    rows.append((next_id, 0, doc_id, start, sequence_tokens, len(ids),
                                 ids[start:start + sequence_tokens].tobytes()))
                    next_id += 1
                if full < len(ids):
                    pool.append((doc_id, full, len(ids), ids[full:].copy()))
                    pooled += len(ids) - full
                ready += full
                if pooled >= pool_tokens:
                    rows += _packed(pool, next_id, sequence_tokens, linear)
                    next_id, ready = next_id + len(capacities(pooled, sequence_tokens)), ready + pooled
                    pool, pooled = [], 0
                if ready >= pool_tokens:
                    yield _batch(rows)
                    rows, ready = [], 0
            if rows:
                yield _batch(rows)
        if pool:
            yield _batch(_packed(pool, next_id, sequence_tokens, linear))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)


def _packed(pool: list, first_id: int, sequence_tokens: int, linear: float) -> list[tuple]:
    rows = []
    for piece, at, length, sequence, offset in balance(np.array([len(p[3]) for p in pool]), sequence_tokens, linear):
        doc_id, start, total, ids = pool[piece]
        rows.append((first_id + sequence, offset, doc_id, start + at, length, total, ids[at:at + length].tobytes()))
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
