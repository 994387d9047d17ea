"""Packed token files.

Every id takes as many bits as the vocabulary needs. A file holds blocks of a
fixed number of ids, each starting at a byte, then the blocks' offsets and a table
of documents, so any range of ids can be read and unpacked on its own.

Layout, little-endian: blocks | block offsets (int64 each) | documents (id int64,
id is null int64, number of ids int64 each) | footer of six int64: bits per id,
ids per block, number of ids, number of documents, offset of the block offsets,
``MAGIC``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.llm.tokens import bulk_tokenizer, text_column

MAGIC = 0x31534449_4E454B54
FOOTER_BYTES = 48
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}
MANIFEST = "part int, file string, n_docs long, n_tokens long, bits int"
CONTENT = "doc_id long, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits, lowest bit first."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(rows[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in WHOLE:
        return np.frombuffer(data, WHOLE[bits], count).astype(np.uint32)
    rows = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = rows
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Writes one file as documents come; holds at most one block of ids."""

    def __init__(self, stream, bits: int, block_ids: int = 65_536) -> None:
        self.stream, self.bits, self.block_ids = stream, bits, block_ids
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.at = self.n_tokens = 0
        self.offsets: list[int] = []
        self.documents: list[tuple[int, int, int]] = []

    def _write_blocks(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        full = len(ids) if last else len(ids) - len(ids) % self.block_ids
        for start in range(0, full, self.block_ids):
            self.offsets.append(self.at)
            self.at += self.stream.write(pack(ids[start:min(start + self.block_ids, full)], self.bits))
        self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, int(doc_id is None), len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= self.block_ids:
            self._write_blocks(last=False)

    def close(self) -> None:
        self._write_blocks(last=True)
        self.stream.write(np.array(self.offsets, "<i8").tobytes())
        self.stream.write(np.array(self.documents, "<i8").tobytes())
        self.stream.write(np.array([self.bits, self.block_ids, self.n_tokens, len(self.documents), self.at, MAGIC],
                                   "<i8").tobytes())
        self.stream.close()


class TokenFile:
    """Reads a packed file: the table of documents and any range of ids."""

    def __init__(self, stream) -> None:
        self.stream = stream
        size = stream.size()
        stream.seek(size - FOOTER_BYTES)
        footer = np.frombuffer(stream.read(FOOTER_BYTES), "<i8")
        if footer[5] != MAGIC:
            raise ValueError("not a packed token file")
        self.bits, self.block_ids, self.n_tokens, n_docs, self.index_at = map(int, footer[:5])
        stream.seek(self.index_at)
        index = np.frombuffer(stream.read(size - FOOTER_BYTES - self.index_at), "<i8")
        self.offsets = np.append(index[:len(index) - 3 * n_docs], self.index_at)
        self.documents = index[len(index) - 3 * n_docs:].reshape(n_docs, 3)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; reads only the blocks that hold them."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        self.stream.seek(int(self.offsets[first]))
        data = self.stream.read(int(self.offsets[last + 1] - self.offsets[first]))
        out = []
        for block in range(first, last + 1):
            at = int(self.offsets[block] - self.offsets[first])
            count = min(self.block_ids, self.n_tokens - block * self.block_ids)
            out.append(unpack(data[at:int(self.offsets[block + 1] - self.offsets[first])], self.bits, count))
        return np.concatenate(out)[start - first * self.block_ids:stop - first * self.block_ids]


def _open_folder(folder: str):
    """The file system of an address such as hdfs://host/path, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = 65_536) -> DataFrame:
    """Encodes every document, appends ``end_id`` and stores the ids under ``folder``
    in ascending order of ``id_col``; returns the stored list of files.

    ``folder`` must be reachable by every executor. Each attempt of a task writes a
    file of its own, and the list, which Spark commits, names the files that count,
    so a repeated task changes nothing. A null text counts as empty, a null id comes
    first, rows with one id follow the order of their texts' hashes, other columns
    are ignored and an empty table gives an empty list."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        tokenizer = bulk_tokenizer(tokenizer_path)
        bits = max(1, (max(tokenizer.vocabulary_size - 1, end_id)).bit_length())
        system, path = _open_folder(folder)
        writer, name = None, f"ids-{part:06d}-{uuid.uuid4().hex}.bin"
        end = np.array([end_id], np.uint32)
        for batch in batches:
            if writer is None and batch.num_rows:
                system.create_dir(path, recursive=True)
                writer = TokenFileWriter(system.open_output_stream(f"{path}/{name}"), bits, block_ids)
            ids = tokenizer.encode(text_column(batch, "text"))
            for doc_id, own in zip(batch.column(0).to_pylist(), ids, strict=True):
                writer.add(doc_id, np.concatenate([own, end]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [name], "n_docs": [len(writer.documents)],
                 "n_tokens": [writer.n_tokens], "bits": pa.array([bits], pa.int32())})

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/written")
    written = docs.sparkSession.read.parquet(f"{folder}/written")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = written.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))
    # A file of the list for each token file or so: readers share them out by it.
    written.join(before, "part").repartition(max(1, written.count()), "part").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the files that ``write_token_files`` stored: doc_id, start
    (ids of all documents before it), n_tokens and ids, as little-endian unsigned
    32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as stream:
                    yield from _documents(TokenFile(stream), row["start"])

    return spark.read.parquet(f"{folder}/files").select("file", "start").mapInArrow(read, CONTENT)


def _documents(file: TokenFile, before: int, batch_ids: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Batches of documents with about ``batch_ids`` ids each."""
    counts = file.documents[:, 2]
    ends = np.cumsum(counts)
    first = 0
    while first < len(counts):
        start = int(ends[first] - counts[first])
        last = max(first + 1, int(np.searchsorted(ends, start + batch_ids, "right")))
        ids = file.read(start, int(ends[last - 1])).astype("<u4")
        cuts = np.concatenate([[0], ends[first:last] - start])
        rows = file.documents[first:last]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(rows[:, 0].copy(), mask=rows[:, 1] == 1),
            "start": pa.array(before + start + cuts[:-1]),
            "n_tokens": pa.array(rows[:, 2].copy()),
            "ids": [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]})
        first = last
