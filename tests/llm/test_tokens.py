"""Bulk tokenisation, token files and packing against the tokenizers library."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tasador.llm import packing, token_files
from tasador.llm.tokens import BulkTokenizer, default_path

# Made up: control strings, rare white space, symbols, accents, digits and a long word.
TEXTS = ["", None, "  two  spaces\n\nand lines \t", "It's   don't  stop now!?\x1c!", "a<|endoftext|> b <|endoftext|>",
         "é É ΣΣ 12345 6.7", "x" * 5000, "word " * 9000, "你好 \U0001f600", " ", "same", "same"]
SCHEMA = "doc_id long, text string, part string, start string"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr("tasador.llm.tokens.SPLIT_BYTES", 700)  # so that long texts are cut
    plain = Tokenizer.from_file(default_path(name))
    for text, ids in zip(TEXTS, BulkTokenizer(default_path(name)).encode(pa.array(TEXTS)), strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packed_ids_return(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 1001).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_any_range_of_a_file_can_be_read():
    docs = [np.arange(n, dtype=np.uint32) for n in (0, 3, 250, 1, 99)]
    raw = io.BytesIO()
    raw.close = lambda: None
    writer = token_files.TokenFileWriter(raw, bits=11, block_ids=40)
    for i, ids in enumerate(docs):
        writer.add(i or None, ids)
    writer.close()
    file, whole = token_files.TokenFile(pa.BufferReader(raw.getvalue())), np.concatenate(docs)
    for start, stop in ((0, 353), (39, 41), (40, 80), (352, 353), (5, 5)):
        assert (file.read(start, stop) == whole[start:stop]).all()
    assert file.documents[:, 1].tolist() == [1, 0, 0, 0, 0]


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i if i != 3 else None, t, "x", "y") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], "x", "y")]
    docs, folder = spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "files")
    path = default_path("word_bpe_49k.json")
    token_files.write_token_files(docs, folder, path, end_id=2)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(path)
    assert [r["doc_id"] for r in got] == [None, 0, 1, 2, 2, *range(4, len(TEXTS))]
    at = 0
    for r in got:
        text = TEXTS[3 if r["doc_id"] is None else r["doc_id"]]
        assert r["start"] == at
        assert np.frombuffer(r["ids"], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        at += r["n_tokens"]
    empty = str(tmp_path / "none")
    token_files.write_token_files(docs.limit(0), empty, path, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_balanced_sequences_fill_up_and_spread_the_cost():
    lengths = np.random.default_rng(1).integers(1, 300, 400)
    parts = packing.balance(lengths, 256, 512.0)
    used = np.zeros(len(packing.capacities(int(lengths.sum()), 256)), int)
    for piece in range(len(lengths)):
        own = sorted(p[1:3] for p in parts if p[0] == piece)
        assert [s for s, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) == lengths[piece]
    for *_, length, sequence, offset in sorted(parts, key=lambda p: p[3:]):
        assert offset == used[sequence]
        used[sequence] += length
    assert (used == packing.capacities(int(lengths.sum()), 256)).all()


def test_packed_pieces_give_the_documents_back(spark):
    path = default_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA).coalesce(1)
    rows = packing.pack_documents(docs, path, end_id=1, sequence_tokens=64, pool_tokens=100).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4")
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r["doc_tokens"] for r in own} == {len(ids)} and zlib.crc32(ids.tobytes()) == zlib.crc32(b"".join(r["ids"] for r in own))
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        total = sum(n for _, n in own)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert total <= 64 and total & (total - 1) == 0
    assert packing.pack_documents(docs.limit(0), path, end_id=1).count() == 0
