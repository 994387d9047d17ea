"""Near copies by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm import minhash


def shingles(text, k):
    words = bytes((text or "").encode()).lower().split()
    return {b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(rows, k, percent):
    """Links all pairs of documents and follows the links."""
    sets, root = [shingles(t, k) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    return sorted((d, len(s), min(groups[find(i)])) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True)))


def _texts():
    """Made-up documents: chains of edits, two crowds around one text, and odd ones."""
    rng = random.Random(2)

    def word():
        return "".join(rng.choices("abcdefgh", k=5))
    texts = [None, "", " \n\t", "one", "One ", "one two", "ONE\ntwo", "a b c d", "a  b c d\n", "é É", "é é", "x " * 50]
    for _ in range(8):
        words = [word() for _ in range(120)]
        for _ in range(9):
            texts.append(" ".join(words))
            words[rng.randrange(120)] = word()
    base = [word() for _ in range(150)]
    for _ in range(90):
        words = list(base)
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(150)] = word()
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("crowd", [12, 32])
def test_components_equal_a_comparison_of_all_pairs(spark, crowd):
    rows = list(enumerate(_texts()))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash")).repartition(4)
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs, shingle_words=4, crowd=crowd).collect())
    assert got == components(rows, 4, 80)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g h i j k l m n"
    rows = [(1, text), (1, text), (1, "other words than these are here"), (None, text), (None, None), (4, text + " o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 10, 1), (1, 10, 1), (1, 2, 1), (None, 10, 1), (None, 0, None), (4, 11, 1)], key=str)
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_sketches_tell_similarity():
    rng = np.random.default_rng(0)
    for share in (0.5, 0.8, 0.95):
        differ = []
        for _ in range(60):
            both = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
            cut = round(1000 * (1 - share) / 2)
            a, b = (minhash.odd_sketch(minhash._samples(np.sort(s))) for s in (both[cut:], both[:len(both) - cut]))
            differ.append(int(np.bitwise_count((a ^ b).view(np.uint64)).sum()))
        expected = 256 * (1 - (1 - 2 / 512) ** (400 * (1 - share)))
        assert abs(np.mean(differ) - expected) < 5
        assert max(differ) <= minhash.most_bits(share)
