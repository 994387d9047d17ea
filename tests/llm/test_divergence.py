"""Divergence of sources against a plain count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm.divergence import billionths, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plainly(rows, min_docs=3, top=200):
    """Counts every term of every document."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(_lower(text or ""))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}
        own = {s: shares(c) for (g, s), c in groups.items() if g == lang}
        whole = shares(sum((c for (g, _), c in groups.items() if g == lang), Counter()))
        for source, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, rank + 1)
                        for rank, (item, value) in enumerate(found[:None if part == "pair" else top])}
    return out


#: Made-up texts: symbols inside words, mixed case, letters beyond ASCII, no words at all.
PIECES = ["the", "The,", "the-end", "end", "(end)", "a.b.a", "a", "B", "é", "É", "don't", "don", "t", "12", "x1y", "\n", "--", "\x00z", "z"]


@pytest.mark.parametrize("top", [2, 200])
def test_equals_a_plain_count(spark, top):
    rng = random.Random(5)
    rows = [(" ".join(rng.choices(PIECES, k=rng.randint(0, 12))), rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]))
            for _ in range(60)]
    rows += [(None, "en", "s1"), ("", "de", "only"), ("12 34", "de", "other"), (" ".join(["the"] * 5000), "en", "s2")] + [rows[0]] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("value", F.lit("clash"))
    got = {tuple(r) for r in source_divergence(docs.repartition(5), top_terms=top).collect()}
    assert got == plainly(rows, top=top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_huge_counts_are_exact():
    counts, total = np.array([0, 1, 7 * 10**12, 10**13]), 10**13 + 3
    assert billionths(counts, np.array([total])).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
