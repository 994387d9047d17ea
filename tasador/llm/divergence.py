"""How the sources of a language differ in their words.

Texts are factorised at white space. Each task counts its chunks, apart from case and the
symbols around them. Most chunks are then a single term; every other distinct chunk is
split into terms once, and the terms are joined back to all of its counts.

Shares of terms are whole billionths, smoothed by one occurrence a term, and all
arithmetic is exact, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.slices import row_of_each, text_slices
from tasador.session import scratch

#: Characters that no term holds; upper-case letters are lowered before.
BETWEEN = "".join(map(chr, [*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
SEPARATOR = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 12_000_000
CHUNKS = "lang string, chunk string, docs long, first_doc long, last_doc long, places array<int>, counts array<long>"
TERMS = "lang string, term string, places array<int>, counts array<long>"
SHARES = "lang string, part string, source string, item string, value long"


def _labels(batch: pa.RecordBatch) -> list[tuple[str, str]]:
    return list(zip(batch.column(0).fill_null("").to_pylist(), batch.column(1).fill_null("").to_pylist(), strict=True))


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def chunk_counts(labelled: DataFrame, sources: dict[str, list[str]]) -> DataFrame:
    """Partial counts of each chunk in a language: its documents, the first and last of them, and
    its occurrences in each source, given by its place in ``sources``. Documents are numbered by
    their place in the input, so each lies in one partial count only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        place = {(lang, name): i for lang, names in sources.items() for i, name in enumerate(names)}
        most, languages = max(map(len, sources.values()), default=1), sorted(sources)
        at = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, "text", SLICE_BYTES):
            lists = pc.ascii_split_whitespace(pc.ascii_lower(batch.column(2)))
            chunks = pc.ascii_trim(lists.flatten(), characters=BETWEEN).dictionary_encode()
            found = pa.table({"doc": row_of_each(lists), "chunk": chunks.indices}).group_by(["doc", "chunk"], use_threads=False)
            found = found.aggregate([([], "count_all")])
            if found.num_rows:
                labels = _labels(batch)
                doc = found["doc"].to_numpy()
                spot = np.array([place[x] for x in labels])[doc]
                lang = np.array([languages.index(x[0]) for x in labels])[doc]
                key = (lang * len(chunks.dictionary) + found["chunk"].to_numpy()) * most + spot
                order = np.argsort(key)
                key, doc = key[order], doc[order]
                inner = _starts(key)
                outer = _starts(key[inner] // most)
                first = inner[outer]
                lang, chunk = np.divmod(key[first] // most, len(chunks.dictionary))
                offsets = pa.array(np.append(outer, len(inner)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(languages, pa.string()).take(pa.array(lang)), chunks.dictionary.take(pa.array(chunk)),
                     pa.array(np.diff(np.append(first, len(key)))), pa.array(np.minimum.reduceat(doc, first) + at),
                     pa.array(np.maximum.reduceat(doc, first) + at),
                     pa.ListArray.from_arrays(offsets, pa.array(key[inner] % most, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(found["count_all"].to_numpy()[order], inner)))],
                    ["lang", "chunk", "docs", "first_doc", "last_doc", "places", "counts"])
            at += batch.num_rows

    return labelled.mapInArrow(run, CHUNKS).where("chunk <> ''")


def term_counts(chunks: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, places, counts) for the terms in at least ``min_docs`` (2 or 3) documents of
    a language, with their occurrences in each source that has them.

    Chunks count documents apart from each other, and a document may hold a term in
    several chunks. Where their counts leave it open whether a term has enough documents,
    no count is over two, so its first and last document are all of them."""
    mixed = F.col("chunk").rlike(SEPARATOR)
    split = (chunks.where(mixed).select("chunk").distinct().withColumn("term", F.explode(F.split("chunk", SEPARATOR)))
             .groupBy("chunk", "term").agg(F.count("*").alias("times")))
    own = ["lang", "term", "docs", "whole", "first_doc", "last_doc", "places", "counts"]
    terms = chunks.where(~mixed).withColumns({"term": F.col("chunk"), "whole": F.col("docs")}).select(own).union(
        chunks.where(mixed).join(split, "chunk")
        .withColumns({"counts": F.transform("counts", lambda n: n * F.col("times")), "whole": F.lit(0).cast("long")}).select(own))
    path = scratch(chunks.sparkSession, "terms")
    (terms.groupBy("lang", "term").agg(F.greatest(F.max("docs"), F.sum("whole")).alias("least"), F.sum("docs").alias("most"))
     .where(F.col("most") >= min_docs).write.parquet(path))
    found = chunks.sparkSession.read.parquet(path)
    doubtful = found.where(F.col("least") < min_docs).select("lang", "term")
    exact = (terms.join(doubtful, ["lang", "term"], "left_semi")
             .select("lang", "term", F.explode(F.array("first_doc", "last_doc")).alias("doc")).distinct()
             .groupBy("lang", "term").count().where(F.col("count") >= min_docs))
    kept = found.where(F.col("least") >= min_docs).select("lang", "term").union(exact.select("lang", "term"))
    # Kept terms come as rows without counts, before the counts of the same term.
    marks = kept.select("lang", "term", *[F.lit(None).cast(kind).alias(c) for c, kind in (("places", "array<int>"), ("counts", "array<long>"))])
    rows = terms.select(marks.columns).union(marks)
    return rows.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_add_up, TERMS)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each term in rows sorted by term; drops terms without a mark."""
    open_name, open_mark, open_counts = None, False, np.zeros(0, np.int64)

    def table(names: list[str], counts: list[np.ndarray]) -> pa.RecordBatch:
        places = [np.flatnonzero(c).astype(np.int32) for c in counts]
        lang, term = zip(*(n.rsplit("\0", 1) for n in names), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(term, pa.string()), pa.array(places, pa.list_(pa.int32())),
             pa.array([c[p] for c, p in zip(counts, places, strict=True)], pa.list_(pa.int64()))], ["lang", "term", "places", "counts"])

    for batch in batches:
        if not batch.num_rows:
            continue
        coded = pc.binary_join_element_wise(batch.column(0), batch.column(1), "\0").dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        places = batch.column(2).flatten().to_numpy()
        width = max(int(places.max(initial=-1)) + 1, len(open_counts))
        counts = np.zeros((len(names), width), np.int64)
        np.add.at(counts, (codes[row_of_each(batch.column(2))], places), batch.column(3).flatten().to_numpy())
        marked = np.zeros(len(names), bool)
        marked[codes[batch.column(2).is_null().to_numpy(zero_copy_only=False)]] = True
        done = []
        if open_name == names[0]:
            counts[0, :len(open_counts)] += open_counts
            marked[0] |= open_mark
        elif open_mark:
            done = [(open_name, open_counts)]
        done += [(names[i], counts[i]) for i in np.flatnonzero(marked[:-1])]
        open_name, open_mark, open_counts = names[-1], bool(marked[-1]), counts[-1].copy()
        if done:
            yield table(*map(list, zip(*done, strict=True)))
    if open_mark:
        yield table([open_name], [open_counts])


def billionths(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), three digits at a time so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def _compare(kept: DataFrame, sources: dict[str, list[str]], sizes: dict[str, np.ndarray], vocabulary: dict[str, int],
             block: int = 2_000_000) -> DataFrame:
    """Partial sums for each pair of sources, and each source's terms above the language's share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, names in sources.items()}

        def rows(lang: str, part: str, owners: np.ndarray, items: list[str], values: np.ndarray) -> pa.RecordBatch:
            names = np.array(sources[lang], object)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array([part] * len(values), pa.string()),
                 pa.array(names[owners], pa.string()), pa.array(items, pa.string()), pa.array(values, pa.int64())],
                ["lang", "part", "source", "item", "value"])

        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(languages)):
                every = np.flatnonzero(languages == lang)
                step = max(1, block // len(sources[lang]))
                for chosen in (every[at:at + step] for at in range(0, len(every), step)):
                    terms, places, found = (batch.column(i).take(pa.array(chosen)) for i in (1, 2, 3))
                    counts = np.zeros((len(chosen), len(sources[lang])), np.int64)
                    counts[row_of_each(places), places.flatten().to_numpy()] = found.flatten().to_numpy()
                    share = billionths(counts, sizes[lang] + vocabulary[lang])
                    for i in range(len(sources[lang])):
                        sums[lang][i] += ((share[:, i:i + 1] - share) ** 2 // share).sum(0)
                    common = billionths(counts.sum(1), sizes[lang].sum() + vocabulary[lang])[:, None]
                    term, owner = np.nonzero((counts > 0) & (share > common))
                    if len(term):
                        values = (share - common) ** 2 // common
                        yield rows(lang, "term", owner, terms.take(pa.array(term)), values[term, owner])
        for lang, table in sums.items():
            owner, other = np.nonzero(table)
            if len(owner):
                yield rows(lang, "pair", owner, [sources[lang][i] for i in other], table[owner, other])

    return kept.select("lang", "term", "places", "counts").mapInArrow(run, SHARES)


def _ranked(rows: DataFrame, last: int | None = None) -> DataFrame:
    order: Column = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = rows.select("lang", "source", "part", "item", "value", order.alias("rank"))
    return ranked if last is None else ranked.where(F.col("rank") <= last)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How far each source of a language is from every other one, and the terms that set it apart.

    Terms are runs of letters, ASCII or not; those in fewer than ``min_docs`` (2 or 3) documents
    of a language are left out. With p and q a term's shares in billionths, part ``pair``
    sums (p - q)^2 / q over all terms, q being the other source's share. Part ``term`` lists up
    to ``top_terms`` terms that a source has more of than its whole language.

    Returns (lang, source, part, item, value, rank). Null texts and labels are empty; a repeated
    row counts as a further document; a source without terms is compared as if it had each
    equally often; no documents give no rows. The result has a row for each pair of sources, so
    their names and sizes, but nothing that grows with documents, pass through the driver. A
    task needs about ten times its longest text as memory."""
    spark, folder = docs.sparkSession, scratch(docs.sparkSession, "divergence")
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    sources: dict[str, list[str]] = {}
    for row in docs.select(labels).distinct().orderBy("lang", "source").collect():
        sources.setdefault(row.lang, []).append(row.source)
    chunk_counts(docs.select(*labels, F.col(text_col).alias("text")), sources).write.parquet(f"{folder}/chunks")
    term_counts(spark.read.parquet(f"{folder}/chunks"), min_docs).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    sizes = {lang: np.zeros(len(names), np.int64) for lang, names in sources.items()}
    filled = kept.select("lang", F.explode(F.arrays_zip("places", "counts")).alias("c"))
    for row in filled.groupBy("lang", "c.places").agg(F.sum("c.counts").alias("n")).collect():
        sizes[row.lang][row.places] = row.n
    vocabulary = dict(tuple(r) for r in kept.groupBy("lang").count().collect())
    _compare(kept, sources, sizes, vocabulary).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    sums = shares.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    stored = spark.createDataFrame([(lang, name) for lang, names in sources.items() for name in names], "lang string, source string")
    pairs = (stored.join(stored.withColumnRenamed("source", "item"), "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    return _ranked(pairs).union(_ranked(shares.where("part = 'term'"), top_terms))
