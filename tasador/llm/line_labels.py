"""Quality rules with labelled lines.

A linear-chain conditional random field marks each line of a text as content or
boilerplate from the line's looks and its neighbours' labels. A document stays if it
passes the counting rules and enough of its words are content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm import boilerplate, textstats
from tasador.llm.textstats import CONTINUED, DIGIT, LOWER, NEWLINE, SENTENCE, SPACE, SYMBOL, UPPER
from tasador.session import scratch

N_FEATURES = 9
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, content_share double, kept boolean"


def line_features(line: bytes, words: list[bytes]) -> list[float]:
    """What a line looks like; ``words`` are its words, at least one."""
    kinds = textstats.kind_counts(line)
    n, letters = len(words), max(1, int(kinds[UPPER] + kinds[LOWER]))
    return [1.0, np.log1p(n) / 4, kinds[UPPER] / letters, min(3.0, kinds[SYMBOL] / n), min(3.0, line.count(b"!") / n),
            min(3.0, kinds[DIGIT] / n), min(2.0, kinds[SENTENCE] / n), min(2.0, len(line) / n / 20),
            sum(map(bytes.__eq__, words, words[1:])) / n]


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's features for content, and of each pair of successive
    labels (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines, by Viterbi decoding."""
        (a, b), (c, d) = self.steps.tolist()
        best_0, best_1, back = 0.0, 0.0, []
        for gain in (features @ self.weights).tolist():
            if back:
                from_0, from_1 = best_0 + a < best_1 + c, best_0 + b < best_1 + d
                best_0, best_1 = max(best_0 + a, best_1 + c), max(best_0 + b, best_1 + d)
            else:
                from_0 = from_1 = False
            back.append((from_0, from_1))
            best_1 += gain
        labels, now = np.zeros(len(back), bool), best_1 >= best_0
        for at in range(len(back) - 1, -1, -1):
            labels[at] = now
            now = back[at][now]
        return labels


def fit_lines(texts: list[np.ndarray], labels: list[np.ndarray], rounds: int = 120, rate: float = 0.1) -> LineModel:
    """Maximum likelihood by gradient steps over whole sequences. ``texts`` has the line
    features of each text and ``labels`` its lines' labels. If no text has both labels,
    nothing is known of changes between them, and lines are judged one by one. Without
    texts all lines are content."""
    if not texts:
        return LineModel(np.eye(N_FEATURES)[0], np.zeros((2, 2)))
    n, longest = len(texts), max(map(len, texts))
    x, there, y = np.zeros((longest, n, N_FEATURES)), np.zeros((longest, n), bool), np.zeros((longest, n), int)
    for i, lines in enumerate(texts):
        x[:len(lines), i], there[:len(lines), i], y[:len(lines), i] = lines, True, labels[i]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][there[1:]], y[1:][there[1:]]), 1)
    changes = seen[0, 1] + seen[1, 0] > 0
    w, steps = np.zeros(N_FEATURES), np.zeros((2, 2))
    m, v = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    total = there.sum()
    for step in range(1, rounds + 1):
        gain = np.stack([np.zeros((longest, n)), x @ w], axis=2)
        ahead, behind = gain.copy(), np.zeros_like(gain)
        for t in range(1, longest):
            on = np.logaddexp(ahead[t - 1, :, :1] + steps[0], ahead[t - 1, :, 1:] + steps[1]) + gain[t]
            ahead[t] = np.where(there[t, :, None], on, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            later = behind[t + 1] + gain[t + 1]
            on = np.logaddexp(later[:, :1] + steps[:, 0], later[:, 1:] + steps[:, 1])
            behind[t] = np.where(there[t + 1, :, None], on, 0)
        whole = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole)
        pair = np.exp(ahead[:-1, :, :, None] + steps + (behind[1:] + gain[1:])[:, :, None, :] - whole[:, None, None])
        slope = np.concatenate([np.einsum("tn,tnf->f", np.where(there, content - y, 0), x),
                                (np.where(there[1:, :, None, None], pair, 0).sum((0, 1)) - seen).ravel()]) / total
        slope += 1e-4 * np.concatenate([w, steps.ravel()])
        slope[N_FEATURES:] *= changes
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, steps = w - move[:N_FEATURES], steps - move[N_FEATURES:].reshape(2, 2)
    return LineModel(w, steps)


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of ``WINDOW`` words that occur at least twice, all of them
    counted. Numbers runs of 1, 2, 4 and 8 words, each from two halves."""
    if len(words) <= WINDOW:
        return 0
    known: dict[bytes, int] = {}
    runs = np.array([known.setdefault(w, len(known)) for w in words])
    for half in (1, 2, 4):
        runs = np.unique(runs[:-half] * (int(runs.max()) + 1) + runs[half:], return_inverse=True)[1]
        if runs.max() + 1 == len(runs):  # no run occurs twice, so no longer one does
            return 0
    twice = np.flatnonzero(np.bincount(runs)[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def _lines(text: bytes) -> list[tuple[bytes, list[bytes]]]:
    """The lines that hold a word, with their words."""
    return [(line, words) for line in text.split(b"\n") if (words := line.split())]


def _judge(text: bytes, model: LineModel, min_content: float) -> tuple:
    lines = _lines(text)
    words = [w for _, own in lines for w in own]
    kinds = textstats.kind_counts(text)
    chars = len(text) - int(kinds[CONTINUED] + kinds[SPACE] + kinds[NEWLINE])
    repeats = repeated_words(words)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    share = 0.0
    if lines:
        labels = model.label(np.array([line_features(*line) for line in lines]))
        share = float(np.array([len(own) for _, own in lines])[labels].sum() / len(words))
    return (len(words), chars, int(kinds[SYMBOL]), len(lines) - len({line for line, _ in lines}), repeats, failed, share,
            not failed and share >= min_content)


def _shared_lines(docs: DataFrame, keys: np.ndarray, min_sites: int, id_col: str, text_col: str, site_col: str) -> np.ndarray:
    """Those of the line ``keys`` that occur on ``min_sites`` sites or more in all of ``docs``."""
    spark = docs.sparkSession
    folder = scratch(spark, "training-lines")
    asked = spark.createDataFrame(pa.table({"line": np.unique(keys)}))
    (docs.select(F.col(id_col).alias("doc_id"), F.col(site_col).cast("string").alias("site"),
                 F.explode(F.split(text_col, "\n")).alias("text"))
     .select("doc_id", "site", boilerplate.line_key(F.col("text")).alias("line"))
     .join(F.broadcast(asked), "line", "left_semi").write.parquet(folder))
    found = boilerplate.widespread_lines(spark.read.parquet(folder), min_sites)
    return found.select("line").toArrow().column(0).to_numpy()


def fit_line_model(docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_lines: int = 64,
                   id_col: str = "doc_id", text_col: str = "text", site_col: str | None = None,
                   min_sites: int = 10) -> LineModel:
    """A model from labelled documents: ``labels`` has their ids and ``good``, 1 or 0.
    It is fitted to ``max_rows`` of them at most, those whose ids have the smallest hashes,
    without texts of ``max_lines`` lines or more.

    All lines of bad texts are boilerplate. So are those lines of good texts that
    ``min_sites`` sites share, unless the text has no others: then it is a copied page.
    Without ``site_col`` every document counts as a site."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for text, own in zip(textstats.text_bytes(batch.column(0)), batch.column(2).to_pylist(), strict=True):
                rows.append([x for line in _lines(text) for x in line_features(*line)])
                keys.append([key for key, line in zip(own or [], text.split(b"\n"), strict=False) if line.split()])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1),
                                              pa.array(keys, pa.list_(pa.int64()))], ["x", "good", "keys"])

    known = (labels.select(F.col(id_col).alias("label_id"), F.col("good").cast("int").alias("good")).where("good is not null")
             .orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows))
    short = F.length(F.col(text_col)) - F.length(F.replace(F.col(text_col), F.lit("\n"))) < max_lines
    chosen = docs.where(short).join(known, F.col(id_col) == F.col("label_id")).select(
        text_col, "good", F.transform(F.split(text_col, "\n"), boilerplate.line_key).alias("keys"))
    rows = chosen.mapInArrow(run, "x array<double>, good int, keys array<long>").toArrow().to_pylist()
    rows = [r for r in rows if r["x"]]
    keys = [np.array(r["keys"]) for r in rows if r["good"]]
    shared = _shared_lines(docs, np.concatenate(keys), min_sites, id_col, text_col, site_col or id_col) if keys else []
    marks = []
    for r in rows:
        own = ~np.isin(r["keys"], shared)
        marks.append((own | ~own.any()) & bool(r["good"]))
    return fit_lines([np.array(r["x"]).reshape(-1, N_FEATURES) for r in rows], marks)


def apply_rules(docs: DataFrame, model: LineModel, min_content: float = 0.5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The counts, the share of words in content lines and the verdict for every whole
    text. ``base_failed`` is true under 20 words or if over 30% of the words lie in
    repeated runs. A null text counts as empty and isn't kept; repeated rows are all
    judged; columns other than the id and the text are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * len(COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]
        names = [c.split()[0] for c in VERDICT.split(", ")]
        for batch in batches:
            if batch.num_rows:
                rows = [_judge(t, model, min_content) for t in textstats.text_bytes(batch.column(1))]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, VERDICT)
