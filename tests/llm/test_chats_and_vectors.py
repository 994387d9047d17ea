"""Chat formatting and vector search on small rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np

from tasador.llm import chat, vectors

# Made-up turns: control strings inside a text and a role, nulls, a repeated row.
TURNS = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<||im_end|> \\n"), (1, 2, None, None),
         (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 3, "sys\ntem", "x"), (3, None, "assistant", "late"),
         *[(4, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(150)]]


def test_formatted_chats_read_back_whole(spark):
    turns = spark.createDataFrame([(*t, "z") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    formatted = chat.format_chats(turns)
    got = {r["conv_id"]: r for r in chat.digest_chats(formatted).collect()}
    for conv in {t[0] for t in TURNS}:
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own) and got[conv]["loss_chars"] == len(said)
        assert got[conv]["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == sha256(said.encode()).hexdigest()
    assert formatted.where("conv_id = 4").count() == 3 and not formatted.where("rewrites").count()
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_spans_are_found_in_any_template():
    def trimmed(turns):
        return "BEGIN" + "".join(f"[{r}: {t.strip()}]" for r, t in turns)

    text, spans, rewrites = chat.locate_turns(trimmed, [], [("a", " one "), ("b", "]"), ("a", "")])
    assert not rewrites and [text[a:b] for *_, a, b in spans] == ["one", "]", ""]
    assert "".join(text[a:b] for a, b, *_ in spans) == text


def test_a_template_that_rewrites_history_is_detected():
    def last_only(turns):
        return "".join(f"{r}:{t};" if i == len(turns) - 1 else f"{r};" for i, (r, t) in enumerate(turns))

    text, spans, rewrites = chat.locate_turns(last_only, [], [("a", "one"), ("b", "two")])
    assert rewrites and not spans and text == "a;b:two;"


def test_long_chats_follow_templates_that_look_at_all_turns(spark):
    def numbered(turns):
        return "".join(f"{i} {turns[0][1] if i else ''} {r}: {t}\n" for i, (r, t) in enumerate(turns))

    def forgetful(turns):
        return "".join(f"{r}: {t}\n" for r, t in turns[-100:])

    own = [(r, t) for c, _, r, t in TURNS if c == 4]
    turns = spark.createDataFrame([t for t in TURNS if t[0] == 4], "conv_id long, turn long, role string, text string")
    [row] = chat.format_chats(turns, numbered).collect()
    assert row["formatted"] == numbered(own) and not row["rewrites"]
    assert [row["formatted"][t["text_start"]:t["text_stop"]] for t in row["turns"]] == [t for _, t in own]
    [row] = chat.format_chats(turns, forgetful).collect()
    assert row["formatted"] == forgetful(own) and row["rewrites"]


def test_one_longer_vector_does_not_displace_the_others(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)] + [(9, [1.0, 1.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r["vec_id"] for r in vectors.usable(table, "vec_id", "embedding").collect()} == set(range(5))


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(3000, 8)) + 4 * rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)]
    rows[500:900] = rows[500]  # many equal vectors
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(9000, None), (9100, [0.0] * 8), (9200, [None] + [1.0] * 7), (9300, [float("nan")] + [1.0] * 7), (9400, [1.0])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.search(table, "vec_id % 100 = 0", part_rows=300, max_sample=1500, block_rows=250).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 3000, 100))
    hits = []
    for query, found in got.items():
        gaps = np.sqrt(((rows - rows[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), gaps)) if i != query][:10]
        hits.append(len({i for _, i, _ in found} & set(best)))
        assert [r for r, *_ in sorted(found)] == list(range(1, 11))
        assert all(score == gaps[i] for _, i, score in found)
    assert np.mean(hits) >= 9
    few = vectors.search(table.where("vec_id < 4"), "vec_id % 100 = 0").collect()
    assert len(few) == 3 and vectors.search(table.limit(0), "true").count() == 0
