"""Chat formatting with any template.

A template is a function from a list of (role, text) turns to one string; nothing else
is known of it. Rendering ever longer beginnings of a conversation and comparing each
result with the one before shows where every turn lies. If a longer beginning changes
what came before, the template rewrites history and the conversation is marked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a text while a template's parts around it are located.
PROBE = chr(0xE000)
FORMATTED = ("conv_id long, part int, formatted string, rewrites boolean, "
             "turns array<struct<start:int,stop:int,text_start:int,text_stop:int,loss:boolean>>")


def escape(text: str) -> str:
    """A text in which no control string is left: a bar is added after each ``<|``."""
    return re.sub(r"<\|", "<||", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<\|\|", "<|", text)


def turn_by_turn(template: Template) -> Template:
    """Declares that a template renders each turn the same whatever turns are around it,
    and joins the results. Only then may a long conversation be rendered in parts."""
    template.turn_by_turn = True
    return template


@turn_by_turn
def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between control strings, its role on the first line."""
    return "".join(f"{START}{escape(role).replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n"
                   f"{escape(text)}{END}\n" for role, text in turns)


def read_turn(chunk: str) -> Turn:
    """The role and text of one turn as ``marked_turns`` renders it."""
    role, text = chunk.removeprefix(START).removesuffix(f"{END}\n").split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(role), unescape(text)


def locate_turns(template: Template, before: list[Turn], turns: list[Turn]) -> tuple[str, list[tuple], bool]:
    """Renders ``turns`` after the turns ``before``. Returns the new text, for each turn
    (start, stop, text start, text stop) in it, and whether the template rewrites history.

    A turn rendered with a probe instead of its text shows what precedes and follows the
    text. If history is rewritten, the text is the last rendering and has no spans."""
    base = last = template(before) if before else ""
    spans = []
    for i, (role, text) in enumerate(turns):
        now = template([*before, *turns[:i + 1]])
        probed = template([*before, *turns[:i], (role, PROBE)])
        at = probed.find(PROBE, len(last))
        if not now.startswith(last) or at < 0 or now[:at] != probed[:at]:
            return template([*before, *turns]).removeprefix(base), [], True
        after = len(probed) - at - len(PROBE)
        spans.append((len(last) - len(base), len(now) - len(base), at - len(base), len(now) - after - len(base)))
        last = now
    return last[len(base):], spans, False


def _conversations(batches: Iterable[pa.RecordBatch], part_turns: float, part_chars: float) -> Iterator[tuple]:
    """(conversation, part, context, turns) from sorted rows: up to ``part_turns`` turns or
    about ``part_chars`` characters, after the last turn of the part before. Infinite
    limits give whole conversations."""
    conv, part, context, turns, chars = None, 0, [], [], 0
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
            if turns and (conv_id != conv or len(turns) >= part_turns or chars >= part_chars):
                yield conv, part, context, turns
                part, context, turns, chars = part + 1, turns[-1:], [], 0
            if conv_id != conv:
                conv, part, context = conv_id, 0, []
            turns.append((role or "", text or ""))
            chars += len(text or "")
    if turns:
        yield conv, part, context, turns


def format_chats(turns: DataFrame, template: Template = marked_turns, loss_roles: tuple[str, ...] = ("assistant",),
                 part_turns: int = 64, part_chars: int = 4_000_000) -> DataFrame:
    """One row per conversation with its formatted text and the spans of its turns and of
    their texts, in characters; ``loss`` marks the texts to train on.

    ``turns`` has conv_id, turn, role and text. A template may look at all turns, so every
    conversation is rendered whole, once for each of its beginnings; the time grows with
    the square of its length. With a template declared ``turn_by_turn``, one longer than
    ``part_turns`` turns or ``part_chars`` characters comes in parts, so a task never holds
    a whole one. Turns follow their numbers, nulls first, then role and text. A null role
    or text is empty; turns without a conv_id form one conversation; other columns are
    ignored; no rows give none."""
    limits = (part_turns, part_chars) if getattr(template, "turn_by_turn", False) else (float("inf"), float("inf"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for conv, part, context, own in _conversations(batches, *limits):
            text, spans, rewrites = locate_turns(template, context, own)
            named = [dict(zip(("start", "stop", "text_start", "text_stop"), s, strict=True)) | {"loss": role in loss_roles}
                     for s, (role, _) in zip(spans, own, strict=False)]
            rows.append((conv, part, text, rewrites, named))
            chars += len(text)
            if chars > part_chars:
                yield _batch(rows, FORMATTED_KINDS)
                rows, chars = [], 0
        if rows:
            yield _batch(rows, FORMATTED_KINDS)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED))


FORMATTED_KINDS = {
    "conv_id": pa.int64(), "part": pa.int32(), "formatted": pa.string(), "rewrites": pa.bool_(),
    "turns": pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "stop", "text_start", "text_stop")] + [("loss", pa.bool_())]))}


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
    return pa.RecordBatch.from_arrays(columns, list(kinds))


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Reads conversations back from what ``format_chats`` made with the default template:
    per conversation its number of turns, the SHA-256 of all roles and texts (a line feed
    after each), the length and SHA-256 of the text under the loss mask, and the formatted
    length. Texts come from the formatted text alone, without their escapes."""
    from hashlib import sha256

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            rows = []
            columns = (batch.column(i).to_pylist() for i in range(4))
            for conv_id, _, text, turns in zip(*columns, strict=True):
                if state is None or conv_id != conv:
                    rows += [(conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])] if state else []
                    conv, state = conv_id, [0, sha256(), 0, sha256(), 0]
                for turn in turns:
                    role, said = read_turn(text[turn["start"]:turn["stop"]])
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    if turn["loss"]:
                        under = unescape(text[turn["text_start"]:turn["text_stop"]])
                        state[2] += len(under)
                        state[3].update(under.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            if rows:
                yield _batch(rows, kinds)
        if state:
            yield _batch([(conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], kinds)

    return (formatted.select("conv_id", "part", "formatted", "turns").repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))
