"""Tokenisation in bulk.

Most words of a corpus recur, so a task splits texts into pieces at white space,
encodes each distinct piece once and looks the rest up. Pieces are cut only where
the tokenizer's own splitting always ends a match, so the ids equal those of
encoding the whole text. Arrow splits the texts; plain words go to the tokenizer's
model many at a time, without the steps that leave them unchanged. A tokenizer
whose splitting is unknown gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode's white space.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                           0x3000]))
SPACE_AND_WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_END = re.compile(f"(?<=[^{SPACE}])(?=[\t-\r ])")
#: Stands where a text is cut.
CUT = "\x01"
#: Texts that can't be cut before each space and line feed: white space is in a row there.
IN_A_ROW = f"[{SPACE}][ \n]|{CUT}"
#: Bytes of text split at once; a table of their distinct pieces is small enough to be fast.
SPLIT_BYTES = 3_000_000
#: Distinct pieces a worker remembers, about 150 bytes each.
KNOWN_PIECES = 1_500_000
#: Longer pieces are rare and are not remembered.
LONGEST_PIECE = 200
#: Plain words encoded as one text.
GROUP = 30
#: Symbols that end a match of letters. The apostrophe isn't one: it may begin a suffix.
SYMBOLS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: visible ones
    of Latin-1 stand for themselves, the others are numbered from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


BYTE_CHARACTERS = byte_characters()
#: How the model gets the white space before a word: a space joins the word, a line feed doesn't.
LEADS = {"": "", " ": BYTE_CHARACTERS[32], "\n": BYTE_CHARACTERS[10] + " "}


def default_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _drops_space(config: dict) -> bool:
    """The tokenizer keeps only matches of words and symbols, never white space."""
    first = ((config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return (first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))
            and pattern.endswith(r"[^\s\p{L}\p{N}]+"))


def _leads_with_space(config: dict) -> bool:
    """Byte-level splitting, in which white space belongs to the word after it."""
    pre = config.get("pre_tokenizer") or {}
    return (config.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space"))


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, without white space."""
    return pc.ascii_split_whitespace(texts)


def _spaced_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, each with the white space before it."""
    if pc.any(pc.match_substring_regex(texts, IN_A_ROW)).as_py():
        return pa.array([SPACE_AND_WORD.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    for space in " \n":
        texts = pc.replace_substring(texts, space, CUT + space)
    return pc.split_pattern(texts, CUT)


class _Pieces(dict):
    """Numbers pieces in order of first sight and lists those not encoded yet."""

    def __init__(self) -> None:
        super().__init__()
        self.unseen: list[str] = []
        self.seen = 0

    def __missing__(self, piece: str) -> int:
        self[piece] = number = self.seen
        self.seen += 1
        self.unseen.append(piece)
        return number


class BulkTokenizer:
    """Encodes many texts with one tokenizer file, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        config = json.loads(text)
        self.tokenizer = Tokenizer.from_str(text)
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.spaced = _leads_with_space(config)
        self.split = _words if _drops_space(config) else _spaced_words if self.spaced else None
        if self.split:
            bare = {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
            self.model = Tokenizer.from_str(json.dumps(config | bare))
            #: Ids that begin a piece (if white space belongs to it) or end a match.
            self.marks = np.zeros(self.vocabulary_size, bool)
            for token, number in self.tokenizer.get_vocab().items():
                self.marks[number] = token[0] in BYTE_CHARACTERS[32] + BYTE_CHARACTERS[10] if self.spaced else token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.flat, self.ends = _Pieces(), array("I"), array("q", [0])

    def _plain(self, piece: str) -> str | None:
        """What the model gets for a piece of Latin letters and symbols after them, with a space
        between the parts it is to match separately; None for any other piece."""
        first = piece[:1] if self.spaced else ""
        word = piece[len(first):].rstrip(SYMBOLS)
        if not word.isalpha() or first not in LEADS:
            return None
        tail = piece[len(first) + len(word):]
        if not self.spaced:
            word = word.lower()
        if not word.isascii():
            if max(word) > "\xff":
                return None
            word = "".join([BYTE_CHARACTERS[b] for b in word.encode()])
        return f"{LEADS[first]}{word} {tail}" if tail else LEADS[first] + word

    def _encode_new(self, pieces: list[str]) -> None:
        """Encodes pieces and remembers their ids in order."""
        plain = [self._plain(p) for p in pieces]
        fit = [p for p in plain if p is not None]
        texts = [" ".join(fit[at:at + GROUP]) for at in range(0, len(fit), GROUP)]
        ids = _encode(self.model, texts)
        if self.spaced:
            bounds = np.append(np.flatnonzero(self.marks[ids]), len(ids))
        else:
            matches = np.fromiter((1 + (" " in p) for p in fit), np.int64, len(fit))
            bounds = np.append(0, np.flatnonzero(self.marks[ids])[np.cumsum(matches) - 1] + 1)
        others = [p for p, text in zip(pieces, plain, strict=True) if text is None]
        rest = [_encode(self.tokenizer, others[at:at + 1]) for at in range(len(others))]
        counts = np.zeros(len(pieces), np.int64)
        is_plain = np.fromiter((p is not None for p in plain), bool, len(plain))
        counts[is_plain] = np.diff(bounds)
        counts[~is_plain] = [len(r) for r in rest]
        out = np.empty(int(counts.sum()), np.uint32)
        from_plain = np.repeat(is_plain, counts)
        out[from_plain] = ids
        out[~from_plain] = np.concatenate([np.empty(0, np.uint32), *rest])
        self.ends.frombytes((len(self.flat) + np.cumsum(counts)).tobytes())
        self.flat.frombytes(out.tobytes())

    def _encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, none of them null."""
        if self.pieces.seen > KNOWN_PIECES:
            self._forget()
        lists = self.split(texts)
        coded = lists.flatten().dictionary_encode()
        found = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.pieces.__getitem__, found), np.int64, len(found))
        unseen, self.pieces.unseen = self.pieces.unseen, []
        self._encode_new(unseen)
        ends, flat = np.frombuffer(self.ends, np.int64), np.frombuffer(self.flat, np.uint32)
        starts, codes = ends[numbers], coded.indices.to_numpy()
        counts = (ends[numbers + 1] - starts)[codes]
        after = np.cumsum(counts)
        shift = np.repeat(starts[codes] - (after - counts), counts)
        shift += np.arange(len(shift))
        ids = flat[shift]
        del ends, flat  # the arrays can't grow while a view of them exists
        for piece in [p for p in unseen if len(p) > LONGEST_PIECE]:
            del self.pieces[piece]
        return np.split(ids, np.append(0, after)[lists.offsets.to_numpy() - lists.offsets[0].as_py()][1:-1])

    def _segments(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > SPLIT_BYTES and (cut := WORD_END.search(text, at + SPLIT_BYTES)):
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers; a null text has none."""
        texts = texts.fill_null("")
        if self.split is None:
            for text in texts:
                yield np.asarray(self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32)
            return
        ends, first = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while first < len(texts):
            before = int(ends[first - 1]) if first else 0
            last = int(np.searchsorted(ends, before + SPLIT_BYTES, "right"))
            if last > first:
                yield from self._encode_texts(texts[first:last])
            else:
                last = first + 1
                yield np.concatenate([self._encode_texts(pa.array([s]))[0] for s in self._segments(texts[first].as_py())])
            first = last


def _encode(tokenizer, texts: list[str]) -> np.ndarray:
    """The ids of all texts in turn."""
    parts = [np.empty(0, np.uint32)]
    for at in range(0, len(texts), 500):
        parts += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts[at:at + 500], add_special_tokens=False)]
    return np.concatenate(parts)


@lru_cache(maxsize=2)
def bulk_tokenizer(path: str) -> BulkTokenizer:
    """One tokenizer per file and worker process; it keeps its pieces from task to task."""
    return BulkTokenizer(path)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of an Arrow batch."""
    return batch.column(batch.schema.get_field_index(name))
