"""Counts of character kinds over whole Arrow buffers of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

UPPER, LOWER, DIGIT, SYMBOL, SENTENCE, SPACE, NEWLINE, WIDE, CONTINUED = range(9)
SYMBOLS = b"#*$%&|<>"


def _kinds() -> np.ndarray:
    kind = np.full(256, 9, np.uint8)
    kind[ord("A"):ord("Z") + 1] = UPPER
    kind[ord("a"):ord("z") + 1] = LOWER
    kind[ord("0"):ord("9") + 1] = DIGIT
    kind[list(SYMBOLS)] = SYMBOL
    kind[list(b".,;:?")] = SENTENCE
    kind[list(b" \t\r\x0b\x0c")] = SPACE
    kind[ord("\n")] = NEWLINE
    kind[0x80:0xC0] = CONTINUED
    kind[0xC0:] = WIDE
    return kind


KIND = _kinds()
N_KINDS = 10


def text_bytes(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8; null texts are empty."""
    return [t.as_py() or b"" for t in column.cast(pa.binary())]


def kind_counts(text: bytes) -> np.ndarray:
    """How many bytes of each kind a text has."""
    if len(text) < 1 << 20:
        return np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=N_KINDS)
    return sum(kind_counts(text[at:at + (1 << 19)]) for at in range(0, len(text), 1 << 19))
