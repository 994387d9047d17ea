"""Text helpers: column-name cleaning, loose key-value fragments, flags and
decimal rendering of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a stored column name may not contain; each becomes one "_".
NAME_REPLACED_CHARS = " ;{}(),\n\t="
BYTE_ORDER_MARK = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_name(name: str) -> str:
    """Drops a leading byte-order mark and replaces each forbidden character
    with ``_``; case and accents are kept."""
    if name.startswith(BYTE_ORDER_MARK):
        name = name[len(BYTE_ORDER_MARK):]
    return "".join("_" if ch in NAME_REPLACED_CHARS else ch for ch in name)


def dedupe_names(names: list[str]) -> list[str]:
    """Suffixes a repeated name with ``_2``, ``_3``, ... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out


def sanitize_name_col(name: Column | str) -> Column:
    """Column form of :func:`sanitize_name`."""
    c = F.regexp_replace(_col(name), "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(c, r"[ ;{}(),\n\t=]", "_")


def clean_flag(text: Column | str) -> Column:
    """A flag written with stray commas or ``]`` as a boolean."""
    return F.trim(F.translate(_col(text), ",]", "")).try_cast("boolean")


def to_int_strict(text: Column) -> Column:
    """Text to int: plain integers, or whole-valued decimals such as ``2.0``."""
    d = text.try_cast("double")
    return F.coalesce(text.try_cast("int"),
                      F.when((d == F.floor(d)) & (F.abs(d) < 2147483648.0), d.cast("int")))


def strip_space(text: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def plain_decimal(x: Column) -> Column:
    """A double as decimal text with at least one fractional digit and no exponent
    (``2.5E7`` becomes ``25000000.0``); NaN and infinities by name."""
    s = x.cast("string")
    sign, whole, fraction, power = (F.regexp_extract(s, r"^(-?)(\d)\.(\d*?)0*E(-?\d+)$", i) for i in range(1, 5))
    power = F.coalesce(power.try_cast("int"), F.lit(0))
    rest = F.substring(fraction, power + 1, F.length(fraction))
    large = F.concat(sign, whole, F.rpad(F.substring(fraction, F.lit(1), power), power, "0"), F.lit("."),
                     F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, fraction)
    return F.when(s.contains("E"), F.when(power < 0, small).otherwise(large)).otherwise(s)
