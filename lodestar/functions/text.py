"""Text, token and number expressions that run inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary) -> Column:
    """Decode bytes as UTF-8, replacing every invalid sequence by U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def split_dropping_trailing(text, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty tokens; inner ones stay.

    ``'a,,1,,'`` gives ``['a', '', '1']``; a text made only of separators, or the empty
    text, gives no tokens.
    """
    t = _col(text)
    quoted = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    trimmed = F.rtrim(t, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(t, rf"({quoted})+\z", "")
    return F.when(t.isNull(), F.lit(None)).when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, quoted))


def nonempty_tokens(text, sep: str = " ") -> Column:
    """Split on a single-character separator and drop every empty token."""
    quoted = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return F.filter(F.split(_col(text), quoted), lambda t: t != "")


def is_int32(token) -> Column:
    """An optional sign and ASCII digits whose value fits in 32 signed bits; no spaces."""
    t = _col(token)
    return F.coalesce(t.rlike(INT32_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def int32_or_null(token) -> Column:
    t = _col(token)
    return F.when(is_int32(t), t.try_cast("int"))


def first_field(text, sep: str = ",") -> Column:
    """The text before the first separator (the whole text if there is none)."""
    return F.substring_index(_col(text), sep, 1)


def contains_any(text, needles: Sequence[str]) -> Column:
    """True when the text contains any of the needles as a substring."""
    t = _col(text)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | t.contains(needle)
    return cond


def count_occurrences(text, word: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``word`` in ``text``."""
    t = _col(text)
    return ((F.length(t) - F.length(F.replace(t, F.lit(word), F.lit("")))) / len(word)).cast("bigint")


def int_bucket(token, threshold: int = 500, above: str = "above_500",
               at_most: str = "at_most_500", other: str = "not_integer") -> Column:
    """Label a token as an integer above the threshold, at most it, or not an integer."""
    value = int32_or_null(token)
    return F.when(value.isNull(), F.lit(other)).when(value > threshold, F.lit(above)).otherwise(F.lit(at_most))


def is_number(text) -> Column:
    """A plain decimal number: sign, digits, optional fraction and exponent."""
    return F.coalesce(_col(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), F.lit(False))


def composite_key(*cols, sep: str = "::") -> Column:
    """Join several columns into one key text."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def clamp_negative(array) -> Column:
    """Replace negative numbers in an array by zero."""
    return F.transform(_col(array), lambda x: F.when(x < 0, F.lit(0)).otherwise(x))
