"""Decoding stored byte values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import _col, utf8_text


def big_endian_long(value) -> Column:
    """An 8-byte big-endian signed integer; null for any other length."""
    v = _col(value)
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def cell_text(qualifier, value, counter_qualifier: str = "counter") -> Column:
    """Show a cell value: the counter qualifier as a decimal long, anything else as UTF-8 text."""
    return F.when(_col(qualifier) == counter_qualifier, big_endian_long(value).cast("string")) \
        .otherwise(utf8_text(value))
