"""Expressions over ``name=value`` records separated by ``;`` (the shop access log)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import _col


def field_value(line, name: str) -> Column:
    """The value of field ``name`` (text up to the next ``;``), null when absent."""
    text = _col(line)
    pattern = f"(^|;){name}=([^;]*)"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 2))


def has_field(line, name: str, value: str) -> Column:
    """True when one of the ``;``-separated fields is exactly ``name=value``."""
    return F.coalesce(_col(line).rlike(f"(^|;){name}={value}(;|$)"), F.lit(False))


def event_time(line, name: str = "time") -> Column:
    """The ``YYYY-MM-DDTHH:MM:SS`` field read as a UTC timestamp, whatever the session zone."""
    raw = field_value(line, name)
    return F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
