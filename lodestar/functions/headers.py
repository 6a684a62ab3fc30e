"""Event header maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import _col


def add_static_header(headers, key: str, value) -> Column:
    """Add ``key -> value`` unless the map already holds ``key``; a null map becomes ``{key: value}``."""
    h = _col(headers)
    entry = F.create_map(F.lit(key), _col(value) if not isinstance(value, Column) else value)
    return (F.when(h.isNull(), entry)
            .when(F.map_contains_key(h, key), h)
            .otherwise(F.map_concat(h, entry)))
