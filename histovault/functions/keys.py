"""Natural-key text, surrogate keys and attribute hashes.

A surrogate key is the MD5 of a canonical text of the natural key, so every
hub, link and satellite derives the same key independently, without a lookup.
The canonical text escapes the separator and marks nulls explicitly so that
``(a, null)`` and ``(null, a)`` give different keys.  Timestamps are written
with microseconds and decimals in plain notation, so the text does not depend
on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Part separator and null marker of the canonical key text.
SEPARATOR = "|"
NULL_MARK = "\\N"


def _as_text(col: Column, dtype: DataType | None) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))


def key_text(*parts: Column | str, types: dict[str, DataType] | None = None) -> Column:
    """Canonical text of one or more key parts.

    A single text part is returned unchanged (the natural key as written).
    Several parts are escaped, null-marked and joined with ``|``.
    ``types`` maps column names to their types so timestamps are formatted
    with microseconds.
    """
    types = types or {}
    cols = []
    for p in parts:
        dtype = types.get(p) if isinstance(p, str) else None
        c = F.col(p) if isinstance(p, str) else p
        cols.append(_as_text(c, dtype))
    if len(cols) == 1:
        return cols[0]
    return F.concat_ws(SEPARATOR, *[F.coalesce(_escape(c), F.lit(NULL_MARK)) for c in cols])


def attribute_hash(*cols: Column | str, types: dict[str, DataType] | None = None) -> Column:
    """Change-detection hash of satellite attributes; nulls are marked, never skipped."""
    types = types or {}
    parts = []
    for p in cols:
        dtype = types.get(p) if isinstance(p, str) else None
        c = F.col(p) if isinstance(p, str) else p
        parts.append(F.coalesce(_escape(_as_text(c, dtype)), F.lit(NULL_MARK)))
    return F.md5(F.concat_ws(SEPARATOR, *parts))
