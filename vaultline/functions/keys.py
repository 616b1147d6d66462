"""Hash keys of the Data Vault."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part, and the separator between parts.
_NULL_PART = "\\N"
_SEPARATOR = "|"


def _part(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    # Escape the escape character and the separator so that parts cannot run together.
    text = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(_SEPARATOR), F.lit("\\" + _SEPARATOR))
    return F.coalesce(text, F.lit(_NULL_PART))


def key_text(*cols: Column | str) -> Column:
    """The canonical text a hash key is computed from: parts joined by ``|``."""
    return F.concat_ws(_SEPARATOR, *[_part(c) for c in cols])


def hash_key(*cols: Column | str) -> Column:
    """Signed 64-bit key of an ordered list of columns.

    The first 16 hex digits of the MD5 of ``key_text`` read as a two's-complement
    64-bit integer.  It depends only on the parts and their order, treats NULL as
    a value of its own, runs inside whole-stage code generation, and is
    reproducible in any engine that has MD5 (the reports' SQL checks use it).
    """
    digest = F.md5(key_text(*cols))
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("long")
