"""Text normalisation of the event column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three membership events the warehouse accepts, in their canonical spelling.
VALID_EVENTS = ("create", "add", "leave")

# Leading or trailing runs of Unicode white space (tabs, CR, no-break space, ...).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def normalize(c: Column | str) -> Column:
    """Strip surrounding white space and lower-case."""
    return F.lower(strip_unicode(c))


def restrict(c: Column | str, allowed=VALID_EVENTS) -> Column:
    """Keep the value when it is one of ``allowed``, else NULL; the row stays."""
    c = _col(c)
    return F.when(c.isin(*allowed), c)


def clean_event(c: Column | str = "event", allowed=VALID_EVENTS) -> Column:
    """Cleaned event: stripped, lower-cased, and NULL unless it is a valid event.

    Look-alike letters from other scripts and full-width forms stay different
    from the Latin word, so they become NULL.  One regular-expression pass
    strips and matches at once, which keeps generated code small.
    """
    words = "|".join(allowed)
    kept = F.regexp_extract(F.lower(_col(c)), rf"(?U)^\s*({words})\s*$", 1)
    return F.nullif(kept, F.lit(""))
