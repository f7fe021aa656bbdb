"""Text cleaning as Column expressions.

Spark's ``trim`` removes only the space character; raw records carry tabs,
no-break spaces and other Unicode white space, so stripping uses ``btrim``
with an explicit set of white-space characters (native, no regular
expression per value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at either end of a text: the ASCII
# controls \t \n \v \f \r, the separators \x1c-\x1f, space, next-line,
# no-break space, the ogham space mark, the spaces U+2000-U+200A, the line and
# paragraph separators, the narrow no-break space, the medium mathematical
# space and the ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Stripped text, with NULL read as the empty string."""
    return F.coalesce(strip_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after stripping."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, NULL when it is empty."""
    s = strip_ws(c)
    return F.when(s != F.lit(""), s)


def slug(c: Column | str, empty: str = "metric", sep: str = "_") -> Column:
    """Lower-case; each run outside [a-z0-9] becomes ``sep``; outer ``sep`` trimmed."""
    s = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", sep)
    s = F.regexp_replace(s, f"^{sep}+|{sep}+$", "")
    if empty is None:
        return s
    return F.when(F.coalesce(s, F.lit("")) == F.lit(""), F.lit(empty)).otherwise(s)


def concept_key(c: Column | str) -> Column:
    """Key under which source axes are matched: trimmed, lower-case, '-' separated."""
    return slug(strip_ws(c), empty=None, sep="-")
