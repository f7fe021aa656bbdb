"""JSON that keeps its numerals as they were written: parsing ``-55.50`` as a number would give ``-55.5``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string, or a numeral outside of strings.
STRING_OR_NUMERAL = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
# Marks numerals that became strings; these private-use characters have no other meaning in JSON texts.
MARK = "\ue000"


def _wrapped(text: Column, before: str, after: str) -> Column:
    """Put texts around every numeral.  Raw control characters cannot occur in valid JSON, so they serve as brackets."""
    bracketed = F.regexp_replace(text, STRING_OR_NUMERAL, "$1\x01$2\x02")
    bracketed = F.replace(bracketed, F.lit("\x01\x02"), F.lit(""))
    return F.replace(F.replace(bracketed, F.lit("\x01"), F.lit(before)), F.lit("\x02"), F.lit(after))


def parse_as_text(text: Column) -> Column:
    """A JSON text as a variant in which every number is a string of its numeral; NULL for invalid JSON."""
    return F.when(F.try_parse_json(text).isNotNull(), F.try_parse_json(_wrapped(text, '"', '"')))


def canonical_json(text: Column) -> Column:
    """Compact JSON with keys sorted at every level and numerals as written; NULL for invalid JSON."""
    marked = F.to_json(F.try_parse_json(_wrapped(text, f'"{MARK}', f'{MARK}"')))
    plain = F.replace(F.replace(marked, F.lit(f'"{MARK}'), F.lit("")), F.lit(f'{MARK}"'), F.lit(""))
    return F.when(F.try_parse_json(text).isNotNull(), plain)
