"""Column-level helpers built only from native Spark expressions."""

from panelkit.functions.numbers import (
    clamp_unit,
    floor_mod,
    parse_finite_double,
    parse_whole_int,
    safe_div,
)
from panelkit.functions.text import (
    blank_to_null,
    clean_text,
    concept_key,
    is_blank,
    slug,
    strip_ws,
)

__all__ = [
    "blank_to_null",
    "clamp_unit",
    "clean_text",
    "concept_key",
    "floor_mod",
    "is_blank",
    "parse_finite_double",
    "parse_whole_int",
    "safe_div",
    "slug",
    "strip_ws",
]
