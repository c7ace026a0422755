"""Column expressions shared by the catalogue jobs (all JVM-side built-ins)."""

from reelhouse.functions.scalars import (
    is_marker_or_null,
    log_weighted_score,
    nullify_markers,
    parse_double,
    parse_int,
    round_half_up_exact,
    split_tokens,
    split_with_default,
    text_length,
)

__all__ = [
    "is_marker_or_null",
    "log_weighted_score",
    "nullify_markers",
    "parse_double",
    "parse_int",
    "round_half_up_exact",
    "split_tokens",
    "split_with_default",
    "text_length",
]
