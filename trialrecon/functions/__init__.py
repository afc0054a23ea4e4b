"""Scalar column expressions (all built-in Spark functions)."""
from trialrecon.functions.numeric import nan_to_null, progress_percent, round_half_even
from trialrecon.functions.text import (
    TITLE_SEPARATOR,
    WHITESPACE,
    WHITESPACE_CLASS,
    first_number,
    normalize_header,
    partition_label,
    strip_prefix,
    strip_ws,
    whole_number_text,
)

__all__ = [
    "TITLE_SEPARATOR",
    "WHITESPACE",
    "WHITESPACE_CLASS",
    "first_number",
    "nan_to_null",
    "normalize_header",
    "partition_label",
    "progress_percent",
    "round_half_even",
    "strip_prefix",
    "strip_ws",
    "whole_number_text",
]
