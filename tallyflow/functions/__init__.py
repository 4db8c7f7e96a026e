"""Column expressions shared by the operators."""

from tallyflow.functions.text import (
    body_is_valid,
    decode_body,
    file_lines,
    split_tokens,
)
from tallyflow.functions.time import (
    interval_end,
    seconds_of,
    window_ends,
)

__all__ = [
    "body_is_valid",
    "decode_body",
    "file_lines",
    "interval_end",
    "seconds_of",
    "split_tokens",
    "window_ends",
]
