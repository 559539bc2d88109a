"""Column expressions shared by batch and streaming jobs."""
from tidewater.functions.text import (
    bracket_record,
    decode_utf8,
    is_valid_utf8,
    pair_line,
    utf16_length,
)
from tidewater.functions.time import floor_time
from tidewater.functions.tokens import split_tokens

__all__ = [
    "bracket_record",
    "decode_utf8",
    "floor_time",
    "is_valid_utf8",
    "pair_line",
    "split_tokens",
    "utf16_length",
]
