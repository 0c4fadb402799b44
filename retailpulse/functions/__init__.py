"""Scalar Column expressions shared by batch and streaming jobs."""

from retailpulse.functions.numbers import (int_text, num_text, pct_change, ratio,
                                           round2_fraction, parse_quantity, parse_percent)
from retailpulse.functions.text import (TOKEN_PATTERN, clean_key, strip_ws, cut, absolute_url,
                                        tokens, html_escape, strip_tags, decode_entities)
from retailpulse.functions.times import (epoch_to_wall, comment_time, ntz_lit, text_day,
                                         day_text, folder_stamp, parse_wall, parse_day)

__all__ = [
    "int_text", "num_text", "pct_change", "ratio", "round2_fraction", "parse_quantity",
    "parse_percent", "TOKEN_PATTERN", "clean_key", "strip_ws", "cut", "absolute_url", "tokens",
    "html_escape", "strip_tags", "decode_entities", "epoch_to_wall", "comment_time", "ntz_lit",
    "text_day", "day_text", "folder_stamp", "parse_wall", "parse_day",
]
