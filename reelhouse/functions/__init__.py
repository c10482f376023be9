"""Column expressions: identifier rules, list parsing and text keys."""

from reelhouse.functions.ids import (
    epoch_micros,
    is_digit_key,
    lenient_int,
    release_year,
    strip_prefix,
    trim_space,
    utc_day,
    utc_hour,
    whole_int,
)
from reelhouse.functions.lists import LIST_CODE_FIELDS, list_array, list_elements

__all__ = [
    "LIST_CODE_FIELDS",
    "epoch_micros",
    "is_digit_key",
    "lenient_int",
    "list_array",
    "list_elements",
    "release_year",
    "strip_prefix",
    "trim_space",
    "utc_day",
    "utc_hour",
    "whole_int",
]
