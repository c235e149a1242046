"""Column expressions shared by the operators: JSON inspection and time parsing."""

from tickflow.functions.json import (
    as_object, is_number, json_type, numeric_entries, parse,
)
from tickflow.functions.time import (
    format_fx_time, format_tick_time, parse_fx_time, parse_tick_time, utc_date,
)

__all__ = [
    "as_object", "is_number", "json_type", "numeric_entries", "parse",
    "format_fx_time", "format_tick_time", "parse_fx_time", "parse_tick_time", "utc_date",
]
