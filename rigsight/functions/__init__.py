"""Column expressions: log-line parsing and reading ids written as text."""

from rigsight.functions.ids import read_bigint_id, read_int_id
from rigsight.functions.parsing import (
    EXTRA_TIME_FORMATS,
    STANDARD_TIME,
    add_date_parts,
    day_of,
    event_date,
    extract_log_tokens,
    keep_valid_events,
    parse_event_time,
    parse_sensor_log,
)

__all__ = [
    "EXTRA_TIME_FORMATS",
    "STANDARD_TIME",
    "add_date_parts",
    "day_of",
    "event_date",
    "extract_log_tokens",
    "keep_valid_events",
    "parse_event_time",
    "parse_sensor_log",
    "read_bigint_id",
    "read_int_id",
]
