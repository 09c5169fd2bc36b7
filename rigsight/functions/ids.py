"""Reading identifiers that arrive as free text.

Sensor lists are hand-edited CSV: ids come padded with blanks, with leading zeros,
with a ``.0`` fraction, or as words such as ``n/a``. An id reads as a number when,
after trimming surrounding white space, it is digits, optionally after a sign and
before a decimal fraction, which is dropped. Anything else reads as NULL, and so does a
number beyond the target type's range. Leading zeros do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional sign and decimal fraction, optionally surrounded by white space.
ID_TEXT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def id_digits(text: Column | str) -> Column:
    """The sign and integer digits of an id written as text; empty when it is not a number."""
    return F.regexp_extract(F.col(text) if isinstance(text, str) else text, ID_TEXT_PATTERN, 1)


def read_int_id(text: Column | str) -> Column:
    """An id text read as an ``int``, NULL when it is not a number or out of range."""
    return id_digits(text).try_cast("int")


def read_bigint_id(text: Column | str) -> Column:
    """An id text read as a ``bigint``, NULL when it is not a number or out of range."""
    return id_digits(text).try_cast("bigint")
