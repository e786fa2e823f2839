"""Helpers for parsing, normalizing and matching string columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlake.functions.columns import ColumnOrName, as_column


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, ignoring surrounding spaces. Invalid input returns null.

    The cast throws internally on invalid input, so the regex guard avoids that cost for the many
    empty guest user IDs.
    """
    text = as_column(text)
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def is_blank(text: ColumnOrName) -> Column:
    return ~as_column(text).rlike(r"\S")


def is_missing(text: ColumnOrName) -> Column:
    """Return true for null or empty strings."""
    text = as_column(text)
    return text.isNull() | (text == "")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse consecutive spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def matches_glob(path: ColumnOrName, *patterns: str) -> Column:
    """Return true where the full path matches any glob pattern. `*` does not match `/`."""
    regexes = ("[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns)
    return as_column(path).rlike(rf"\A(?:{'|'.join(regexes)})\z")
