"""Substring search with the semantics of SQL ``LIKE '%text%'`` in a
case-insensitive-for-ASCII engine: A-Z match a-z, other letters match only
themselves ('É' is not 'é'), '%' and '_' in the text stay wildcards and a
backslash is literal."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(c, _UPPER, _LOWER)


def contains_like(c: Column, text: str) -> Column:
    """True when ``text``, as a LIKE pattern, occurs anywhere in ``c``."""
    pattern = "%" + text.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\") + "%"
    return ascii_lower(c).like(pattern)
