"""Column expressions that clean identifiers, territory codes and numbers.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's ASCII whitespace: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators and space.
ASCII_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F ]"
# A plain dot-decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; null stays null."""
    return F.regexp_replace(
        _col(c), rf"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters without ever cutting."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def normalize_department(c: Column | str) -> Column:
    """Department code on 2 characters: trim, left-pad with '0', keep 2.

    '9' gives '09', '066' gives '06', '971' gives '97', '' gives '00'.
    """
    return F.lpad(trim_ascii(c), 2, "0")


def parse_decimal(c: Column | str) -> Column:
    """The double value of trimmed text that is a plain dot-decimal number.

    Anything else ('12,5', 'n/a', '', '1d', 'NaN') gives null.
    """
    t = trim_ascii(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """The bigint value of a plain decimal number that is whole, else null."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def truncated_number(c: Column | str) -> Column:
    """The bigint part of a plain decimal number, else null."""
    return parse_decimal(c).try_cast("bigint")


def commune_number(c: Column | str) -> Column:
    """Municipality number within its department, as 3-character text.

    '5', '5.0' and '005' give '005'; '12.5', 'n/a' and '' give null.
    """
    return pad_code(whole_number(c).cast("string"), 3)


def municipality_code(department: Column | str, commune: Column | str) -> Column:
    """Department followed by municipality number; null when either is null."""
    return F.concat(_col(department), _col(commune))
