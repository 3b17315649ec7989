"""Accent folding of free-text labels as native Spark expressions.

Folding means: Unicode compatibility decomposition (NFKD), removal of every
character that is not ASCII, whitespace runs collapsed to one space, trimmed
and lower-cased; a null gives ''. Spark has no normalisation function, so the
decomposition is precomputed per character from ``unicodedata``: characters
folding to one ASCII character go through ``translate``; the few that fold
to several (ligatures, fractions, ellipsis) go through a map lookup that is
only evaluated on rows still holding non-ASCII text.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap.functions.codes import ASCII_SPACE_CLASS

NON_ASCII = r"[^\x00-\x7F]"


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """(from, to, multi): single-character folds and multi-character folds."""
    src, dst, multi = [], [], {}
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(src), "".join(dst), multi


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=1)
def multi_map_sql() -> str:
    """SQL map literal of the multi-character folds: one expression parsed
    by Spark instead of a Python call per key and value."""
    _, _, multi = fold_tables()
    return "map(" + ", ".join(f"{_sql_string(k)}, {_sql_string(v)}"
                              for k, v in multi.items()) + ")"


def fold_text(c: Column | str) -> Column:
    """Fold a label as described in the module docstring."""
    c = F.col(c) if isinstance(c, str) else c
    src, dst, multi = fold_tables()
    single = F.translate(F.coalesce(c, F.lit("")), src, dst)
    lookup = F.expr(multi_map_sql())
    chars = F.regexp_extract_all(single, F.lit("(?s)."), 0)
    expanded = F.array_join(
        F.transform(chars, lambda ch: F.coalesce(F.try_element_at(lookup, ch), ch)), "")
    # A row holds a multi-character fold iff deleting those characters
    # shortens it; translate is a per-character hash lookup, far cheaper than
    # a regex class of several hundred members.
    has_multi = F.length(F.translate(single, "".join(multi), "")) < F.length(single)
    decomposed = F.when(has_multi, expanded).otherwise(single)
    ascii_only = F.regexp_replace(decomposed, NON_ASCII, "")
    collapsed = F.regexp_replace(ascii_only, f"{ASCII_SPACE_CLASS}+", " ")
    return F.lower(F.trim(collapsed))

