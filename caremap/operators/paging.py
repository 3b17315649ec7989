"""Stable pages of a filtered table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap import rules as R


def check_page(limit: int, offset: int, max_limit: int = R.MAX_PAGE_SIZE) -> None:
    """Reject a page size outside 1..max_limit or a negative offset."""
    for name, v in (("limit", limit), ("offset", offset)):
        if not isinstance(v, int) or isinstance(v, bool):
            raise ValueError(f"{name} must be an integer, got {v!r}")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be in 1..{max_limit}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be >= 0, got {offset}")


def page(df: DataFrame, leading: Sequence[str], limit: int = R.DEFAULT_PAGE_SIZE,
         offset: int = 0) -> DataFrame:
    """Rows ordered by ``leading`` then every other column ascending, nulls
    first, so the order is total: pages are disjoint and repeatable. Plans as
    one bounded top-(offset + limit) per partition, never a full sort."""
    check_page(limit, offset)
    rest = [c for c in df.columns if c not in leading]
    keys = [F.asc_nulls_first(c) for c in list(leading) + rest]
    ordered = df.orderBy(*keys)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)
