"""Projection, filtering, de-duplication and join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.functions.codes import pad_code
from caremap.functions.patterns import contains_like
from caremap.operators.membership import split_members


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ValueError when a needed column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing column(s): {', '.join(missing)}")


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order."""
    return df.select(*[c for c in columns if c in df.columns])


def distinct_rows(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The wanted columns of every distinct row of text columns.

    Rows are compared on all columns, of which the others are packed into one
    text with their lengths in front: that is less to shuffle, and rows that
    differ anywhere still differ.
    """
    others = [c for c in df.columns if c not in wanted]
    lengths = F.concat_ws(",", *[F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in others])
    packed = F.concat(lengths, F.lit(":"), *[F.coalesce(c, F.lit("")) for c in others])
    return select_present(df.withColumn("_others", packed), [*wanted, "_others"]).distinct().drop("_others")


def distinct_rows_by_hash(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """As ``distinct_rows``, with less to shuffle where few rows repeat.

    Only rows whose hash occurs more than once are compared; the others stay
    where they are. Reads ``df`` at once.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    repeated = df.groupBy(row.alias("_row")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row")
    compared, single = split_members(df, row, repeated)
    return distinct_rows(compared, wanted).unionByName(select_present(single, wanted))


def filter_region(df: DataFrame, column: str = "departement",
                  codes: Sequence[str] = R.REGION_CODES) -> DataFrame:
    """Rows whose (already normalised) department is in ``codes``."""
    return df.where(F.col(column).isin(list(codes)))


def is_set(value: object) -> bool:
    """A filter argument is active unless it is None or ''."""
    return value is not None and value != ""


def filter_equal(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Equality filter that is skipped for None or ''."""
    return df.where(F.col(column) == F.lit(value)) if is_set(value) else df


def filter_department(df: DataFrame, value: str | None,
                      column: str = "departement") -> DataFrame:
    """Department filter; the argument is left-padded to 2 (never cut)."""
    if not is_set(value):
        return df
    wanted = str(value).rjust(2, "0")
    return df.where(F.col(column) == F.lit(wanted))


def filter_like(df: DataFrame, column: str, text: str | None) -> DataFrame:
    """Substring filter with LIKE wildcards and ASCII-only case folding."""
    return df.where(contains_like(F.col(column), text)) if is_set(text) else df


def filter_geolocated(df: DataFrame, wanted: bool | None) -> DataFrame:
    """True: both coordinates set; False: either missing; None: all rows."""
    if wanted is None:
        return df
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return df.where(both if wanted else ~both)


def padded_ids(ids: DataFrame, column: str = "nofinesset") -> DataFrame:
    """Distinct requested ids, left-padded to 9 characters (never cut)."""
    return ids.select(pad_code(F.col(column), 9).alias("nofinesset")).where(
        F.col("nofinesset").isNotNull()).distinct()
