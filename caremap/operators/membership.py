"""Leaving out rows early that a later join would drop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits that stand for ids: 8 MB, whatever the number of ids.
N_BITS = 1 << 26


def possible_members(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """The rows whose key is in the only column of ``ids``, and few others.

    An inner join on the key gives the same with these rows as with all of them, but has less to
    shuffle. Each id sets one bit of a table that every task gets; with more ids, more other rows pass.
    Reads ``ids`` at once.
    """
    return split_members(rows, key, ids)[0]


def split_members(rows: DataFrame, key: Column, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``possible_members`` and all other rows, whose key is certainly not in ``ids``."""
    bit = F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(N_BITS))
    found = (ids.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("set")).toArrow())
    words = np.zeros(N_BITS // 64, dtype=np.int64)
    words[found["at"].to_numpy()] = found["set"].to_numpy()
    while len(words) > max(1, found.num_rows):  # few ids need few bits
        words = words[:len(words) // 2] | words[len(words) // 2:]
    table = rows.sparkSession.createDataFrame(pa.table({"_words": pa.array([words], pa.list_(pa.int64()))}))
    wanted = F.pmod(F.xxhash64(key), F.lit(64 * len(words)))
    word = F.get("_words", F.floor(wanted / 64).cast("int"))
    is_set = F.getbit(word, (wanted % 64).cast("int")) == 1
    return rows.join(F.broadcast(table), is_set, "left_semi"), rows.join(F.broadcast(table), is_set, "left_anti")
