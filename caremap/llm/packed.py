"""Deal large numbers of small integers out to buckets as packed arrays.

Hundreds of millions of (key, value) pairs cost little as bytes of numpy arrays: one row for each
bucket and batch replaces one row for each pair. A bucket holds a share of all keys, so buckets stay
the same size if their number follows the size of the data, as the session's number of shuffle
partitions does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket of every 64-bit hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def deal(buckets: np.ndarray, n_buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that occurs: bucket, and each column's values there as bytes."""
    order = np.argsort(buckets.astype(np.uint16) if n_buckets <= 1 << 16 else buckets, kind="stable")
    bounds = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    filled = np.flatnonzero(np.diff(bounds))
    packed = [
        pa.array([part[bounds[b] : bounds[b + 1]].tobytes() for b in filled], type=pa.binary())
        for part in (values[order] for values in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(filled, type=pa.int32()), *packed], ["bucket", *columns])


def unpack(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """All values of a packed column, row after row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts
