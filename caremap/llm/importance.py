"""Draw the documents that resemble a target collection, by importance resampling.

Features of a text are its runs of one to three words. They are hashed to a fixed number of buckets,
whose shares in the target and in all documents give each bucket a gain: the logarithm of how much
more frequent it is in the target. A document weighs the sum of its features' gains. With one Gumbel
random number added to each weight, the highest scores are a sample without replacement in which
documents are drawn in proportion to their weights.

A task interns the features of a batch in an open-addressed table made of NumPy arrays. A feature's
xxhash64 key says where to look and its words are compared before a slot is shared, so different
features never mix. Each slot holds the bucket and the number of occurrences; every occurrence
remembers its slot and fetches its gain from there.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from caremap.llm.arrow_text import run_sums, utf8
from caremap.llm.packed import bucket_count
from caremap.llm.word_numbers import WordNumbers, xxhash64
from caremap.session import scratch_path

N_BUCKETS, MAX_RUN, MIN_WORDS, SHARE_PERCENT, SEED = 10_000, 3, 20, 5, 42

#: Words interned at a time, and words remembered between batches.
BLOCK_WORDS, MEMO_WORDS = 1 << 17, 200_000

#: A-Z become a-z; all ASCII characters but letters and digits separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _shift_tables(n_bytes: int) -> np.ndarray:
    """For 0, 1, ... appended bytes, what each of the four bytes of a CRC-32 adds to the new one."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(n_bytes):
        tables.append(tables[-1] >> 8 ^ step[tables[-1] & 255])
    return np.concatenate(tables).ravel()


#: Words of up to this many bytes, the space before them included, are appended to checksums by table.
_TABLE_BYTES = 63
_SHIFTS = _shift_tables(_TABLE_BYTES)


class Checksums:
    """CRC-32 of phrases, from those of the words they are made of."""

    def __init__(self, words: list[bytes]):
        self.tails = [b" " + w for w in words]
        self.alone = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words))
        self.spaced = np.fromiter(map(zlib.crc32, self.tails), dtype=np.uint32, count=len(words))
        self.lengths = np.fromiter(map(len, self.tails), dtype=np.int32, count=len(words))

    def extend(self, crc: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The checksums once a space and a word follow."""
        length = self.lengths[word]
        table, out = np.minimum(length, _TABLE_BYTES) * 1024, self.spaced[word]
        for k in range(4):
            out ^= _SHIFTS[table + (256 * k + (crc >> 8 * k & 255)).astype(np.int32)]
        for k in np.flatnonzero(length > _TABLE_BYTES).tolist():
            out[k] = zlib.crc32(self.tails[word[k]], int(crc[k]))
        return out


def intern(features: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give equal features one slot each: the occurrence that holds each slot, or -1, and every one's slot.

    A slot is free or compared in full before it is taken; the next ones follow if it is another's.
    """
    size = 1 << (2 * len(features) + 1).bit_length()
    holders = np.full(size, -1, dtype=np.int32)
    slots, left = (keys & np.uint64(size - 1)).astype(np.int32), np.arange(len(features), dtype=np.int32)
    at = slots
    while len(left):
        free = holders[at] < 0
        holders[at[free]] = left[free]
        other = features[holders[at]] != features[left]
        left = left[other]
        at = (at[other] + 1) & (size - 1)
        slots[left] = at
    return holders, slots


def feature_slots(memo: WordNumbers, words: np.ndarray, bounds: np.ndarray, n_buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Features of a batch, a block of words and one length of runs at a time.

    words holds the numbers of all rows' words and bounds where each row starts and the last ends.
    Yields the word that each occurrence starts at, its slot, and the slots' buckets and counts.
    """
    checksums = Checksums(memo.words)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    for first in range(0, len(words), BLOCK_WORDS):
        starts = np.arange(first, min(first + BLOCK_WORDS, len(words)))
        # A word's number is its slot. A longer run is known by the slot of what precedes its last word.
        slots, crcs = words[starts], checksums.alone
        yield starts, slots, crcs % n_buckets, np.bincount(slots, minlength=len(crcs))
        for length in range(2, MAX_RUN + 1):
            long_enough = room[starts] >= length
            starts, slots = starts[long_enough], slots[long_enough]
            last = words[starts + length - 1]
            features = slots.astype(np.uint64) << np.uint64(32) | last.astype(np.uint64)
            holders, new_slots = intern(features, xxhash64(features))
            used = np.flatnonzero(holders >= 0)
            held = holders[used]
            extended = np.zeros(len(holders), dtype=np.uint32)
            extended[used] = checksums.extend(crcs[slots[held]], last[held])
            slots, crcs = new_slots, extended
            yield starts, slots, crcs % n_buckets, np.bincount(slots, minlength=len(crcs))


def _read_batch(memo: WordNumbers, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, rows = utf8(texts)
    found = [memo.read(data[a:b].tobytes()) for a, b in zip(rows, rows[1:])]
    return np.concatenate([np.zeros(0, dtype=np.int32), *found]), np.cumsum([0, *map(len, found)])


def count_buckets(texts: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all texts (column text) each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total = WordNumbers(_WORD_BYTES), np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            memo = memo if len(memo) < MEMO_WORDS else WordNumbers(_WORD_BYTES)
            for _, _, buckets, counts in feature_slots(memo, *_read_batch(memo, batch["text"]), n_buckets):
                total += np.bincount(buckets, weights=counts, minlength=n_buckets).astype(np.int64)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled, pa.int32()), "n": total[filled]})

    out = np.zeros(n_buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the source."""
    s_total, t_total = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * s_total / ((s + 1) * t_total))) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Every document's doc_id, n_words, n_features and weight, the sum of its features' gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordNumbers(_WORD_BYTES)
        for batch in batches:
            memo = memo if len(memo) < MEMO_WORDS else WordNumbers(_WORD_BYTES)
            words, bounds = _read_batch(memo, batch["text"])
            gained = np.zeros(len(words), dtype=np.int64)
            for starts, slots, buckets, _ in feature_slots(memo, words, bounds, len(gains)):
                gained[starts] += gains[buckets][slots]
            n_words = np.diff(bounds)
            n_features = sum(np.maximum(0, n_words - k) for k in range(MAX_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n_features), pa.array(run_sums(gained, bounds))],
                ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def rank_highest(rows: DataFrame, share_percent: int) -> DataFrame:
    """rows with a rank from 1 for the given share of the eligible ones with the highest scores.

    rows holds doc_id, score and eligible; ties go to the smaller doc_id. Rows are dealt by score into
    ranges, stored, and numbered inside each range, so no task sees them all.
    """
    spark, order = rows.sparkSession, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    # Ranges are found by reading the rows once more, so what they cost is paid before.
    path = scratch_path(spark, "scores")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    path = scratch_path(spark, "score-ranges")
    rows.repartitionByRange(bucket_count(spark), *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.schema(StructType([*rows.schema, StructField("part", IntegerType())])).parquet(path)
    # One row for each range.
    sizes = stored.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    before = sizes.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
        F.floor(F.sum("n_eligible").over(Window.partitionBy()) * share_percent / 100).alias("n_drawn"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return stored.join(F.broadcast(before), "part").withColumn("place", place).select(
        *rows.columns, F.when(F.col("place") <= F.col("n_drawn"), F.col("place")).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_features, weight, score, and rank if it is drawn.

    documents holds doc_id and text, target text. A null or empty text has no features and weighs 0.
    share_percent of the documents with min_words or more are drawn. The random part of a score
    depends on the seed and the doc_id alone, so runs agree; a null doc_id counts as empty text. Rows
    that repeat stay repeated and take a rank each. Other columns are dropped.
    """
    gains = bucket_gains(count_buckets(documents), count_buckets(target))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = -F.log(-F.log((number.cast("double") + 0.5) / float(1 << 32)))
    scored = weigh_documents(documents, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(gumbel * 1000)).alias("score"), (F.col("n_words") >= min_words).alias("eligible"))
    return rank_highest(scored, share_percent).drop("eligible")


def resample_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents of the folder that resemble its benchmark texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
