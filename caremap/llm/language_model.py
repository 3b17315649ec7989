"""Score texts by prediction by partial matching, beside a word-count baseline.

The model is a trie of byte contexts up to ORDER bytes long, with how often each byte followed. A
byte is predicted by the longest context. If it never followed there, the model pays for an escape,
as likely as a new byte after that context has been, and asks the next shorter context, which leaves
out the bytes that the longer one has ruled out. The score of a text is the log10 probability of all
its bytes and its end.

Counts come from every training text and are added up in buckets. Contexts that end in the same
SHARED + 1 bytes share a bucket, so it knows all that followed its two longest orders. The shorter
ones are summed from all buckets; their number is bounded by the alphabet, not by the texts. Each
bucket predicts the bytes that any text asks it for, seen in training or not.

The baseline multiplies smoothed word frequencies. Frequent words and predictions are looked up in
bounded tables that every task holds, all others in their buckets, so each gets its exact value
whatever the size of the vocabulary and the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.arrow_text import blocks, mix, run_sums, utf8, word_hashes
from caremap.llm.packed import add_up, bucket_count, bucket_of, deal, unpack
from caremap.session import scratch_path

ORDER, START, END = 4, 0xFE, 0xFF  # neither byte occurs in UTF-8
#: Longest contexts that are counted for all buckets together.
SHARED = 2
#: Most predictions and words that every task holds.
MAX_NODES, MAX_HEAD_WORDS = 1 << 20, 1 << 19
#: Marks what follows a context in a text that is scored only.
UNLEARNED = np.uint64(1 << 8 * (ORDER + 1))
#: The end of a text counts as a word of its own.
END_WORD = np.uint64(0x656E64)
WORDS, BYTES = 0, 1


def framed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's bytes after ORDER start marks and before an end mark, and where each begins."""
    n, frame = len(bounds) - 1, ORDER + 1
    out = np.full(len(data) + n * frame, START, dtype=np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(n) * frame, np.diff(bounds)) + ORDER] = data
    starts = bounds + np.arange(n + 1) * frame
    out[starts[1:] - 1] = END
    return out, starts


def byte_contexts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end mark, the ORDER bytes before it and itself as one number; row bounds."""
    marked, starts = framed(data, bounds)
    keys = np.zeros(len(marked), dtype=np.uint64)
    for back in range(ORDER + 1):
        keys[back:] |= marked[: len(marked) - back].astype(np.uint64) << np.uint64(8 * back)
    return keys[marked != START], starts - np.arange(len(starts)) * ORDER


def last_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * n) - 1)


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is, and whether it is there at all."""
    if not len(ordered):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


class Level:
    """How often each byte followed each context of one length."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.contexts, self.row, self.followers = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
        self.totals = self.sums(counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the keys' values for each context."""
        return np.bincount(self.row, values, minlength=len(self.contexts)).astype(np.float64)


def levels(keys: np.ndarray, counts: np.ndarray, longest: int, shortest: int = 0) -> list[Level]:
    """Levels from the longest context to the shortest."""
    out = []
    for order in range(longest, shortest - 1, -1):
        keys, counts = add_up(last_bytes(keys, order + 1), counts)
        out.append(Level(keys, counts))
    return out


class Trie:
    """Predictions of a trie, given how often each byte followed each context of ORDER bytes.

    If the counts are those of one bucket, shorter holds the levels of SHARED bytes and fewer.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, shorter: list[Level] | None = None):
        self.levels = levels(keys, counts, ORDER, SHARED + 1 if shorter else 0) + (shorter or [])

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each key's last byte after the others."""
        out, left, longer = np.zeros(len(keys)), np.arange(len(keys)), None
        for order, level in zip(range(ORDER, -1, -1), self.levels):
            if not len(level.keys):
                continue
            asked = last_bytes(keys[left], order + 1)
            context, seen = find(level.contexts, asked >> np.uint64(8))
            total, distinct = level.totals[context] * seen, level.followers[context] * seen
            if longer:  # what followed the longer context is ruled out here
                ruled_out = longer.sums(level.counts[np.searchsorted(level.keys, last_bytes(longer.keys, order + 1))])
                context, seen = find(longer.contexts, last_bytes(keys[left], order + 2) >> np.uint64(8))
                total, distinct = total - ruled_out[context] * seen, distinct - longer.followers[context] * seen
            at, found = find(level.keys, asked)
            some = total > 0
            out[left[some]] += np.log10(np.where(found, level.counts[at], distinct)[some] / (total + distinct)[some])
            left, longer = left[~found], level
        out[left] -= np.log10(max(1, 256 - len(self.levels[-1].keys)))
        return out


class Table:
    """Values by key, in an open-addressed table at most half full; slots hold key + 1, or 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 1)
        self.slots, self.values = np.zeros(1 << self.bits, dtype=np.uint64), np.zeros(1 << self.bits)
        left, at = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[at] == 0
            self.slots[at[free]] = keys[left[free]] + np.uint64(1)  # the last of several keeps the slot
            placed = self.slots[at] == keys[left] + np.uint64(1)
            self.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of every key, 0 if it is not held, and whether it is."""
        out, found = np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
        left, at = np.arange(len(keys)), self._slot(keys)
        while len(left):
            held = self.slots[at]
            hit = held == keys[left] + np.uint64(1)
            out[left[hit]], found[left[hit]] = self.values[at[hit]], True
            on = ~hit & (held != 0)
            left, at = left[on], (at[on] + 1) & (len(self.slots) - 1)
        return out, found


_tables: dict[str, Table] = {}


def _table(name: str, keys: np.ndarray, values: np.ndarray) -> Table:
    """The table of that name, built once by each worker; an earlier one is let go."""
    if name not in _tables:
        _tables.clear()
        _tables[name] = Table(keys, values)
    return _tables[name]


def _bucket(keys: np.ndarray, n_buckets: int, family: int) -> np.ndarray:
    """Words are dealt by hash, bytes by the end of their context."""
    return bucket_of(mix(keys if family == WORDS else last_bytes(keys >> np.uint64(8), SHARED + 1)), n_buckets)


def _counts(keys: list[np.ndarray], n_buckets: int, family: int) -> pa.RecordBatch:
    """Distinct keys of several arrays with their counts, dealt into buckets."""
    parts = [np.unique(k, return_counts=True) for k in keys]
    distinct, counts = add_up(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
    rows = deal(_bucket(distinct, n_buckets, family), n_buckets, keys=distinct, counts=counts.astype(np.int64))
    return rows.append_column("family", pa.array([family] * len(rows), type=pa.int32()))


COUNTS = "bucket int, keys binary, counts binary, family int"


def _merge(table: pa.Table) -> pa.Table:
    keys, counts = add_up(unpack(table["keys"], np.uint64), unpack(table["counts"], np.int64))
    return pa.table({"bucket": table["bucket"][:1], "keys": [keys.tobytes()], "counts": [counts.tobytes()], "family": table["family"][:1]})


def gather_counts(documents: DataFrame, training: Column) -> DataFrame:
    """Counts of all words and byte contexts: bucket, family, and packed keys and counts, stored.

    Words are those of the training texts. Contexts of other texts are counted apart, as UNLEARNED.
    """
    spark = documents.sparkSession
    n_buckets = bucket_count(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = utf8(batch["text"])
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            words, contexts = [np.full(learned.sum(), END_WORD)], []
            for a, b in blocks(rows):
                part, bounds = data[rows[a] : rows[b]], rows[a : b + 1] - rows[a]
                hashes, ends = word_hashes(part, bounds)
                words.append(hashes[np.repeat(learned[a:b], np.diff(ends))])
                keys, spans = byte_contexts(part, bounds)
                contexts.append(np.sort(keys | np.repeat(np.where(learned[a:b], np.uint64(0), UNLEARNED), np.diff(spans))))
                if len(contexts) >= 8:
                    yield _counts(contexts, n_buckets, BYTES)
                    contexts = []
            yield _counts(words, n_buckets, WORDS)
            if contexts:
                yield _counts(contexts, n_buckets, BYTES)

    path = scratch_path(spark, "corpus-counts")
    texts = documents.select("text", F.coalesce(training, F.lit(False)).alias("learned"))
    texts.mapInArrow(count, COUNTS).groupBy("bucket", "family").applyInArrow(_merge, COUNTS).write.parquet(path)
    return spark.read.schema(COUNTS).parquet(path)


def _learned(keys: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one bucket without what was not learned, which comes last."""
    keys, counts = np.frombuffer(keys, dtype=np.uint64), np.frombuffer(counts, dtype=np.int64)
    n = np.searchsorted(keys, UNLEARNED)
    return keys[:n], counts[:n]


def shared_contexts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What followed each context of SHARED bytes in all buckets, and how often."""
    n_buckets = bucket_count(counts.sparkSession)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, found = _learned(row["keys"], row["counts"])
                keys, found = add_up(last_bytes(keys, SHARED + 1), found)
                rows = deal(bucket_of(mix(keys), n_buckets), n_buckets, keys=keys, counts=found)
                yield rows.append_column("family", pa.array([BYTES] * len(rows), type=pa.int32()))

    rows = counts.where(F.col("family") == BYTES).mapInArrow(shorten, COUNTS).groupBy("bucket").applyInArrow(_merge, COUNTS).collect()
    return add_up(np.frombuffer(b"".join(r["keys"] for r in rows), dtype=np.uint64), np.frombuffer(b"".join(r["counts"] for r in rows), dtype=np.int64))


def predict(counts: DataFrame) -> DataFrame:
    """The counts with packed values, stored: a word's log10(count + 1), a byte's log10 probability.

    Bytes count here as often as any text holds them after their context.
    """
    spark, schema = counts.sparkSession, COUNTS + ", values binary"
    shared = spark.sparkContext.broadcast(shared_contexts(counts))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = levels(*shared.value, SHARED)
        for batch in batches:
            for row in batch.to_pylist():
                keys, found = np.frombuffer(row["keys"], dtype=np.uint64), np.frombuffer(row["counts"], dtype=np.int64)
                if row["family"] == WORDS:
                    values = np.log10(found + 1.0)
                else:
                    keys, found = add_up(last_bytes(keys, ORDER + 1), found)
                    values = Trie(*_learned(row["keys"], row["counts"]), shorter).log10(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["bucket"]], type=pa.int32()), pa.array([keys.tobytes()]), pa.array([found.tobytes()]),
                     pa.array([row["family"]], type=pa.int32()), pa.array([values.tobytes()])], ["bucket", "keys", "counts", "family", "values"])

    path = scratch_path(spark, "corpus-values")
    counts.mapInArrow(value, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """At most `most` keys with the highest counts, in order, and their values; number and sum of all counts."""
    levels = np.unique(np.round(1.25 ** np.arange(150)).astype(np.int64))  # from 1 to over 10^14

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = unpack(batch["counts"], np.int64)
            at = np.bincount(np.searchsorted(levels, found, side="right") - 1, minlength=len(levels))
            yield pa.RecordBatch.from_pydict({"level": range(len(levels)), "n": at, "total": [int(found.sum())] + [0] * (len(levels) - 1)})

    rows = counts.mapInArrow(tally, "level long, n long, total long").groupBy("level").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    n = np.zeros(len(levels) + 1, dtype=np.int64)
    for r in rows:
        n[r.level] = r.n
    above = np.cumsum(n[::-1])[::-1]
    least = int(np.append(levels, np.iinfo(np.int64).max)[np.flatnonzero(above <= most)[0]])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = unpack(batch["keys"], np.uint64), unpack(batch["values"], np.float64)
            kept = unpack(batch["counts"], np.int64) >= least
            yield pa.RecordBatch.from_pydict({"keys": [keys[kept].tobytes()], "values": [values[kept].tobytes()]})

    chosen = counts.mapInArrow(choose, "keys binary, values binary").collect()
    keys = np.frombuffer(b"".join(r["keys"] for r in chosen), dtype=np.uint64)
    values = np.frombuffer(b"".join(r["values"] for r in chosen), dtype=np.float64)
    order = np.argsort(keys)
    return keys[order], values[order], int(n.sum()), sum(r.total for r in rows)


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where training holds and score all rows.

    Columns: doc_id, n_tokens, n_known (words seen in training), train_tokens, base_score (word
    baseline) and score (the trie's log10 probability). A null text counts as empty: only its end is
    scored. Other columns are dropped; repeated rows are scored alike, each by itself.
    """
    spark = documents.sparkSession
    n_buckets = bucket_count(spark)
    model = predict(gather_counts(documents, training))
    of = lambda family: model.where(F.col("family") == family)
    words, word_values, n_distinct, n_train = most_frequent(of(WORDS), MAX_HEAD_WORDS)
    nodes, node_values, _, _ = most_frequent(of(BYTES), MAX_NODES)
    smooth = np.log10(float(n_train + n_distinct + 1))
    path = scratch_path(spark, "scored-texts")
    shared = spark.sparkContext.broadcast((words, word_values, nodes, node_values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, word_values, *nodes = shared.value
        table, row_id = _table(path, *nodes), TaskContext.get().partitionId() << 40
        for batch in batches:
            data, rows = utf8(batch["text"])
            for a, b in blocks(rows):
                part, bounds = data[rows[a] : rows[b]], rows[a : b + 1] - rows[a]
                hashes, ends = word_hashes(part, bounds)
                hashes = np.insert(hashes, ends[1:], END_WORD)
                ends = ends + np.arange(len(ends))
                at, head = find(words, hashes)
                values = np.where(head, word_values[at] if len(words) else 0.0, 0.0)
                keys, spans = byte_contexts(part, bounds)
                predicted, held = table.look_up(keys)
                ids = row_id + np.arange(b - a)
                row_id += b - a
                yield _rows(
                    doc_id=batch["doc_id"][a:b], row_id=ids, n_tokens=np.diff(ends), n_known=run_sums(head.astype(np.int64), ends),
                    base_score=run_sums(values, ends) - np.diff(ends) * smooth, score=run_sums(predicted, spans))
                for family, asked, found, bounds in ((WORDS, hashes, head, ends), (BYTES, keys, held, spans)):
                    rare = np.flatnonzero(~found)
                    owner = ids[np.searchsorted(bounds, rare, side="right") - 1]
                    packed = deal(_bucket(asked[rare], n_buckets, family), n_buckets, asked=asked[rare], asked_by=owner)
                    yield _rows(family=[family] * len(packed), **{name: packed[name] for name in packed.schema.names})

    documents.select("doc_id", "text").mapInArrow(score, SCORED).write.parquet(path)
    scored = spark.read.schema(SCORED).parquet(path)

    def look_up(held: pa.Table, wanted: pa.Table) -> pa.Table:
        asked, rows = unpack(wanted["asked"], np.uint64), unpack(wanted["asked_by"], np.int64)
        at, known = find(unpack(held["keys"], np.uint64), asked)
        rows, values = rows[known], unpack(held["values"], np.float64)[at[known]]
        distinct, row = np.unique(rows, return_inverse=True)
        sums = np.bincount(row, values, minlength=len(distinct)).astype(np.float64)  # integers if empty
        n_known, nothing = np.bincount(row, minlength=len(distinct)), np.zeros(len(distinct))
        if len(wanted) and wanted["family"][0].as_py() == BYTES:
            return pa.table({"row_id": distinct, "n_known": nothing.astype(np.int64), "base_score": nothing, "score": sums})
        return pa.table({"row_id": distinct, "n_known": n_known, "base_score": sums, "score": nothing})

    rare = model.groupBy("bucket", "family").cogroup(scored.where("bucket is not null").groupBy("bucket", "family")).applyInArrow(
        look_up, "row_id long, n_known long, base_score double, score double")
    texts = scored.where("bucket is null").select("doc_id", "row_id", "n_tokens", "n_known", "base_score", "score")
    nothing = {"doc_id": "long", "n_tokens": "long"}
    return (
        texts.unionByName(rare.withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()}))
        .groupBy("row_id")
        .agg(*[F.max(c).alias(c) for c in nothing], *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])
        .select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score"))


#: Rows of texts, and rows of packed rare words or bytes with the texts they occur in.
SCORED = ("doc_id long, row_id long, n_tokens long, n_known long, base_score double, score double, "
          "bucket int, family int, asked binary, asked_by binary")
_SCORED_TYPES = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32(), "binary": pa.binary()}


def _rows(**columns) -> pa.RecordBatch:
    """Rows in the form of SCORED, with nulls in the columns not given."""
    n = len(next(iter(columns.values())))
    fields = [field.split() for field in SCORED.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], type=_SCORED_TYPES[kind]) if name in columns else pa.nulls(n, _SCORED_TYPES[kind]) for name, kind in fields],
        [name for name, _ in fields])


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the folder, learning from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
