"""Byte-level byte-pair encoding and decoding of whole documents by reducing a tree.

Encodings form a monoid: the ids of two neighbouring texts can be joined to exactly the ids of the
text they make. So a long document is halved until every leaf is short, Spark encodes the leaves in
parallel as rows of their own, and neighbours are joined up the tree.

A join encodes a window around the cut afresh. The window grows until it has a token in common with
the left side before the cut and one with the right side after it. From then on no other token can
change, for two reasons:

* A list of tokens is the encoding of its text if every two neighbours are the encoding of the bytes
  they hold, because merges that would cross a token's edge would cross it for the two alone as well.
  All neighbours in the joined list stand side by side in one of the three encodings.
* Where the split pattern cuts a text depends on the characters around the cut. A window or half can
  differ from the whole text only in the GUARD_BYTES next to its own edges, where no common token is
  accepted.

The vocabulary is a file of ranks: one token in base64 and its rank per line.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.arrow_text import expand_ranges
from caremap.llm.packed import bucket_count

#: How texts are split before merging: contractions, letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern looks at no more than three characters, of up to four bytes, to place a cut.
GUARD_BYTES = 16
LEAF_CHARS = 32_768
#: Rows encoded at a time and tokens decoded at a time, which bounds what is in memory.
BATCH_ROWS, BATCH_TOKENS = 500, 1 << 20

Encoded = tuple[str, np.ndarray]


class ByteVocabulary:
    """Ranks of a vocabulary file, for encoding and decoding."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, one after the other, a bounded number of tokens at a time."""
        parts = (ids[k : k + BATCH_TOKENS] for k in range(0, len(ids), BATCH_TOKENS))
        return b"".join(self.data[expand_ranges(self.starts[part], self.lengths[part])].tobytes() for part in parts)

    def spans(self, ids: np.ndarray, start: int = 0) -> np.ndarray:
        """Where every token starts and ends, as one number each; the first starts at `start`."""
        ends = start + np.cumsum(self.lengths[ids])
        return (ends - self.lengths[ids]) << 32 | ends


@cache
def _vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def join_encodings(vocabulary: ByteVocabulary, left: Encoded, right: Encoded) -> Encoded:
    """The encoding of two neighbouring texts as one, given the encoding of each."""
    (a, a_ids), (b, b_ids) = left, right
    width = 4 * GUARD_BYTES
    while width < max(len(a), len(b)):
        tail, head = a[-width:], b[:width]
        cut, end = len(tail.encode()), len((tail + head).encode())
        window = vocabulary.encode(tail + head)
        spans = vocabulary.spans(window)
        # Every token has a byte at least, so these reach beyond the window's edges.
        before, after = a_ids[-cut:], b_ids[: end - cut]
        left_spans = vocabulary.spans(before, cut - int(vocabulary.lengths[before].sum()))
        right_spans = vocabulary.spans(after, cut)
        inside = (spans >> 32 >= GUARD_BYTES) & (spans & 0xFFFFFFFF <= end - GUARD_BYTES)
        low = np.flatnonzero(inside & (spans & 0xFFFFFFFF <= cut - GUARD_BYTES) & np.isin(spans, left_spans))
        high = np.flatnonzero(inside & (spans >> 32 >= cut + GUARD_BYTES) & np.isin(spans, right_spans))
        if len(low) and len(high):
            first, last = low[-1], high[0]
            kept = len(a_ids) - len(before) + int(np.flatnonzero(left_spans == spans[first])[0])
            skipped = int(np.flatnonzero(right_spans == spans[last])[0]) + 1
            return a + b, np.concatenate([a_ids[:kept], window[first : last + 1], b_ids[skipped:]])
        width *= 2
    return a + b, vocabulary.encode(a + b)


def reduce_tree(vocabulary: ByteVocabulary, leaves: list[Encoded]) -> Encoded:
    """Join the two halves of the leaves, each reduced in the same way."""
    if len(leaves) == 1:
        return leaves[0]
    half = (len(leaves) + 1) // 2
    return join_encodings(vocabulary, reduce_tree(vocabulary, leaves[:half]), reduce_tree(vocabulary, leaves[half:]))


def _id_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint32), *rows]).view(np.int32)))


def encode_documents(documents: DataFrame, ranks: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every document: doc_id, ids array<int>. ranks is the path of the vocabulary file.

    A null or empty text has no ids. Rows that repeat stay repeated. Other columns are dropped.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                yield batch.append_column("ids", _id_lists([vocabulary.encode(t.as_py()) for t in batch["text"]]))

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            yield batch.select(["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, value in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                text = value.as_py()
                n_leaves = 1 << (-(-len(text) // leaf_chars) - 1).bit_length()
                size = -(-len(text) // n_leaves)
                leaves = [text[k : k + size] for k in range(0, len(text), size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(leaves), pa.int64()), pa.array([key.as_py()] * len(leaves), pa.int64()),
                     pa.array(range(len(leaves)), pa.int32()), pa.array(leaves, pa.string())], ["doc_id", "text_key", "leaf", "text"])

    def join(table: pa.Table) -> pa.Table:
        leaves: dict[int, Encoded] = {}
        copies = 0
        for leaf, text, ids in zip(table["leaf"], table["text"], table["ids"]):
            copies += leaf.as_py() == 0
            if leaf.as_py() not in leaves:
                leaves[leaf.as_py()] = text.as_py(), ids.values.to_numpy().view(np.uint32)
        _, ids = reduce_tree(_vocabulary(ranks), [leaves[k] for k in sorted(leaves)])
        return pa.table({"doc_id": table["doc_id"].slice(0, 1).take([0] * copies), "ids": _id_lists([ids] * copies)})

    is_long, schema = F.length("text") > leaf_chars, "doc_id long, ids array<int>"
    leaves = (
        rows.where(is_long).withColumn("text_key", F.xxhash64("text"))
        .mapInArrow(cut, "doc_id long, text_key long, leaf int, text string")
        .repartition(bucket_count(documents.sparkSession), "doc_id", "text_key", "leaf")
        .mapInArrow(encode, "doc_id long, text_key long, leaf int, text string, ids array<int>"))
    return rows.where(~is_long).mapInArrow(encode_short, schema).unionByName(
        leaves.groupBy("doc_id", "text_key").applyInArrow(join, schema))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes of every row of ids, beside them: doc_id, ids, data. Null ids have no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                data = [vocabulary.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch["ids"]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, data binary")


def encoding_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests: of the ids as little-endian unsigned
    32-bit integers, and of the bytes they decode to."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            lists = [row.values.to_numpy() for row in batch["ids"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(map(len, lists), pa.int64()),
                "ids_sha256": [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in lists],
                "decoded_sha256": [hashlib.sha256(vocabulary.decode(ids)).hexdigest() for ids in lists]})

    return encode_documents(documents, ranks).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of the folder with the multilingual byte vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
