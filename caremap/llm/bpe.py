"""Byte-pair encoding and decoding of whole documents by tree concatenation.

A document longer than `leaf_chars` is halved until every piece is short enough. Spark encodes
the pieces in parallel, as rows of their own, and joins them again in pairs up the tree. At each
join a window around the cut is encoded afresh and grows until it shares a token with the left
side before the cut and one with the right side after it. Byte-pair encodings are local, so from
a shared token on both encodings are the same and the joined ids equal those of the whole text.

The vocabulary is any file of the `tokenizers` library. Vocabularies that drop white space encode
words one by one, which are remembered; others encode whole pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF_CHARS = 16_384
#: Rows encoded or decoded at a time, so that ids of few texts are in memory at once.
BATCH_ROWS = 500
#: Words remembered by each worker, and the longest of them.
MEMO_WORDS, MEMO_CHARS = 150_000, 40
#: Characters around a cut in which a special token or an apostrophe form may have been torn.
GUARD_CHARS = 16


class _Memo(dict):
    """Words and their ids; a new word is encoded, and kept while there is room."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.encode(word))
        if len(self) < MEMO_WORDS and len(word) <= MEMO_CHARS:
            self[word] = ids
        return ids


class TextEncoder:
    """A vocabulary file's encoder with a memory for words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.memos: list[_Memo] = []
        self.words = self._word_memo(settings)
        # Without a decoder the library joins the tokens' names with spaces.
        self.names = None if settings["decoder"] else [
            self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def _word_memo(self, settings: dict) -> _Memo | None:
        """For lower-casing vocabularies that drop white space, encode word by word."""
        steps = (settings["normalizer"] or {}).get("normalizers", [])
        splits = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            return None
        if splits[0]["behavior"] != "Removed" or not splits[0]["invert"] or splits[1]["add_prefix_space"]:
            return None
        import regex

        pieces = regex.compile(splits[0]["pattern"]["Regex"]).findall
        as_bytes = self.tokenizer.pre_tokenizer[1].pre_tokenize_str
        model = self.tokenizer.model
        memo = _Memo(lambda piece: [
            token.id for part, _ in ([(piece, 0)] if piece.isascii() else as_bytes(piece)) for token in model.tokenize(part)])

        def encode(word: str) -> tuple[int, ...]:
            if not word:
                return ()
            lower = word.lower()
            if lower.isascii():
                if lower.isalpha():
                    return memo[lower]
                if lower[-1] in ".,;:!?" and lower[:-1].isalpha():
                    return memo[lower[:-1]] + memo[lower[-1]]
            # From space up to U+024F every character is composed already, has a lower case of its
            # own and is white space to both regular-expression libraries or to none.
            if max(word) > "\u024f" or min(word) < " " or any(mark in word for mark in self.special):
                return tuple(self.whole(word))
            return tuple(chain.from_iterable(map(memo.__getitem__, pieces(lower))))

        self.memos = [memo, _Memo(encode)]
        return self.memos[1]

    def forget(self) -> None:
        """Free the memory for words: workers outlive their tasks and serve other stages."""
        for memo in self.memos:
            memo.clear()

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Id, start and end of every token."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, *span) for i, span in zip(found.ids, found.offsets)]

    def encode(self, text: str) -> list[int]:
        if self.words is None:
            return self.whole(text)
        return list(chain.from_iterable(map(self.words.__getitem__, text.replace("\n", " ").split(" "))))

    def decode(self, ids: list[int]) -> str:
        if self.names:
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@cache
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def join_encodings(encoder: TextEncoder, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
    """The ids of left + right, given the ids of both."""
    if not left or not right:
        return left_ids or right_ids
    width = 4 * GUARD_CHARS
    while width < max(len(left), len(right)):
        tail, head = left[-width:], right[:width]
        cut = len(tail)
        window = encoder.spans(tail + head)
        where = {token: k for k, token in enumerate(window)}
        before, after = encoder.spans(tail), [(i, s + cut, e + cut) for i, s, e in encoder.spans(head)]
        start = next(
            ((where[t], len(before) - k) for k, t in reversed(list(enumerate(before)))
             if t[2] <= cut - GUARD_CHARS and t in where and [x[0] for x in before[k:]] == left_ids[len(left_ids) - len(before) + k :]),
            None)
        stop = next(
            ((where[t], k) for k, t in enumerate(after)
             if t[1] >= cut + GUARD_CHARS and t in where and [x[0] for x in after[: k + 1]] == right_ids[: k + 1]),
            None)
        if start and stop:
            return left_ids[: len(left_ids) - start[1]] + [x[0] for x in window[start[0] : stop[0]]] + right_ids[stop[1] :]
        width *= 2
    return encoder.whole(left + right)


def join_pieces(encoder: TextEncoder, pieces: list[tuple[str, list[int]]]) -> list[int]:
    """Join neighbouring pieces in pairs until one is left."""
    while len(pieces) > 1:
        pairs = [
            (a + b, join_encodings(encoder, a, i, b, j))
            for (a, i), (b, j) in zip(pieces[::2], pieces[1::2])]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0][1] if pieces else []


def encode_documents(documents: DataFrame, vocabulary: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every document: doc_id, ids array<int>.

    A null or empty text has no ids. Rows that repeat stay repeated. Other columns are dropped.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                ids = pa.array([encoder.encode(t.as_py()) for t in batch["text"]], type=pa.list_(pa.int32()))
                yield batch.append_column("ids", ids)
        encoder.forget()

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            yield batch.select(["doc_id", "ids"])

    short = rows.where(size <= leaf_chars).mapInArrow(encode_short, "doc_id long, ids array<int>")

    halvings = F.ceil(F.log2(size / leaf_chars)).cast("int")
    leaf = F.ceil(size / F.pow(F.lit(2), halvings)).cast("int")
    pieces = (
        rows.where(size > leaf_chars)
        .withColumn("text_key", F.xxhash64("text"))
        .withColumn("leaf", leaf)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), (F.ceil(size / F.col("leaf")) - 1).cast("int"))))
        .select("doc_id", "text_key", "piece", F.substring("text", F.col("piece") * F.col("leaf") + 1, F.col("leaf")).alias("text"))
        .repartition("doc_id", "piece")
        .mapInArrow(encode, "doc_id long, text_key long, piece int, text string, ids array<int>"))

    def join(table: pa.Table) -> pa.Table:
        found: dict[int, tuple[str, list[int]]] = {}
        copies = 0
        for row in table.to_pylist():
            copies += row["piece"] == 0
            found[row["piece"]] = row["text"], row["ids"]
        ids = join_pieces(_encoder(vocabulary), [found[k] for k in sorted(found)])
        return pa.table({"doc_id": [table["doc_id"][0].as_py()] * copies, "ids": pa.array([ids] * copies, type=pa.list_(pa.int32()))})

    return short.unionByName(pieces.groupBy("doc_id", "text_key").applyInArrow(join, "doc_id long, ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Text of every row of ids, beside them: doc_id, ids, text. Null ids decode to an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                texts = [encoder.decode(x or []) for x in batch["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, type=pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the text they decode to."""
    return decode_documents(encode_documents(documents, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of the folder with the word vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
