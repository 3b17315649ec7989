"""Find words that occur together more often than their own frequencies explain.

Phrases are counted level by level. Words are the first level's symbols; two neighbouring symbols make
a pair, and the frequent pairs are ranked again as the symbols of the next level, where two pairs that
overlap in a word make a phrase of three. A phrase can be frequent only if its parts are, so the
others are left out before counting.

Within a task, neighbours are counted by direct address. The most frequent symbols are numbered by
rank, and two ranks are the row and column of a cell in a square tile. Tiles that many occurrences
fall into are counted as dense arrays; the cells of the others are sorted, and so are neighbours
outside the ranked symbols, which their keys stand for. Spark adds up the tasks' counts.

Symbols outside a level's frequent ones are recognised by a table of bits of fixed size. It may let
some rare ones through, which costs time but never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap.llm.arrow_text import utf8
from caremap.llm.key_filter import KeyFilter
from caremap.llm.word_numbers import BREAK, WordNumbers, xxhash64
from caremap.session import scratch_path

MIN_COUNT, TOP_PHRASES = 10, 2_000
#: Shares into which a language's phrases are dealt for ranking.
N_SHARES = 64
#: A phrase is dropped if a longer one accounts for this share of its occurrences.
COVERED_PERCENT = 50

#: Symbols ranked, and rows and columns of a tile.
N_RANKED, TILE = 1 << 18, 1 << 10
#: Neighbours counted at a time, words looked up at a time, and words that a worker remembers.
BLOCK_PAIRS, BLOCK_WORDS, MEMO_WORDS = 1 << 21, 1 << 18, 200_000
#: Spark's seed for xxhash64.
_SEED = 42

#: A-Z become a-z, space and tab separate words, and phrases end at punctuation and line ends.
_PIECE_BYTES = bytes(
    255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass(frozen=True)
class Symbols:
    """What every task knows of a level: keys by rank, the ranks in order of key, and a filter of all frequent keys."""

    ranked: np.ndarray
    order: np.ndarray
    frequent: KeyFilter

    @classmethod
    def collect(cls, frequent: DataFrame) -> "Symbols":
        """From the frequent symbols' key and n. At most N_RANKED keys are collected, and a filter."""
        ranked = frequent.orderBy(F.desc("n"), "key").limit(N_RANKED).select("key").toArrow()["key"].to_numpy().astype(np.uint64)
        return cls(ranked, np.argsort(ranked), KeyFilter.collect(frequent))

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of every key, or -1."""
        if not len(self.order):
            return np.full(len(keys), -1)
        at = self.order[np.minimum(np.searchsorted(self.ranked, keys, sorter=self.order), len(self.order) - 1)]
        return np.where(self.ranked[at] == keys, at, -1)


def count_cells(cells: np.ndarray, n_ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and count of every (row, column) pair of ranks; cells holds row * n_ranks + column."""
    rows, columns = np.divmod(cells, n_ranks)
    side = -(-n_ranks // TILE)
    tiles = rows // TILE * side + columns // TILE
    places = rows % TILE * TILE + columns % TILE
    found = []
    crowded = np.flatnonzero(np.bincount(tiles) > TILE * TILE // 8)
    for tile in crowded:
        inside = tiles == tile
        dense = np.bincount(places[inside], minlength=TILE * TILE)
        held = np.flatnonzero(dense)
        found.append((held + tile * TILE * TILE, dense[held]))
    sparse = ~np.isin(tiles, crowded)
    found.append(np.unique(tiles[sparse] * TILE * TILE + places[sparse], return_counts=True))
    place, counts = (np.concatenate(part) for part in zip(*found))
    tile, place = np.divmod(place, TILE * TILE)
    return tile // side * TILE + place // TILE, tile % side * TILE + place % TILE, counts


class NeighbourCounter:
    """Counts neighbouring symbols, a bounded number of them at a time."""

    def __init__(self, symbols: Symbols):
        self.symbols, self.cells, self.size = symbols, [], 0

    def add(self, keys: np.ndarray, ranks: np.ndarray, usable: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take a sequence of symbols. Neighbours count if both are usable."""
        first = np.flatnonzero(usable[:-1] & usable[1:])
        left, right = ranks[first], ranks[first + 1]
        ranked = (left >= 0) & (right >= 0)
        self.cells.append(left[ranked].astype(np.int64) * len(self.symbols.ranked) + right[ranked])
        self.size += len(self.cells[-1])
        other = first[~ranked]
        if len(other):
            yield _counts(keys[other], keys[other + 1], np.ones(len(other), dtype=np.int64))
        if self.size >= BLOCK_PAIRS:
            yield self.flush()

    def flush(self) -> pa.RecordBatch:
        rows, columns, counts = count_cells(np.concatenate([np.zeros(0, np.int64), *self.cells]), max(1, len(self.symbols.ranked)))
        self.cells, self.size = [], 0
        return _counts(self.symbols.ranked[rows], self.symbols.ranked[columns], counts)


def _counts(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"left": left.view(np.int64), "right": right.view(np.int64), "n": n})


class Reader:
    """Reads batches of lang and text, one language at a time."""

    def __init__(self):
        self.memos: dict[str, WordNumbers] = {}

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple[str, WordNumbers, np.ndarray]]:
        """For every language its words and the numbers of the texts' words, with breaks between texts."""
        if sum(map(len, self.memos.values())) > MEMO_WORDS:
            self.memos.clear()
        data, rows = utf8(batch["text"])
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in set(langs.tolist()):
            memo = self.memos.setdefault(lang, WordNumbers(_PIECE_BYTES))
            found = [np.zeros(1, dtype=np.int32)]
            for row in np.flatnonzero(langs == lang):
                found += [memo.read(data[rows[row] : rows[row + 1]].tobytes()), found[0]]
            yield lang, memo, np.concatenate(found)


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """The keys of a language's words, as Spark's xxhash64(lang, word) gives them."""
    seed = xxhash.xxh64_intdigest(lang.encode(), _SEED)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], dtype=np.uint64)


def count_words(documents: DataFrame) -> DataFrame:
    """Occurrences of every word: lang, word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            for lang, memo, numbers in reader.read(batch):
                counts = np.bincount(numbers, minlength=1)
                counts[0] = 0
                held = np.flatnonzero(counts)
                words = [memo.words[k].decode() for k in held.tolist()]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(held), pa.string()), "word": pa.array(words, pa.string()), "n": counts[held]})

    return documents.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def pair_symbols(keys: np.ndarray, usable: np.ndarray, pairs: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word but the last the pair it begins: key, rank, and whether it may be frequent."""
    first = np.flatnonzero(usable[:-1] & usable[1:])
    found = xxhash64(keys[first + 1], xxhash64(keys[first], _SEED))
    frequent = pairs.frequent.may_hold(found)
    first, found = first[frequent], found[frequent]
    symbols, ranks, held = np.zeros(len(keys) - 1, dtype=np.uint64), np.full(len(keys) - 1, -1), np.zeros(len(keys) - 1, dtype=bool)
    symbols[first], ranks[first], held[first] = found, pairs.ranks(found), True
    return symbols, ranks, held


def count_neighbours(documents: DataFrame, words: Symbols, pairs: Symbols | None = None) -> DataFrame:
    """Occurrences of neighbouring words, or of overlapping pairs if those are given: left, right, n.

    left and right are keys. Neighbours with a rare part may be missing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counter = Reader(), NeighbourCounter(pairs or words)
        for batch in batches:
            for lang, memo, numbers in reader.read(batch):
                keys = word_keys(lang, memo.words)
                usable, ranks = words.frequent.may_hold(keys), words.ranks(keys)
                usable[memo[BREAK]] = False
                # Blocks overlap by the words that a phrase has beyond its first.
                for at in range(0, len(numbers), BLOCK_WORDS):
                    if pairs is None:
                        block = numbers[at : at + BLOCK_WORDS + 1]
                        yield from counter.add(keys[block], ranks[block], usable[block])
                    else:
                        block = numbers[at : at + BLOCK_WORDS + 2]
                        yield from counter.add(*pair_symbols(keys[block], usable[block], pairs))
        yield counter.flush()

    return documents.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _cut_score(a: str, left: str, right: str) -> Column:
    """A million times a * a / (left * right), rounded down, in decimal arithmetic that cannot overflow."""
    whole = lambda c: f"cast({c} as decimal(13,0))"
    return F.expr(f"1000000 * ({whole(a)} * {whole(a)}) div ({whole(left)} * {whole(right)})")


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The strongest phrases of two and three words of every language: lang, rank, phrase, a, l, r, n, score.

    documents holds lang and text; a null lang counts as und, a null or empty text has no words. a is
    the number of times a phrase occurs, l and r those of its two parts at the weakest cut, n that of
    all words of the language. Phrases that a longer one covers are left out. Ties go to the more
    frequent phrase, then by its bytes. Other columns are ignored.
    """
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = _stored(count_words(rows), "word-counts")
    words = counted.where(F.col("n") >= min_count).select(F.xxhash64("lang", "word").alias("key"), "lang", "word", "n")
    word_symbols = Symbols.collect(words)

    frequent = count_neighbours(rows, word_symbols).where(F.col("n") >= min_count)
    first, last = (words.select(F.col("key").alias(side), F.col("lang"), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n")) for side in ("left", "right"))
    pairs = _stored(frequent.join(first, "left").join(last.drop("lang"), "right").withColumn("key", F.xxhash64("left", "right")), "word-pairs")
    triples = count_neighbours(rows, word_symbols, Symbols.collect(pairs)).where(F.col("n") >= min_count)
    triples = _stored(triples, "word-triples")

    covered = triples.select(F.explode(F.array("left", "right")).alias("key"), "n").groupBy("key").agg(F.max("n").alias("longest"))
    two = pairs.join(covered, "key", "left").where(f"longest is null or 100 * longest < {COVERED_PERCENT} * n").select(
        "lang", F.concat_ws(" ", "left_word", "right_word").alias("phrase"), F.col("n").alias("a"), F.col("left_n").alias("l"), F.col("right_n").alias("r"),
        _cut_score("n", "left_n", "right_n").alias("score"))

    start = pairs.select(F.col("key").alias("left"), "lang", F.concat_ws(" ", "left_word", "right_word").alias("start"), F.col("left_n").alias("l1"), F.col("n").alias("l2"))
    end = pairs.select(F.col("key").alias("right"), F.col("right_word").alias("end"), F.col("n").alias("r1"), F.col("right_n").alias("r2"))
    cut = F.least(*[F.struct(_cut_score("n", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
    three = triples.join(start, "left").join(end, "right").withColumn("cut", cut).select(
        "lang", F.concat_ws(" ", "start", "end").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")

    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    # Each language's phrases are dealt into shares, and only the first of each share are ranked together.
    rank = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = two.unionByName(three).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(N_SHARES)))
    for group in (["share"], []):
        best = best.withColumn("rank", rank(*group)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the folder's documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
