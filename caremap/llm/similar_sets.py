"""Exact join of documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

The Jaccard distance, 1 - similarity, is a metric, which lets pivots stand for what is near them.

1.  Documents with equal sets form a class and are one set from here on.
2.  Similar sets share at least a quarter as many shingles as either holds among the half of each set
    that comes first by hash. Sets that share fewer with all others are alone. The rest meet in
    regions: sets that have one of their rarest shared shingles in common. This loses no similar pair.
3.  In a region, pivots are chosen until every set lies within the join distance r of one; a set's
    nearest such pivots are its cell. By the triangle inequality a set similar to one in a pivot's
    cell lies within 2 r of the pivot, so only sets in that window that are not connected to the
    pivot yet are compared again.
4.  A region of more than MAX_CELL shingles is dealt into cells of about that size, each solved like a
    region. Some of its sets stand in every cell, so groups that fill many cells are linked through
    them. Sets outside the region's largest component then visit the other cells where a set of
    another component has one of their rarest shared shingles.

Links are followed to components, which is what removing near copies needs. Pairs inside a cell are
never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from caremap.llm.arrow_text import blocks, expand_ranges, mix, utf8, word_hashes
from caremap.llm.key_filter import KeyFilter
from caremap.llm.packed import bucket_count, bucket_of, deal, unpack
from caremap.operators.components import connected_components
from caremap.session import scratch_path

SHINGLE_WORDS = 5
#: Similarity in percent; the shares in step 2 follow from it.
MIN_PERCENT = 75
#: Shingles that one task compares, and sets of a larger region that stand in all of its cells.
MAX_CELL, N_COMMON = 1 << 20, 32
#: Texts that a task takes from a batch at a time.
BATCH_ROWS = 1_000
#: Shingles that a task deals out at a time, and about as many a bucket takes.
DEALT_SHINGLES, BUCKET_SHINGLES = 500_000, 1_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of every text: distinct hashes of its word shingles in order.

    A text of fewer words is one shingle as a whole; one without words has none. Case of A-Z is
    ignored.
    """
    data, rows = utf8(texts)
    for a, b in blocks(rows):
        words, ends = word_hashes(data[rows[a] : rows[b]], rows[a : b + 1] - rows[a])
        factor = np.uint64(0x9FB21C651E98DF25)
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled = rolled * factor + words[k : k + len(rolled)]
        rolled = mix(rolled)
        for first, last in zip(ends, ends[1:]):
            if last - first >= SHINGLE_WORDS:
                yield np.unique(rolled[first : last - SHINGLE_WORDS + 1])
            elif last > first:
                yield np.array([hash_short(words[first:last])], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


def hash_short(words: np.ndarray) -> np.uint64:
    """Hash of a sequence shorter than a shingle."""
    total = np.array([len(words)], dtype=np.uint64)
    for word in words:
        total = mix(total + word)
    return total[0]


def set_key(members: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    return int(mix(np.array([mix(members).sum(dtype=np.uint64) + np.uint64(len(members))]))[0].astype(np.int64))


def _classes(documents: DataFrame) -> DataFrame:
    """doc_id, set_key and n_shingles of every document, stored; the key is null for empty sets."""
    spark = documents.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_key(s) if len(s) else None, len(s)) for s in shingle_sets(batch["text"])]
            keys, sizes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, type=pa.int64()), pa.array(sizes, type=pa.int64())], ["doc_id", "set_key", "n_shingles"])

    path = scratch_path(spark, "shingle-classes")
    schema = "doc_id long, set_key long, n_shingles long"
    documents.select("doc_id", "text").mapInArrow(read, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _may_be(wanted: KeyFilter, ids: pa.Array) -> pa.Array:
    return pa.array(wanted.may_hold(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)))


def _about(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """The texts whose doc_id is a `first`, and perhaps a few others: what is not needed is not shuffled."""
    wanted = KeyFilter.collect(firsts.select(F.col("first").alias("key")))

    @F.arrow_udf(BooleanType())
    def may_be_wanted(ids: pa.Array) -> pa.Array:
        return _may_be(wanted, ids)

    return texts.where(may_be_wanted("doc_id"))


def _shared_shingles(documents: DataFrame, firsts: DataFrame, n_buckets: int) -> DataFrame:
    """Packed by class: shingles of the first half of each set that other classes hold too."""
    # Other documents of a class are left out here, not by _about: each task then needs one Python worker.
    wanted = KeyFilter.collect(firsts.select(F.col("first").alias("key")))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, held, size = set(), [], 0
            parts = (batch.slice(at, BATCH_ROWS) for at in range(0, batch.num_rows, BATCH_ROWS))
            for members in chain.from_iterable(
                    shingle_sets(part["text"].filter(_may_be(wanted, part["doc_id"]))) for part in parts):
                key = set_key(members)
                if len(members) and key not in seen:
                    seen.add(key)
                    half = members[: (len(members) + 1) // 2]
                    held.append((half, key, len(members)))
                    size += len(half)
                if size >= DEALT_SHINGLES:
                    yield _postings(held, n_buckets)
                    held, size = [], 0
            if held:
                yield _postings(held, n_buckets)

    def share(table: pa.Table) -> Iterator[pa.Table]:
        hashes, keys, sizes = unpack(table["hashes"], np.uint32), unpack(table["keys"], np.int64), unpack(table["sizes"], np.uint32)
        order = np.lexsort((keys, hashes))
        hashes, keys, sizes = hashes[order], keys[order], sizes[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
        hashes, keys, sizes = hashes[new], keys[new], sizes[new]
        _, row, held_by = np.unique(hashes, return_inverse=True, return_counts=True)
        kept = np.flatnonzero(held_by[row] > 1)
        shingle = hashes[kept].astype(np.uint64) | np.uint64(table["bucket"][0].as_py()) << np.uint64(32)
        return pa.Table.from_batches([deal(
            bucket_of(mix(keys[kept].astype(np.uint64)), n_buckets), n_buckets,
            keys=keys[kept], shingles=shingle, held_by=held_by[row[kept]].astype(np.uint32), sizes=sizes[kept])])

    return (
        documents.select("doc_id", "text").mapInArrow(post, "bucket int, hashes binary, keys binary, sizes binary")
        .groupBy("bucket").applyInArrow(share, "bucket int, keys binary, shingles binary, held_by binary, sizes binary"))


def _postings(held: list[tuple[np.ndarray, int, int]], n_buckets: int) -> pa.RecordBatch:
    hashes = np.concatenate([h for h, _, _ in held])
    lengths = [len(h) for h, _, _ in held]
    # The hashes are scrambled again: the first halves of sets are all small numbers.
    spread = mix(hashes)
    return deal(
        bucket_of(spread, n_buckets), n_buckets, hashes=spread.astype(np.uint32),
        keys=np.repeat(np.array([k for _, k, _ in held], dtype=np.int64), lengths),
        sizes=np.repeat(np.array([n for _, _, n in held], dtype=np.uint32), lengths))


def _rarest_shingles(shared: DataFrame, n_buckets: int) -> DataFrame:
    """Packed by shingle: the rarest shared shingles of every class, stored."""
    spark, schema = shared.sparkSession, "bucket int, keys binary, shingles binary"

    def rarest(table: pa.Table) -> pa.Table:
        keys, shingles = unpack(table["keys"], np.int64), unpack(table["shingles"], np.uint64)
        held_by, sizes = unpack(table["held_by"], np.uint32), unpack(table["sizes"], np.uint32)
        order = np.lexsort((shingles, held_by, keys))
        keys, shingles, sizes = keys[order], shingles[order], sizes[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
        counts = np.diff(np.append(firsts, len(keys)))
        needed = -(-sizes[firsts].astype(np.int64) * (2 * MIN_PERCENT - 100) // 200)
        taken = np.maximum(0, counts - np.maximum(1, needed) + 1)
        kept = expand_ranges(firsts, taken)
        return pa.Table.from_batches([deal(
            bucket_of(mix(shingles[kept]), n_buckets), n_buckets, keys=keys[kept], shingles=shingles[kept])])

    path = scratch_path(spark, "rarest-shingles")
    shared.groupBy("bucket").applyInArrow(rarest, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _region_edges(rarest: DataFrame) -> DataFrame:
    """Edges (a, b) between classes with one of their rarest shared shingles in common."""

    def meet(table: pa.Table) -> pa.Table:
        keys, shingles = unpack(table["keys"], np.int64), unpack(table["shingles"], np.uint64)
        order = np.lexsort((keys, shingles))
        keys, shingles = keys[order], shingles[order]
        first = np.concatenate([[True], shingles[1:] != shingles[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
        leaders = keys[first][np.cumsum(first) - 1]
        pairs = np.unique(np.stack([keys, leaders])[:, keys != leaders], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return rarest.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


class Region:
    """Sets that may be similar, indexed by shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        members = np.concatenate(sets)
        order = np.argsort(members, kind="stable")
        self.members, self.owners = members[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.root = np.arange(len(sets))

    def find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = x = self.root[self.root[x]]
        return x

    def shared_with(self, x: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of members that every set shares with set x, and the size of their union."""
        a, b = np.searchsorted(self.members, self.sets[x]), np.searchsorted(self.members, self.sets[x], side="right")
        common = np.bincount(self.owners[expand_ranges(a, b - a)], minlength=len(self.sets))
        return common, self.sizes + self.sizes[x] - common

    def link(self, x: int) -> tuple[np.ndarray, np.ndarray]:
        """Connect x to all sets similar to it. Returns those, and the ones within twice the distance."""
        common, union = self.shared_with(x)
        near = common * 100 >= union * MIN_PERCENT
        window = (common * 100 >= union * (2 * MIN_PERCENT - 100)) & ~near
        for y in {self.find(int(y)) for y in np.flatnonzero(near)}:
            a, b = sorted((self.find(x), y))
            self.root[b] = a
        return np.flatnonzero(near), np.flatnonzero(window)

    def components(self) -> np.ndarray:
        """For every set the smallest index it reaches over links."""
        covered, compared = np.zeros(len(self.sets), dtype=bool), np.zeros(len(self.sets), dtype=bool)
        pivots = []
        for x in range(len(self.sets)):
            if not covered[x]:
                covered[self.link(x)[0]], compared[x] = True, True
                pivots.append(x)
        # Windows matter only between components, and most regions are one by now.
        if len({self.find(x) for x in pivots}) > 1:
            for pivot in pivots:
                for y in self.link(pivot)[1].tolist():
                    if not compared[y] and self.find(y) != self.find(pivot):
                        self.link(y)
                        compared[y] = True
        return np.array([self.find(x) for x in range(len(self.sets))])


def deal_cells(chosen: DataFrame) -> DataFrame:
    """The sets of regions with n_cells of their region, their own cell, and all cells they stand in."""
    sizes = chosen.groupBy("component").agg(F.ceil(F.sum("n_shingles") / MAX_CELL).alias("n_cells"), F.count("*").alias("n_sets"))
    common = (F.col("n_cells") > 1) & (F.pmod(F.xxhash64("set_key", F.lit(1)), "n_sets") < N_COMMON)
    return (
        chosen.join(sizes, "component").withColumn("cell", F.pmod(F.xxhash64("set_key"), "n_cells"))
        .withColumn("cells", F.when(common, F.sequence(F.lit(0).cast("long"), F.col("n_cells") - 1)).otherwise(F.array("cell"))).drop("n_sets"))


def _solve(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Components within every cell, stored: set_key, root (a set_key), component_id (its document).

    placed holds set_key, first, component, cell and part; a cell is what has the last three in common.
    """
    spark, schema = texts.sparkSession, "set_key long, root long, component_id long"

    def join_cell(table: pa.Table) -> pa.Table:
        # In order of document, so that the smallest index is the smallest document.
        table = table.sort_by("first")
        keys, firsts = table["set_key"].to_numpy(), table["first"].to_numpy()
        sets = [s for s in shingle_sets(table["text"].combine_chunks())]
        # A repeated doc_id can bring in a text of another class.
        own = [k for k, s in enumerate(sets) if len(s) and set_key(s) == keys[k]]
        roots = Region([sets[k] for k in own]).components() if own else np.zeros(0, dtype=np.int64)
        return pa.table({"set_key": keys[own], "root": keys[own][roots], "component_id": firsts[own][roots]})

    path = scratch_path(spark, "linked-sets")
    (_about(texts, placed).join(placed, F.col("doc_id") == F.col("first")).select("component", "cell", "part", "set_key", "first", "text")
     .groupBy("component", "cell", "part").applyInArrow(join_cell, schema).write.parquet(path))
    return spark.read.schema(schema).parquet(path)


def _visits(dealt: DataFrame, roots: DataFrame, rarest: DataFrame) -> DataFrame:
    """Sets of large regions placed once more, so that all similar ones not yet linked meet."""

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({
                    "set_key": np.frombuffer(row["keys"], dtype=np.int64), "shingle": np.frombuffer(row["shingles"], dtype=np.uint64).astype(np.int64)})

    known = dealt.join(roots, F.col("set_key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_key")).drop("node")
    largest = known.groupBy("component", "root").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    held = rarest.mapInArrow(list_shingles, "set_key long, shingle long").join(known.join(largest, "component"), "set_key")
    homes = held.groupBy("shingle", F.col("cell").alias("to")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    guests = (
        held.where("root <> largest").join(homes, "shingle").where("to <> cell and (low <> root or high <> root)")
        .select("component", F.col("to").alias("cell"), "set_key", "first", "n_shingles").distinct())
    parts = guests.groupBy("component", "cell").agg(F.ceil(F.sum("n_shingles") / MAX_CELL).alias("n_parts"))
    hosts = dealt.join(parts, ["component", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
    guests = guests.join(parts, ["component", "cell"]).withColumn("part", F.pmod(F.xxhash64("set_key", F.lit(2)), "n_parts"))
    columns = ["component", "cell", "part", "set_key", "first"]
    return hosts.select(columns).union(guests.select(columns))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Components of similar documents: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that a document reaches over links, itself included. Null and
    empty texts have no shingles and are linked with nothing. Rows with the same doc_id keep a row
    each. Other columns are dropped.
    """
    spark = documents.sparkSession
    classes = _classes(documents)
    total = classes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    n_buckets = max(bucket_count(spark), min(total // BUCKET_SHINGLES, 1 << 16))
    firsts = classes.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    texts = documents.select("doc_id", "text")
    rarest = _rarest_shingles(_shared_shingles(texts, firsts, n_buckets), n_buckets)
    regions = connected_components(_region_edges(rarest))
    path = scratch_path(spark, "cells")
    deal_cells(firsts.join(regions, F.col("set_key") == F.col("node")).drop("node")).write.parquet(path)
    dealt = spark.read.schema("component long, set_key long, first long, n_shingles long, n_cells long, cell long, cells array<long>").parquet(path)

    linked = _solve(texts, dealt.withColumn("cell", F.explode("cells")).withColumn("part", F.lit(0)))
    large = dealt.where("n_cells > 1")
    if not large.isEmpty():
        edges = linked.join(large.select("set_key"), "set_key").select(F.col("set_key").alias("a"), F.col("root").alias("b"))
        roots = connected_components(edges).withColumnRenamed("component", "root")
        visited = _solve(texts, _visits(large, roots, rarest)).select(F.col("set_key").alias("a"), F.col("root").alias("b"))
        roots = connected_components(edges.union(visited)).withColumnRenamed("component", "root").join(
            large.select("set_key", "first"), F.col("node") == F.col("set_key")).drop("node")
        smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
        linked = linked.unionByName(roots.drop("first").join(smallest, "root"))
    joined = linked.groupBy("set_key").agg(F.min("component_id").alias("component_id"))
    return (
        classes.join(firsts.drop("n_shingles"), "set_key", "left").join(joined, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id")))


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Components of similar documents of the folder."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
