"""Remove text that repeats an earlier passage, byte for byte, across all documents.

A byte is removed if it lies in a string of `min_bytes` bytes that also starts earlier: in a document
with a smaller id, or further up in its own. The first copy of every passage stays.

Whether a string has an earlier copy is what the longest-previous-factor array tells: in suffix order
the nearest smaller positions before and after a suffix are where its longest earlier match lies. A
suffix array of all text at once fits no machine, so candidates meet in buckets first:

1.  Every string of min_bytes bytes picks an anchor, the fragment in it with the smallest hash. Equal
    strings pick equal anchors, and neighbouring strings mostly share theirs.
2.  Only strings whose anchor occurs more than once can repeat. Their text goes to the anchor's bucket.
3.  Each bucket keeps one of equal pieces of text, sorts the suffixes of those that share an anchor and
    finds their longest previous factors, counted up to min_bytes. Strings that reach min_bytes have an
    earlier copy.

Exact copies of whole documents are settled by a hash and take no part in this. A passage that very
many documents share does not fill one bucket: what a block of text already shows to be repeated goes
straight on, and only one copy for each block is sent. Where such a passage begins and ends, the text
around it differs in every document. So strings of anchors that occur in COMMON_BLOCKS blocks or more
are not sent as text to the anchor's bucket, but each as a hash to a bucket of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from caremap.llm.arrow_text import _CODES, _DOWN, _UP, BLOCK_BYTES, blocks, expand_ranges, mix, utf8
from caremap.llm.packed import bucket_count, bucket_of, deal, unpack
from caremap.session import scratch_path

MIN_BYTES = 100
#: Suffixes need more room than the other steps' numbers, so their buckets are smaller.
TEXT_BUCKETS = 4
#: Bytes of all texts for each bucket of the other steps.
BUCKET_BYTES = 8 << 20
#: Blocks of text from which on an anchor counts as common.
COMMON_BLOCKS = 100
_POSITION = np.uint64((1 << 21) - 1)


def string_anchors(data: np.ndarray, bounds: np.ndarray, min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with the same anchor.

    Yields, for a block of text at a time: row, start of the first string in the row, number of
    strings, and hash of the anchor. Rows longer than a block are cut into overlapping parts.
    """
    fragment = max(1, min_bytes // 3)
    lengths = np.diff(bounds)
    parts = np.maximum(1, -(-(lengths - min_bytes + 1) // BLOCK_BYTES))
    rows = np.repeat(np.arange(len(lengths)), parts)
    offsets = expand_ranges(np.zeros(len(parts), dtype=np.int64), parts) * BLOCK_BYTES
    ends = np.minimum(lengths[rows], offsets + BLOCK_BYTES + min_bytes - 1)
    long_enough = ends - offsets >= min_bytes
    rows, offsets, ends = rows[long_enough], offsets[long_enough], ends[long_enough]
    sizes = np.cumsum(ends - offsets)
    part = 0
    while part < len(rows):
        stop = max(part + 1, int(np.searchsorted(sizes, (sizes[part - 1] if part else 0) + BLOCK_BYTES, side="right")))
        begin, length = bounds[rows[part:stop]] + offsets[part:stop], ends[part:stop] - offsets[part:stop]
        text = np.concatenate([data[a : a + n] for a, n in zip(begin, length)])
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_CODES[text] * _UP[: len(text)], out=sums[1:])
        hashes = mix((sums[fragment:] - sums[:-fragment]) * _DOWN[: len(text) - fragment + 1])
        # The smallest hash of the fragments in each string; of equal ones the first.
        least = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
        width, target = 1, min_bytes - fragment + 1
        while width < target:
            step = min(width, target - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = np.concatenate([[0], np.cumsum(length)])
        strings = length - min_bytes + 1
        starts = expand_ranges(at[:-1], strings)
        anchors = (least[starts] & _POSITION).astype(np.int64)
        owner = np.repeat(np.arange(stop - part), strings)
        first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])]))
        owner = owner[first]
        yield (rows[part:stop][owner], starts[first] - at[:-1][owner] + offsets[part:stop][owner],
               np.diff(np.append(first, len(starts))), hashes[anchors[first]])
        part = stop


def anchor_names(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket and lower half of every anchor's hash in one number."""
    return anchors.astype(np.uint32).astype(np.uint64) | bucket_of(anchors, n_buckets).astype(np.uint64) << np.uint64(32)


def _repeated_anchors(documents: DataFrame, n_buckets: int, min_bytes: int) -> DataFrame:
    """text_key and packed anchors of a text that other texts, or itself once more, hold too; stored.

    A row without text_key holds the anchors of COMMON_BLOCKS blocks or more.
    """
    common_blocks = COMMON_BLOCKS

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            _, new = np.unique(keys, return_index=True)  # copies within a batch count once
            batch, keys = batch.take(pa.array(new)), keys[new]
            for rows, _, _, anchors in string_anchors(*utf8(batch["text"]), min_bytes):
                _, name, n_equal = np.unique(anchors, return_inverse=True, return_counts=True)
                known = np.flatnonzero(n_equal[name] > 1)
                if len(known):
                    anchor, key = anchors[known], keys[rows[known]]
                    yield deal(
                        n_buckets + bucket_of(mix(key.astype(np.uint64)), n_buckets), 2 * n_buckets,
                        anchors=anchor_names(anchor, n_buckets), keys=key)
                sent = np.unique(name, return_index=True)[1]
                yield deal(bucket_of(anchors[sent], n_buckets), n_buckets, anchors=anchors[sent].astype(np.uint32), keys=keys[rows[sent]])

    def share(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket >= n_buckets:  # known to be repeated, and dealt by text already
            return table.set_column(0, "bucket", pa.array(np.full(len(table), bucket - n_buckets, dtype=np.int32)))
        anchors, keys = unpack(table["anchors"], np.uint32), unpack(table["keys"], np.int64)
        order = np.argsort(anchors, kind="stable")
        anchors, keys = anchors[order], keys[order]
        again = np.zeros(len(anchors), dtype=bool)
        again[1:] = anchors[1:] == anchors[:-1]
        again[:-1] |= again[1:]
        anchors, keys = anchors[again].astype(np.uint64) | np.uint64(bucket) << np.uint64(32), keys[again]
        distinct, n_blocks = np.unique(anchors, return_counts=True)
        common = distinct[n_blocks >= common_blocks]
        return pa.Table.from_batches([
            deal(bucket_of(mix(keys.astype(np.uint64)), n_buckets), n_buckets, anchors=anchors, keys=keys),
            deal(np.full(len(common), n_buckets), n_buckets + 1, anchors=common, keys=np.zeros(len(common), dtype=np.int64))])

    def by_text(table: pa.Table) -> pa.Table:
        anchors, keys = unpack(table["anchors"], np.uint64), unpack(table["keys"], np.int64)
        if table["bucket"][0].as_py() == n_buckets:
            return pa.table({"text_key": pa.nulls(1, pa.int64()), "anchors": [anchors.tobytes()]})
        order = np.lexsort((anchors, keys))
        anchors, keys = anchors[order], keys[order]
        distinct, firsts = np.unique(keys, return_index=True)
        return pa.table({"text_key": distinct, "anchors": pa.array([np.unique(a).tobytes() for a in np.split(anchors, firsts[1:])][: len(distinct)], type=pa.binary())})

    schema, stored = "bucket int, anchors binary, keys binary", "text_key long, anchors binary"
    path = scratch_path(documents.sparkSession, "repeated-anchors")
    (documents.select("text", "text_key").mapInArrow(post, schema)
     .groupBy("bucket").applyInArrow(share, schema)
     .groupBy("bucket").applyInArrow(by_text, stored).write.parquet(path))
    return documents.sparkSession.read.schema(stored).parquet(path)


def next_eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that orders like them; zeros follow the text."""
    eight = text.astype(np.uint64)
    for width in (1, 2, 4):
        eight <<= np.uint64(8 * width)
        eight[:-width] |= eight[width:] >> np.uint64(8 * width)
    return eight


def prefix_ranks(eight: np.ndarray, n_bytes: int) -> np.ndarray:
    """Numbers that order the suffixes of a text by their first n_bytes bytes, from next_eight.

    Suffixes that agree so far form a group, whose rank is the number of suffixes before it. Ranks by
    8, 16, 32, ... bytes follow from each other, and only groups of several suffixes are sorted again.
    """
    width, place = min(8, n_bytes), np.arange(len(eight))
    rank, key = np.zeros(len(eight) + n_bytes, dtype=np.uint64), eight >> np.uint64(64 - 8 * width)
    group = np.zeros(len(eight), dtype=np.uint64)
    while True:
        order = np.argsort(key)
        key, place, group = key[order], place[order], group[order]
        index = np.arange(len(key), dtype=np.uint64)
        firsts = lambda values: np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
        before = np.maximum.accumulate(np.where(firsts(group), index, 0))
        new = firsts(key)
        group = group + np.maximum.accumulate(np.where(new, index, 0)) - before
        rank[place] = group
        several = ~(new & np.append(new[1:], True)[: len(new)])
        place, group = place[several], group[several]
        if width == n_bytes or not len(place):
            return rank[: len(eight)]
        step = min(width, n_bytes - width)
        key = group << np.uint64(32) | rank[place + step]
        width += step


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every value the place of the nearest smaller one before it, or -1.

    All values climb a tree of minima until a node to their left holds a smaller one, then go down to it.
    """
    levels = [values]
    while len(levels[-1]) > 1:
        pairs = np.append(levels[-1], levels[-1][-1:]) if len(levels[-1]) % 2 else levels[-1]
        levels.append(np.minimum(pairs[::2], pairs[1::2]))
    item, node, met = np.arange(len(values)), np.arange(len(values)), []
    for least in levels[:-1]:
        smaller = (node % 2 == 1) & (least[node - 1] < values[item])
        met.append((item[smaller], node[smaller] - 1))
        item, node = item[~smaller], node[~smaller] // 2
    item, node = item[:0], node[:0]
    for least, (new, at) in zip(levels[-2::-1], met[::-1]):
        right = np.minimum(2 * node + 1, len(least) - 1)
        node = np.where(least[right] < values[item], right, 2 * node)
        item, node = np.concatenate([item, new]), np.concatenate([node, at])
    out = np.full(len(values), -1)
    out[item] = node
    return out


def common_prefixes(eight: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes from a and from b on are equal, up to `most`, from next_eight."""
    out, same = np.full(len(a), most), np.arange(len(a))
    for done in range(0, most, 8):
        differ = eight[np.minimum(a[same] + done, len(eight) - 1)] ^ eight[np.minimum(b[same] + done, len(eight) - 1)]
        ended = differ > 0
        # The exponent of a number tells its highest bit; rounding it up could reach the next one.
        bits = np.frexp((differ[ended] & ~(differ[ended] >> np.uint64(1))).astype(np.float64))[1]
        out[same[ended]] = np.minimum(most, done + (64 - bits) // 8)
        same = same[~ended]
    return out


def longest_previous_factors(text: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For every start, how many bytes from it on also lie at an earlier start, up to `most`.

    The starts are in order of their position, and `most` bytes follow each. In suffix order the longest
    match among earlier starts is with the nearest start of a smaller position, before or after. Of
    suffixes that agree on `most` bytes only the first can lack a match of that length.
    """
    eight = next_eight(text)
    ranks = prefix_ranks(eight, most)[starts]
    suffixes = np.argsort(ranks, kind="stable")
    new = np.ones(len(starts), dtype=bool)
    new[1:] = ranks[suffixes[1:]] != ranks[suffixes[:-1]]
    first = suffixes[new]
    out = np.full(len(starts), most)
    out[first] = 0
    for order in (first, first[::-1]):
        earlier = previous_smaller(order)
        found = np.flatnonzero(earlier >= 0)
        at, match = order[found], order[earlier[found]]
        out[at] = np.maximum(out[at], common_prefixes(eight, starts[at], starts[match], most))
    return out


def piece_hashes(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of every piece of text; pieces of the given lengths lie one after the other."""
    place = expand_ranges(np.zeros(len(lengths), dtype=np.int64), lengths).astype(np.uint64)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(mix(place << np.uint64(8) | text), out=sums[1:])
    ends = np.cumsum(lengths)
    return mix(sums[ends] - sums[ends - lengths] + lengths.astype(np.uint64))


def string_hashes(text: np.ndarray, lengths: np.ndarray, min_bytes: int) -> np.ndarray:
    """A hash of every string of min_bytes bytes in pieces of the given lengths, one after the other."""
    bounds, out = np.concatenate([[0], np.cumsum(lengths)]), []
    for a, b in blocks(bounds):
        part = text[bounds[a] : bounds[b]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * _UP[: len(part)], out=sums[1:])
        starts = expand_ranges(bounds[a:b] - bounds[a], lengths[a:b] - min_bytes + 1)
        out.append(mix((sums[starts + min_bytes] - sums[starts]) * _DOWN[starts]))
    return np.concatenate(out)


def split_copies(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the earliest of equal pieces, and of their later copies.

    A piece of the same document and start as the earliest one is the same piece from a repeated row,
    and is in neither.
    """
    order = np.lexsort((starts, ids, hashes))
    first = np.ones(len(order), dtype=bool)
    first[1:] = hashes[order[1:]] != hashes[order[:-1]]
    leader = order[first][np.cumsum(first) - 1]
    # In the order given, which later sorts by document and start profit from.
    return np.sort(order[first]), order[(ids[order] != ids[leader]) | (starts[order] != starts[leader])]


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Ranges in order, with those that touch or overlap made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), reach[last].tolist())]


def _repeated_ranges(candidates: DataFrame, common: np.ndarray, n_buckets: int, min_bytes: int) -> DataFrame:
    """doc_id and ranges of bytes with an earlier copy, from doc_id, text and repeated anchors.

    common holds the anchors whose strings are dealt one by one.
    """
    n_texts = n_buckets * TEXT_BUCKETS
    # After the buckets of texts come those of known copies, by document, and those of single strings.
    n_known = n_texts + n_buckets
    n_all = n_known + n_buckets
    shared = candidates.sparkSession.sparkContext.broadcast(common)

    def copies(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return without_text(n_texts + bucket_of(mix(ids.astype(np.uint64)), n_buckets), ids, starts, counts)

    def without_text(buckets: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        packed = deal(buckets, n_all, ids=ids, starts=starts, counts=counts)
        nothing = pa.array([b""] * len(packed), type=pa.binary())
        return packed.append_column("anchors", nothing).append_column("text", nothing)

    def single_strings(text: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The earliest of equal strings with their hashes as counts, and runs of its copies."""
        hashes = string_hashes(text, counts + min_bytes - 1, min_bytes)
        ids, starts = np.repeat(ids, counts), expand_ranges(starts, counts)
        own, copy = split_copies(hashes, ids, starts)
        if len(copy):
            copy = copy[np.lexsort((starts[copy], ids[copy]))]
            known, start = ids[copy], starts[copy]
            first = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (start[1:] > start[:-1] + 1)]))
            last = np.append(first[1:], len(copy)) - 1
            yield copies(known[first], start[first], start[last] - start[first] + 1)
        yield without_text(n_known + bucket_of(mix(hashes[own]), n_buckets), ids[own], starts[own], hashes[own])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch["text"])
            ids, wanted = batch["doc_id"].to_numpy(zero_copy_only=False), [np.frombuffer(a, dtype=np.uint64) for a in batch["anchors"].to_pylist()]
            for rows, starts, counts, anchors in string_anchors(data, bounds, min_bytes):
                name = anchor_names(anchors, n_buckets)
                firsts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
                kept = np.concatenate([np.isin(part, wanted[rows[f]]) for part, f in zip(np.split(name, firsts[1:]), firsts)])
                rows, starts, counts, anchors = rows[kept], starts[kept], counts[kept], anchors[kept]
                if not len(rows):
                    continue
                lengths = counts + min_bytes - 1
                text = data[expand_ranges(bounds[rows] + starts, lengths)]
                own, copy = split_copies(piece_hashes(text, lengths), ids[rows], starts)
                if len(copy):
                    yield copies(ids[rows[copy]], starts[copy], counts[copy])
                single = np.isin(name[kept][own], shared.value)
                if single.any():
                    one = own[single]
                    yield from single_strings(data[expand_ranges(bounds[rows[one]] + starts[one], lengths[one])], ids[rows[one]], starts[one], counts[one])
                    own = own[~single]
                    if not len(own):
                        continue
                buckets = bucket_of(mix(anchors), n_texts)
                own = own[np.argsort(buckets[own], kind="stable")]
                rows, starts, counts, buckets = rows[own], starts[own], counts[own], buckets[own]
                lengths = lengths[own]
                text = data[expand_ranges(bounds[rows] + starts, lengths)]
                packed = deal(buckets, n_texts, ids=ids[rows], starts=starts, counts=counts, anchors=anchors[own].astype(np.uint32))
                ends = np.cumsum(lengths)[np.append(np.flatnonzero(np.diff(buckets)), len(buckets) - 1)]
                yield packed.append_column("text", pa.array([t.tobytes() for t in np.split(text, ends[:-1])], type=pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        ids, starts, counts = (unpack(table[c], np.int64) for c in ("ids", "starts", "counts"))
        bucket = table["bucket"][0].as_py()
        if bucket >= n_known:
            copy = split_copies(counts.view(np.uint64), ids, starts)[1]
            return by_id(ids[copy], starts[copy], starts[copy] + min_bytes)
        if bucket >= n_texts:  # known to be copies
            return by_id(ids, starts, starts + counts + min_bytes - 1)
        text = unpack(table["text"], np.uint8)
        lengths = counts + min_bytes - 1
        at = np.cumsum(lengths) - lengths
        hashes = np.concatenate([piece_hashes(text[at[a] : at[b - 1] + lengths[b - 1]], lengths[a:b]) for a, b in blocks(np.append(at, len(text)))])
        own, copy = split_copies(hashes, ids, starts)
        # Equal strings have equal anchors, so a piece whose anchor is in no other holds nothing repeated.
        _, name, held_by = np.unique(unpack(table["anchors"], np.uint32)[own], return_inverse=True, return_counts=True)
        own = own[held_by[name] > 1]
        own = own[np.lexsort((starts[own], ids[own]))]
        text = text[expand_ranges(at[own], lengths[own])]
        at_own = np.cumsum(lengths[own]) - lengths[own]
        string = expand_ranges(at_own, counts[own])
        piece = np.repeat(own, counts[own])
        start = expand_ranges(starts[own], counts[own])
        again = longest_previous_factors(text, string, min_bytes) == min_bytes
        first = again & np.concatenate([[True], ~again[:-1] | (piece[1:] != piece[:-1])])
        last = again & np.concatenate([~again[1:] | (piece[1:] != piece[:-1]), [True]])
        ids = np.concatenate([ids[copy], ids[piece[first]]])
        begin = np.concatenate([starts[copy], start[first]])
        end = np.concatenate([starts[copy] + counts[copy], start[last] + 1]) + min_bytes - 1
        return by_id(ids, begin, end)

    def by_id(ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
        return pa.Table.from_batches([deal(bucket_of(mix(ids.astype(np.uint64)), n_buckets), n_buckets, ids=ids, begin=begin, end=end)])

    def by_document(table: pa.Table) -> pa.Table:
        ids, begin, end = (unpack(table[c], np.int64) for c in ("ids", "begin", "end"))
        order = np.argsort(ids, kind="stable")
        distinct, firsts = np.unique(ids[order], return_index=True)
        ranges = [_joined(begin[o], end[o]) for o in np.split(order, firsts[1:])] if len(ids) else []
        return pa.table({"doc_id": distinct, "spans": pa.array(ranges, type=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return (
        candidates.select("doc_id", "text", "anchors").mapInArrow(cut, "bucket int, ids binary, starts binary, counts binary, anchors binary, text binary")
        .groupBy("bucket").applyInArrow(compare, "bucket int, ids binary, begin binary, end binary")
        .groupBy("bucket").applyInArrow(by_document, SPANS))


SPANS = "doc_id long, spans array<struct<start:long,end:long>>"


@F.arrow_udf(BinaryType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans."""
    out = []
    for text, ranges in zip(texts, spans):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        at, parts = 0, []
        for r in ranges.as_py() or []:
            parts.append(data[at : r["start"]])
            at = r["end"]
        out.append(b"".join([*parts, data[at:]]))
    return pa.array(out, type=pa.binary())


@F.arrow_udf(StringType())
def readable_without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text outside its spans; a character that a span would tear stays whole."""
    out = []
    for text, ranges in zip(texts, spans):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        at, parts = 0, []
        for r in ranges.as_py() or []:
            start, end = r["start"], r["end"]
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
            parts.append(data[at:start])
            at = end
        out.append(b"".join([*parts, data[at:]]).decode())
    return pa.array(out, type=pa.string())


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """All rows and columns of documents, with spans (byte ranges removed, or null) and kept (the rest).

    Both are fields of a struct column named `repeats`; the input must not have a column of that name.
    A null text counts as empty. Rows without a doc_id are kept whole. Rows that repeat a doc_id and
    its text both count as the first copy.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    path = scratch_path(spark, "text-keys")
    keyed.select("doc_id", "text_key", F.octet_length("text").alias("n_bytes")).write.parquet(path)
    keys = spark.read.schema("doc_id long, text_key long, n_bytes int").parquet(path)
    total = keys.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    n_buckets = max(bucket_count(spark), min(total // BUCKET_BYTES, 1 << 13))
    firsts = keys.where(F.col("n_bytes") >= min_bytes).groupBy("text_key").agg(F.min("doc_id").alias("first"))
    copies = keys.where(F.col("n_bytes") >= min_bytes).join(firsts, "text_key").where("doc_id <> first").select(
        "doc_id", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").cast("long").alias("end"))).alias("spans"))

    anchors = _repeated_anchors(keyed, n_buckets, min_bytes)
    common = np.frombuffer(b"".join(r.anchors for r in anchors.where("text_key is null").collect()), dtype=np.uint64)
    chosen = anchors.join(firsts, "text_key").select("first", "text_key", "anchors")
    candidates = keyed.alias("t").join(chosen.alias("c"), F.expr("t.doc_id = c.first and t.text_key = c.text_key")).select("doc_id", "text", "anchors")
    path = scratch_path(spark, "repeated-spans")
    _repeated_ranges(candidates, common, n_buckets, min_bytes).unionByName(copies).write.parquet(path)
    spans = spark.read.schema(SPANS).parquet(path).groupBy("doc_id").agg(F.first("spans").alias("spans"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    return (
        rows.join(spans, F.col("document.doc_id") == F.col("doc_id"), "left")
        .select("document.*", F.struct("spans", without_spans(F.col("document.text"), F.col("spans")).alias("kept")).alias("repeats")))


def deduplicate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the folder without repeated passages."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    spans = F.coalesce("repeats.spans", F.array().cast("array<struct<start:long,end:long>>"))
    return cleaned.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))
