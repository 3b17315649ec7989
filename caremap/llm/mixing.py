"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words by weight, never more than `max_repeats` times what it
holds. Within a source a document is wanted in proportion to a power of its length, as longer texts
teach longer context, up to `max_repeats` times. The whole part of that number is taken for certain;
the fraction is the document's chance of one more copy. Those copies are sampled: documents are ranked
by the odds of a random number over the odds of their chance, and the lowest ranks are taken until the
source's remaining words are reached. Random numbers are hashes of the document's id, so every run
mixes alike.

No source is sorted as a whole: ranks are summed in fine bins first and only the bin in which a
source reaches its target is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from caremap.session import ensure_checkpoint_dir, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, SHARE, MAX_REPEATS = (5, 2, 1), 1.5, 2
#: Power of a document's words to which the number of its copies is proportional; 0 treats all alike.
LENGTH_POWER = 0.5
N_BINS = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Target words of every source: source, source_size, target.

    Sources in code-point order, null last, take the weights in turn and share `share` times all
    words. What a source cannot take is shared again by weight among the others. With r the ratio
    of a source's most words to its weight, the sources of lowest r are the ones at their most, so
    one pass over the sources by r finds the words per unit of weight of the rest.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        by_source.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("full_before", F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_from", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.sum("source_size").over(everything) * share - F.col("full_before")) / F.col("weight_from")).over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def wanted_copies(sizes: DataFrame, targets: DataFrame, max_repeats: int, length_power: float) -> DataFrame:
    """Copies that a source takes of its documents of each size: source, size, source_size, target,
    whole (certain copies), chance (of one more) and rest (words the source has left for those).

    A document of n words is wanted c * n ** length_power times, but at most max_repeats times, with the
    one c for each source that makes the words wanted add up to its target. If the longest documents are
    at their most, c follows from what is left for the others. Every such split gives a lower limit for c,
    and the true split reaches it, so c is the highest of them. A window takes one row for each size.
    """
    source = Window.partitionBy("source")
    longest_first = source.orderBy(F.desc("size"))
    return (
        sizes.groupBy("source", "size").agg((F.count("*") * F.col("size")).alias("words")).alias("s")
        .join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target")
        .withColumn("pull", F.pow(F.greatest("size", F.lit(1)), F.lit(float(length_power))))
        .withColumn("full", F.coalesce(F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_repeats)
        .withColumn("pulled", F.sum(F.col("words") * F.col("pull")).over(longest_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("c", F.max(F.when(F.col("pulled") > 0, (F.col("target") - F.col("full")) / F.col("pulled"))).over(source))
        .withColumn("wanted", F.coalesce(F.least(F.lit(float(max_repeats)), F.col("c") * F.col("pull")), F.lit(0.0)))
        .withColumn("whole", F.floor("wanted").cast("int"))
        .select("source", "size", "source_size", "target", "whole", (F.col("wanted") - F.col("whole")).alias("chance"),
                F.greatest(F.lit(0.0), F.col("target") - F.sum(F.col("words") * F.col("whole")).over(source)).alias("rest")))


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """The Pareto rank q, random odds over the odds of the chance, as q / (1 + q) between 0 and 1."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    odds = random / (1 - random)
    return F.when(chance > 0, odds / (odds + chance / (1 - chance))).otherwise(1.0)


def mix_sources(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    length_power: float = LENGTH_POWER,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes every document: the input's doc_id, source and size, with
    source_size, target and copies.

    sizes holds doc_id, source (null is a source of its own) and size, the words of the document.
    It is read several times and should be a stored table. Rows that repeat an id are ranked alike.
    Documents without words never count against a target; they are wanted like those of one word.
    """
    spark = sizes.sparkSession
    wanted = wanted_copies(sizes, source_targets(sizes, weights, share, max_repeats), max_repeats, length_power)
    path = scratch_path(spark, "wanted-copies")
    wanted.write.parquet(path)
    ranked = (
        sizes.select("doc_id", "source", "size").alias("d")
        .join(spark.read.schema(wanted.schema).parquet(path).alias("w"), F.expr("d.source <=> w.source and d.size = w.size"))
        .select("d.*", "source_size", "target", "whole", "rest", _rank(F.col("doc_id"), F.col("chance"), seed).alias("rank"))
        .withColumn("bin", F.floor(F.col("rank") * N_BINS)))

    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bin = (
        ranked.groupBy("source", "rest", "bin").agg(F.sum("size").alias("size"))
        .withColumn("taken", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .where((F.col("taken") < F.col("rest")) & (F.col("taken") + F.col("size") >= F.col("rest")))
        .select("source", "bin", (F.col("rest") - F.col("taken")).alias("missing")))
    # In the last bin a document is taken if that brings the source nearer to its target.
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id")
    cuts = (
        ranked.alias("r").join(last_bin.alias("b"), F.expr("r.source <=> b.source and r.bin = b.bin"))
        .select("r.source", "r.bin", "rank", "doc_id", "size", "missing")
        .withColumn("near", F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("missing"))
        .groupBy("source", "bin").agg(F.max(F.when(F.col("near"), F.struct("rank", "doc_id"))).alias("last")))
    sampled = F.when(F.col("r.bin") == F.col("c.bin"), F.coalesce(F.struct("r.rank", "r.doc_id") <= F.col("c.last"), F.lit(False))).otherwise(
        F.coalesce(F.col("r.bin") < F.col("c.bin"), F.lit(False)))
    return ranked.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source"), "left").select(
        "r.doc_id", "r.source", "r.size", "source_size", "target",
        (F.col("whole") + F.when(F.col("rest") > 0, sampled.cast("int")).otherwise(0)).alias("copies"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document, stored so that texts are read once."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "document-sizes")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    documents.select("doc_id", "source", size.alias("size")).write.parquet(path)
    return spark.read.parquet(path)


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed collection: every document as often as the mix takes it, with all its columns."""
    mix = mix_sources(document_sizes(documents), **settings).where("copies > 0").select("doc_id", "source", "copies").distinct()
    return (
        documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
        .join(mix.alias("m"), F.expr("document.doc_id <=> m.doc_id and document.source <=> m.source"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("document.*"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of the folder."""
    mix = mix_sources(document_sizes(spark.read.parquet(f"{folder}/documents.parquet")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
