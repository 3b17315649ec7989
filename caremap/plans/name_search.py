"""Search for facilities by names that may be misspelt.

Names are compared by the letter triples that they share. An index holds one row for every triple of
every name, sorted by triple, so a search reads only the parts of the index that hold its triples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap.functions.text import fold_text


def letter_triples(name: Column) -> Column:
    """Distinct runs of three characters of the folded name with a space on either side."""
    text = F.concat(F.lit(" "), fold_text(name), F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    runs = F.transform(starts, lambda k: F.substring(text, k, F.lit(3)))
    return F.array_distinct(F.filter(runs, lambda run: F.length(run) == 3))


def build_name_index(facilities: DataFrame, path: str) -> None:
    """Write the index of the facilities' names (rs) to a new folder ``path``."""
    rows = facilities.select("nofinesset", "rs", "departement", letter_triples(F.col("rs")).alias("triples"))
    postings = rows.select(F.explode("triples").alias("triple"), "nofinesset", F.size("triples").alias("n_triples"))
    # The id lets a very common triple span several files.
    (postings.repartitionByRange("triple", "nofinesset").sortWithinPartitions("triple", "nofinesset")
     .write.parquet(f"{path}/triples"))
    (rows.drop("triples").repartitionByRange("nofinesset").sortWithinPartitions("nofinesset")
     .write.parquet(f"{path}/names"))


def search_names(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` facilities most similar to each search text: recherche, rang, nofinesset, rs,
    departement, similarite, the share of their triples that both have. Ties go to the smallest id."""
    texts = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "recherche string")
    asked = texts.withColumn("triples", letter_triples(F.col("recherche"))).select(
        "recherche", F.size("triples").alias("n_asked"), F.explode("triples").alias("triple"))
    named = sorted({r.triple for r in asked.select("triple").collect()})
    held = spark.read.parquet(f"{path}/triples").where(F.col("triple").isin(named))
    common = held.join(F.broadcast(asked), "triple").groupBy("recherche", "nofinesset").agg(
        F.count(F.lit(1)).alias("n"), F.first("n_asked").alias("n_asked"), F.first("n_triples").alias("n_triples"))
    scored = common.select("recherche", "nofinesset", (
        F.col("n") / (F.col("n_asked") + F.col("n_triples") - F.col("n"))).alias("similarite"))
    rank = F.row_number().over(Window.partitionBy("recherche").orderBy(F.desc("similarite"), "nofinesset"))
    best = scored.withColumn("rang", rank).where(F.col("rang") <= k)
    return spark.read.parquet(f"{path}/names").join(F.broadcast(best), "nofinesset").select(
        "recherche", "rang", "nofinesset", "rs", "departement", "similarite")
