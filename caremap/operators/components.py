"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of edges (a, b: of one type) reaches: node, component.

    Edges are turned into stars around ever smaller nodes: first every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours and itself. Each round is stored,
    and rounds end when one changes nothing. Nodes of any degree are handled by sums over edges.
    """
    spark, schema = edges.sparkSession, edges.select("a", "b").schema

    def store(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "edges")
        rows.where("a <> b").select("a", "b").distinct().write.parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        mark = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return stored, tuple(mark)

    current, mark = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        current, new_mark = store(small)
        if new_mark == mark:
            break
        mark = new_mark
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        current.select("b", "b").distinct()).groupBy("node").agg(F.min("component").alias("component"))
