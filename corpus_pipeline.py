"""Turn a folder of documents into tokens for training: clean, deduplicate, mix and encode.

Each stage takes all documents that the one before it kept and reads other tables from the folder.
The result of every stage is written as Parquet and read again by the next, so a stage that fails can
be run again from there.

Null and empty texts pass every stage but mixing, which takes no words from them. Rows that repeat
are copies: one of them stays. Columns beyond doc_id and text are carried along whatever they are
called, up to the last stage, which returns doc_id, ids and n_tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm import bpe, mixing, repeated_text, similar_sets, toxicity
from caremap.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of similar ones."""
    copies = similar_sets.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing left are dropped."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # The other columns travel as one, whatever their names.
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    cleaned = repeated_text.remove_repeats(packed)
    text = F.when(F.col("repeats.spans").isNull(), F.col("text")).otherwise(
        repeated_text.readable_without_spans(F.col("text"), F.col("repeats.spans")))
    cleaned = cleaned.withColumn("text", text).where("repeats.spans is null or text <> ''")
    kept = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select([kept[c].alias(c) if c in kept else F.col("others")[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, vocabulary).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
