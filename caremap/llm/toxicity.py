"""Toxicity scores from positive-unlabelled learning.

Only texts that people confirmed as toxic are taken as examples. All other texts count as
unlabelled: most are clean and a known share, the class prior, is toxic. A linear classifier over
the words of a text minimises the non-negative positive-unlabelled risk

    prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)])

which corrects for the toxic texts hidden among the unlabelled ones. Fitting uses a bounded sample
of texts on one machine; scoring reads every text in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.arrow_text import blocks, run_sums, utf8, word_hashes

#: Most texts a classifier is fitted on, and the number of words it weighs.
MAX_TOXIC, MAX_UNLABELLED, N_WORDS = 4_000, 12_000, 512
#: Class prior of the first fit when it has to be estimated.
FIRST_PRIOR = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the words that matter, in order, their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def _word_presence(hashes: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and word index of every word of the list that occurs in a row, once each."""
    if not len(words) or not len(hashes):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    hit = np.flatnonzero(words[at] == hashes)
    rows = np.searchsorted(bounds, hit, side="right") - 1
    pairs = np.unique(rows * len(words) + at[hit])
    return pairs // len(words), pairs % len(words)


def _sampled_words(documents: DataFrame, ids: np.ndarray) -> dict[int, np.ndarray]:
    """The distinct word hashes of the documents with the given ids."""
    wanted = np.sort(ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), wanted)))
            data, rows = utf8(kept["text"])
            hashes, bounds = word_hashes(data, rows)
            words = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([kept["doc_id"], pa.array(words, type=pa.binary())], ["doc_id", "words"])

    found = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(read, "doc_id long, words binary")
    return {r.doc_id: np.frombuffer(r.words, dtype=np.uint64) for r in found.toLocalIterator()}


def _choose_words(toxic: list[np.ndarray], other: list[np.ndarray], n_words: int) -> np.ndarray:
    """The words whose share of toxic texts differs most from their share of unlabelled ones."""
    words, counts = np.unique(np.concatenate([*toxic, *other]), return_counts=True)
    in_toxic = np.zeros(len(words))
    np.add.at(in_toxic, np.searchsorted(words, np.concatenate(toxic)), 1)
    share, base = in_toxic / len(toxic), (counts - in_toxic) / max(1, len(other))
    spread = np.sqrt((counts + 1) / (len(toxic) + len(other)) * (1 / len(toxic) + 1 / max(1, len(other))))
    strength = np.abs(share - base) / spread
    kept = np.argsort(-strength, kind="stable")[:n_words]
    return np.sort(words[kept[(counts[kept] >= 3) & (strength[kept] >= 3)]])


def _fit(x_toxic: np.ndarray, x_other: np.ndarray, prior: float, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under the logistic loss by Adam on all rows."""
    x = np.vstack([x_toxic, x_other])
    n_toxic, n_other = len(x_toxic), len(x_other)
    theta, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ theta[:-1] + theta[-1], -30, 30)))
        loss_other = -np.log1p(-np.minimum(p, 1 - 1e-12))
        hidden = loss_other[n_toxic:].mean() - prior * loss_other[:n_toxic].mean()
        slope = np.empty(len(x))
        if hidden >= 0:
            slope[:n_toxic] = prior * (p[:n_toxic] - 1 - p[:n_toxic]) / n_toxic
            slope[n_toxic:] = p[n_toxic:] / n_other
        else:  # the unlabelled part is over-fitted: step back from it
            slope[:n_toxic] = prior * p[:n_toxic] / n_toxic
            slope[n_toxic:] = -p[n_toxic:] / n_other
        gradient = np.append(x.T @ slope, slope.sum())
        gradient[:-1] += decay * theta[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def share_above(toxic: np.ndarray, other: np.ndarray) -> float:
    """The share of toxic texts among unlabelled ones, from both groups' scores.

    Above any score lie at least as many unlabelled texts as the toxic ones among them, so each score
    gives an upper bound. The least bound is taken, over scores that half of the toxic texts reach.
    """
    levels = np.quantile(toxic, np.linspace(0.05, 0.5, 10))
    reached = lambda scores: (scores[None, :] >= levels[:, None]).mean(axis=1)
    return float(np.clip(np.min((reached(other) + 0.5 / len(other)) / reached(toxic)), 1e-4, 0.5))


def estimate_prior(x_toxic: np.ndarray, x_other: np.ndarray) -> float:
    """The class prior without any text known to be clean. Each half of the toxic examples is scored by
    what the other half taught."""
    if len(x_toxic) < 2:
        return FIRST_PRIOR
    found = []
    for half in (0, 1):
        weights, _ = _fit(x_toxic[half::2], x_other, FIRST_PRIOR, steps=200, rate=0.05, decay=1e-3)
        found.append(share_above(x_toxic[1 - half :: 2] @ weights, x_other @ weights))
    return sum(found) / 2


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    n_words: int = N_WORDS,
) -> ToxicityModel:
    """Fit on labelled toxic texts and a sample of all others.

    labels holds doc_id and toxic (1 or 0; null is ignored). Its zeros serve only to estimate the
    class prior, the share of toxic texts; without zeros it is estimated from how many unlabelled
    texts score like toxic ones. At most max_toxic and max_unlabelled texts are used, picked by a hash
    of the id. Without a toxic example, or with no other text, every text scores close to 0.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = marked.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    prior = (counts.toxic + 0.5) / (counts.n + 1)
    pick = lambda rows, n: np.array([r.doc_id for r in rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).collect()], dtype=np.int64)
    toxic_ids = pick(marked.where("toxic = 1"), max_toxic)
    ids = np.union1d(toxic_ids, pick(documents.where("doc_id is not null"), max_unlabelled))
    words = _sampled_words(documents, ids) if len(toxic_ids) else {}
    known = set(toxic_ids.tolist())
    toxic = [w for i, w in sorted(words.items()) if i in known]
    other = [w for i, w in sorted(words.items()) if i not in known]
    if not toxic or not other:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -30.0)
    chosen = _choose_words(toxic, other, n_words)

    def presence(rows: list[np.ndarray]) -> np.ndarray:
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        x = np.zeros((len(rows), len(chosen)))
        x[_word_presence(np.concatenate(rows), bounds, chosen)] = 1
        return x

    x_toxic, x_other = presence(toxic), presence(other)
    if counts.n == counts.toxic:
        prior = estimate_prior(x_toxic, x_other)
    weights, intercept = _fit(x_toxic, x_other, prior, steps=600, rate=0.05, decay=1e-5)
    return ToxicityModel(chosen, weights, intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text between 0 and 1. Null and empty texts get the score of a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, rows = utf8(texts)
        out = np.empty(len(texts))
        for a, b in blocks(rows):
            hashes, bounds = word_hashes(data[rows[a] : rows[b]], rows[a : b + 1] - rows[a])
            row, word = _word_presence(hashes, bounds, model.words)
            out[a:b] = run_sums(model.weights[word], np.searchsorted(row, np.arange(b - a + 1)))
        return pa.array(1 / (1 + np.exp(-np.clip(out + model.intercept, -30, 30))))

    return score(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from learning."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from four fifths of the labels and score every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    score = toxicity(F.col("text"), fit_toxicity(documents, labels))
    return documents.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
