"""Allow or block URLs by rules, and judge the rest by gradient-boosted trees on lexical features.

A rule names a host, with all its subdomains, and a path prefix; the longest rule that fits decides.
URLs that fit a rule are labelled examples. Trees learn from a bounded sample of them how blocked
URLs look, by length, depth, digits, entropy, parameters and how often URLs of the same host suffix
are blocked, counted over all examples, and decide where no rule fits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most labelled URLs the trees are fitted on.
MAX_LABELLED = 20_000
N_TREES, DEPTH, RATE, MIN_LEAF, N_CUTS = 60, 4, 0.2, 20, 32
#: Labelled URLs that the average counts for in the block rate of a suffix.
SUFFIX_PRIOR = 20.0


@dataclass(frozen=True)
class Rule:
    """allow or block every URL of a host and its subdomains whose path starts with path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: str) -> float:
    counts = np.unique(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), return_counts=True)[1]
    share = counts / max(1, counts.sum())
    return float(-(share * np.log2(share)).sum())


def lexical_features(urls: list[str | None], hosts: list[str], rates: list[tuple[float, float]]) -> np.ndarray:
    """One row of numbers for each URL; rates are the block rates of its host's two suffixes."""
    out = np.empty((len(urls), 10))
    for k, (url, host, (top, domain)) in enumerate(zip(urls, hosts, rates)):
        url = url or ""
        before, _, query = url.partition("?")
        out[k] = (
            len(url), len(host), host.count("."), before.count("/"), sum(map(str.isdigit, url)) / max(1, len(url)), _entropy(url),
            query.count("&") + bool(query), url.count("-") + url.count("_"), top, domain)
    return out


def balance(blocked: np.ndarray) -> np.ndarray:
    """Weights that let allowed and blocked examples count for as much in total."""
    share = blocked.mean()
    return np.where(blocked == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))


def suffix_rates(labelled: DataFrame) -> DataFrame:
    """suffix and rate: share of blocked URLs for every host suffix, balanced and drawn towards a half."""
    suffix = F.explode(F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in (1, 2)])))
    share = F.coalesce(F.lit(labelled.agg(F.avg("blocked")).first()[0]), F.lit(0.5))
    blocked = F.sum("blocked") * 0.5 / F.greatest(share, F.lit(1e-9))
    allowed = F.sum(1 - F.col("blocked")) * 0.5 / F.greatest(1 - share, F.lit(1e-9))
    return labelled.select(suffix.alias("suffix"), "blocked").groupBy("suffix").agg(
        ((SUFFIX_PRIOR / 2 + blocked) / (SUFFIX_PRIOR + blocked + allowed)).alias("rate"))


def with_rates(urls: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows with top_rate and domain_rate, a half for suffixes without examples."""
    for n, name in ((1, "top_rate"), (2, "domain_rate")):
        known = rates.select(F.col("suffix").alias("known_suffix"), F.col("rate").alias(name))
        urls = urls.join(known, F.substring_index("host", ".", -n) == F.col("known_suffix"), "left").drop("known_suffix").fillna(0.5, [name])
    return urls


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: feature and threshold of each inner node, value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def _best_split(x: np.ndarray, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    best, split = 1e-6, (0, np.inf)
    total_slope, total_curve = slope[rows].sum(), curve[rows].sum()
    for feature, edges in enumerate(cuts):
        at = np.searchsorted(edges, x[rows, feature])
        left_slope, left_curve, n = (np.cumsum(np.bincount(at, w, len(edges) + 1))[:-1] for w in (slope[rows], curve[rows], np.ones(len(rows))))
        gain = left_slope**2 / (left_curve + 1) + (total_slope - left_slope) ** 2 / (total_curve - left_curve + 1) - total_slope**2 / (total_curve + 1)
        gain[(n < MIN_LEAF) | (len(rows) - n < MIN_LEAF)] = 0
        if len(gain) and gain.max() > best:
            best, split = gain.max(), (feature, float(edges[gain.argmax()]))
    return split


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boost trees on the balanced logistic loss. y holds 0 and 1."""
    inner, weight = 2**DEPTH - 1, balance(y)
    features, thresholds = np.zeros((N_TREES, inner), dtype=np.int64), np.full((N_TREES, inner), np.inf)
    leaves = np.zeros((N_TREES, inner + 1))
    values = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, N_CUTS), method="nearest")) for f in range(x.shape[1])]
    cuts = [(v[:-1] + v[1:]) / 2 for v in values]
    total = np.zeros(len(y))
    for t in range(N_TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(DEPTH):
            for k in range(2**level - 1, 2 ** (level + 1) - 1):
                rows = np.flatnonzero(node == k)
                if len(rows) >= 2 * MIN_LEAF:
                    features[t, k], thresholds[t, k] = _best_split(x, rows, slope, curve, cuts)
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t][node]] > thresholds[t][node])
        leaf = node - inner
        leaves[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += leaves[t][leaf]
    return BoostedTrees(features, thresholds, leaves)


def fit_url_model(labelled: DataFrame, rates: DataFrame, max_labelled: int = MAX_LABELLED) -> Callable[..., Column]:
    """A function of columns url, host, top_rate and domain_rate that gives the chance that a URL is blocked.

    labelled holds url, host and blocked (0 or 1). The trees are fitted on at most max_labelled rows,
    picked by a hash of the URL. Without rows every URL is allowed.
    """
    sample = labelled.select("url", "host", "blocked").orderBy(F.xxhash64("url"), "url").limit(max_labelled)
    rows = sorted(with_rates(sample, rates).collect(), key=lambda r: (r.url, r.blocked))
    if not rows:
        return lambda *columns: F.lit(0.0)
    y = np.array([float(r.blocked) for r in rows])
    trees = fit_trees(lexical_features([r.url for r in rows], [r.host for r in rows], [(r.top_rate, r.domain_rate) for r in rows]), y)

    @F.arrow_udf("double")
    def chance(url: pa.Array, host: pa.Array, top_rate: pa.Array, domain_rate: pa.Array) -> pa.Array:
        rates = list(zip(top_rate.to_pylist(), domain_rate.to_pylist()))
        return pa.array(trees.probability(lexical_features(url.to_pylist(), host.to_pylist(), rates)))

    return chance


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict for every page: page_id, host, path, rule and verdict, allow or block.

    A null URL or one without :// has an empty host and path and is judged by the trees. Other
    columns are dropped; repeated rows are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = parts.where("match is not null").withColumn("blocked", (F.col("match.verdict") == "block").cast("int"))
    rates = suffix_rates(labelled)
    chance = fit_url_model(labelled, rates)
    ruled = parts.where("match is not null").select("page_id", "host", "path", F.col("match.name").alias("rule"), F.col("match.verdict").alias("verdict"))
    judged = with_rates(parts.where("match is null"), rates).select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(chance(*map(F.col, ("url", "host", "top_rate", "domain_rate"))) >= 0.5, "block").otherwise("allow").alias("verdict"))
    return ruled.unionByName(judged)


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of the folder."""
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
