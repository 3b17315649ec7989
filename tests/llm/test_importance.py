"""Resampling against a plain loop over all features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from caremap.llm import importance, word_numbers

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight string, rank int"


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text: str | None) -> list[str]:
    words = split(text)
    return [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Invented texts with odd separators, repeats, nulls and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aBcdé漢09İ") for _ in range(rng.choice([1, 2, 3, 70])))
    texts = ["".join(word() + rng.choice([" ", "  ", "-", "\n", "\x7f", "`", " "]) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [None, "", " .,", "one", texts[0], *texts, "Ab c " * 3000]


def test_resampling_matches_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_WORDS", 700)
    monkeypatch.setattr(word_numbers, "BLOCK_BYTES", 50)
    texts, target = made_up_texts(1, 300), made_up_texts(2, 20)
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for text in rows for f in features(text)) for rows in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected, eligible = {}, []
    for doc_id, text in enumerate(texts):
        weight = sum(gain(bucket(f)) for f in features(text))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = [len(features(text)), weight, score, None]
        if len(split(text)) >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[: len(eligible) * 5 // 100]):
        expected[doc_id][3] = rank + 1
    rows = spark.createDataFrame([(k, x, "clash", 1) for k, x in enumerate(texts)], SCHEMA)
    got = importance.resample(rows, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r[0]: list(r[1:]) for r in got} == expected and any(r.rank for r in got)


def test_features_with_one_key_stay_apart():
    holders, slots = importance.intern(np.array([1, 2, 1, 3, 2], dtype=np.uint64), np.zeros(5, dtype=np.uint64))
    assert (holders >= 0).sum() == 3
    assert [slots[0] == slots[k] for k in range(5)] == [True, False, True, False, False]


def test_keys_are_xxhash64():
    values = np.array([0, 1, 2**63 + 12345], dtype=np.uint64)
    assert word_numbers.xxhash64(values).tolist() == [xxhash.xxh64_intdigest(v.tobytes()) for v in values]


def test_repeated_rows_take_a_rank_each_and_empty_tables_give_none(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = spark.createDataFrame([(7, text, None, None)] * 40, SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted(r.rank for r in importance.resample(rows, empty).collect() if r.rank) == [1, 2]
    assert importance.resample(empty, rows).count() == 0
