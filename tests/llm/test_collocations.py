"""Phrase mining against a plain loop over all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caremap.llm import collocations, key_filter

SCHEMA = "lang string, text string, n long, phrase int"


def made_up_documents(seed: int, n: int) -> list[tuple]:
    """Invented texts in three languages, with set phrases, odd separators, nulls and repeats."""
    rng = random.Random(seed)
    words = ["a", "B", "é", "É", "new", "york", "city", "\x00x", "of", "the", "漢", "the\x1fend"]
    set_phrases = ["New York City", "of the", "the the the", "hot dog stand", "in vitro", "ad hoc"]
    def text() -> str:
        return "".join((rng.choice(set_phrases) if rng.random() < 0.4 else rng.choice(words)) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ",", "\r"]) for _ in range(rng.randrange(50)))
    rows = [(rng.choice(["en", "fr", None, "und"]), text(), 1, 2) for _ in range(n)]
    return [("en", None, 1, 2), ("xx", "", 1, 2), (None, " .,", 1, 2), *rows, *rows[:5], ("en", "the " * 2000, 1, 2)]


def plain_loop(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(words[k : k + n] for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * candidates[q]}
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.add((lang, rank + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("n_ranked", [1 << 18, 4])
def test_phrases_match_a_plain_loop(spark, monkeypatch, n_ranked):
    monkeypatch.setattr(collocations, "N_RANKED", n_ranked)
    monkeypatch.setattr(key_filter, "N_BITS", 1 << 18 if n_ranked > 4 else 32)
    rows = made_up_documents(1, 400)
    got = collocations.mine_phrases(spark.createDataFrame(rows, SCHEMA), min_count=10, top=25).collect()
    expected = plain_loop(rows, 10, 25)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 8)
    rng = np.random.default_rng(1)
    rows, columns = (np.minimum(rng.geometric(0.1, 3000) - 1, 99) for _ in range(2))
    got = collocations.count_cells(rows * 100 + columns, 100)
    assert Counter(dict(zip(zip(got[0].tolist(), got[1].tolist()), got[2].tolist()))) == Counter(zip(rows.tolist(), columns.tolist()))


def test_no_documents_have_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
